"""Staging layer: cleaned, deduplicated stays, visits, snapshots and calls for the marts.

The ``stage_`` functions clean facts that are already unique. They run on the stored fact tables
(``FactStaging``), or directly on the raw feeds after deduplication (``FeedStaging``).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, timestamp_add, when

from wardcast.domain import DEPARTMENT_IDS, MAX_WAIT_MINUTES
from wardcast.functions.clock import hours_between, timestamp_lit
from wardcast.functions.measures import rounded_ratio
from wardcast.operators.constraints import satisfies
from wardcast.operators.dedupe import first_per_key, last_per_key
from wardcast.operators.joins import salted_join
from wardcast.plans.dimensions import DIAGNOSES, HOSPITALS
from wardcast.plans.facts import ADMISSIONS, DISPATCHES, ER_VISITS, UTILIZATION
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import TableReader


def stage_stays(admissions: DataFrame, as_of: datetime) -> DataFrame:
    """Drop future stays and derive a missing length of stay or discharge time from the other."""
    admit_ts = col("admit_ts")
    discharge_ts = col("discharge_ts")
    los_hours = col("los_hours").cast("double")
    should_derive_los = los_hours.isNull() & discharge_ts.isNotNull()
    has_valid_los = los_hours.isNotNull() & expr(ADMISSIONS.constraints["los_hours"])
    should_derive_discharge = discharge_ts.isNull() & has_valid_los
    los_seconds = when(should_derive_discharge, F.round(los_hours * 3600)).cast("long")
    derived_field = when(should_derive_los, "los_hours").when(
        should_derive_discharge, "discharge_ts"
    )
    return admissions.filter(admit_ts <= timestamp_lit(as_of)).withColumns(
        {
            "los_hours": coalesce(los_hours, hours_between(admit_ts, discharge_ts)),
            "discharge_ts": coalesce(
                discharge_ts, timestamp_add("SECOND", los_seconds, admit_ts)
            ),
            "derived": derived_field.otherwise("none"),
        }
    )


def stage_visits(er_visits: DataFrame) -> DataFrame:
    """Cap wait times at 24 hours."""
    cap = lit(MAX_WAIT_MINUTES).cast(er_visits.schema["wait_minutes"].dataType)
    return er_visits.withColumn("wait_minutes", least("wait_minutes", cap))


def occupancy_rate() -> Column:
    """Return the ratio of occupied beds to total beds, capped at 1."""
    return rounded_ratio("least(beds_occupied, beds_total)", "beds_total", 4)


def stage_snapshots(utilization: DataFrame) -> DataFrame:
    """Drop wards without beds, cap the occupied beds, and add the occupancy and staffing ratios."""
    return (
        utilization.filter("beds_total > 0")
        .withColumn("beds_occupied", least("beds_occupied", "beds_total"))
        .withColumns(
            {
                "occupancy_rate": occupancy_rate(),
                "patients_per_staff": rounded_ratio(
                    "beds_occupied", "staff_on_shift", 2
                ),
            }
        )
    )


def stays(admissions: DataFrame, as_of: datetime) -> DataFrame:
    """Deduplicate and stage raw admissions, keeping the first valid record per key."""
    valid = admissions.filter(
        "source_record_id IS NOT NULL AND (los_hours IS NULL OR los_hours >= 0)"
    )
    return stage_stays(first_per_key(valid, ADMISSIONS.table.key, "ingest_seq"), as_of)


def filter_valid_visits(er_visits: DataFrame) -> DataFrame:
    """Keep raw rows that have a complete visit key, a hospital ID and a non-negative wait."""
    return er_visits.filter(
        """source_record_id IS NOT NULL AND arrival_ts IS NOT NULL AND hospital_id IS NOT NULL
        AND wait_minutes >= 0"""
    )


def visits(er_visits: DataFrame) -> DataFrame:
    """Deduplicate and stage raw emergency visits, keeping the first valid record per key."""
    return stage_visits(
        first_per_key(filter_valid_visits(er_visits), ER_VISITS.table.key, "ingest_seq")
    )


def calls(dispatches: DataFrame) -> DataFrame:
    """Deduplicate raw ambulance calls, keeping the first valid record per key."""
    valid = dispatches.filter(
        """source_record_id IS NOT NULL AND dispatch_ts IS NOT NULL AND zone IS NOT NULL
        AND response_minutes >= 0"""
    )
    return first_per_key(valid, DISPATCHES.table.key, "ingest_seq")


def get_latest_bed_counts(utilization: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return the latest valid record per snapshot for known wards, with the hospital's region."""
    valid = utilization.filter(
        satisfies(UTILIZATION.constraints) & col("department_id").isin(*DEPARTMENT_IDS)
    )
    regions = hospitals.groupBy("hospital_id").agg(
        expr("max_by(region, IF(region IS NULL, NULL, ingest_seq)) AS region")
    )
    latest = last_per_key(valid, UTILIZATION.table.key, "ingest_seq")
    return salted_join(
        latest, regions, ["hospital_id"], "inner", spread_by="snapshot_ts"
    )


class Staging(Protocol):
    """Staged inputs for the marts. If ``start`` is given, only events at or after it are read."""

    def stays(self) -> DataFrame: ...

    def visits(self, start: datetime | None = None) -> DataFrame: ...

    def calls(self, start: datetime | None = None) -> DataFrame: ...

    def snapshots(self, start: datetime | None = None) -> DataFrame:
        """Return staged bed counts with each hospital's current ``region``."""

    def diagnoses(self) -> DataFrame:
        """Return one row per ``icd10_code`` with its current description and chapter."""


@dataclass(frozen=True)
class FeedStaging:
    """Staging that reads directly from the raw feeds and requires no prior load."""

    feeds: Feeds
    as_of: datetime

    def stays(self) -> DataFrame:
        return stays(self.feeds.read("admissions"), self.as_of)

    def visits(self, start: datetime | None = None) -> DataFrame:
        return visits(self.feeds.read_since("er_visits", start))

    def calls(self, start: datetime | None = None) -> DataFrame:
        return calls(self.feeds.read_since("dispatches", start))

    def snapshots(self, start: datetime | None = None) -> DataFrame:
        utilization = self.feeds.read_since("utilization", start)
        return stage_snapshots(
            get_latest_bed_counts(utilization, self.feeds.read("hospitals"))
        )

    def diagnoses(self) -> DataFrame:
        valid = DIAGNOSES.valid(self.feeds.read("diagnoses"))
        return last_per_key(valid, DIAGNOSES.table.key, "ingest_seq")


@dataclass(frozen=True)
class FactStaging:
    """Staging that reads from the stored fact and dimension tables."""

    tables: TableReader
    as_of: datetime

    def stays(self) -> DataFrame:
        return stage_stays(self.tables.read(ADMISSIONS.table), self.as_of)

    def visits(self, start: datetime | None = None) -> DataFrame:
        return stage_visits(self.tables.read_since(ER_VISITS.table, start))

    def calls(self, start: datetime | None = None) -> DataFrame:
        return self.tables.read_since(DISPATCHES.table, start)

    def snapshots(self, start: datetime | None = None) -> DataFrame:
        return self.snapshots_of(self.tables.read_since(UTILIZATION.table, start))

    def snapshots_of(self, facts: DataFrame) -> DataFrame:
        """Stage the given utilization facts and add each hospital's current region."""
        staged = stage_snapshots(facts)
        hospitals = self.tables.read(HOSPITALS.table)
        regions = hospitals.filter("is_current").select("hospital_id", "region")
        return salted_join(
            staged, regions, ["hospital_id"], "left", spread_by="snapshot_ts"
        )

    def diagnoses(self) -> DataFrame:
        return self.tables.read(DIAGNOSES.table)


def view_name(feed: str) -> str:
    """Return the name of a feed's staging view."""
    return f"stg_{feed}"


def register_views(tables: TableReader, as_of: datetime) -> None:
    """Stage each existing fact table and register it as the temp view ``stg_<feed>``."""
    transforms_by_fact = {
        ADMISSIONS: lambda facts: stage_stays(facts, as_of),
        ER_VISITS: stage_visits,
        UTILIZATION: stage_snapshots,
        DISPATCHES: lambda facts: facts,
    }
    for fact, transform in transforms_by_fact.items():
        if tables.has(fact.table):
            transform(tables.read(fact.table)).createOrReplaceTempView(
                view_name(fact.feed)
            )
