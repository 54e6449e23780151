"""Star schema dimensions and their daily refresh job.

A surrogate key is a hash of the row's key columns. It needs no counter shared between tasks, is
stable across reruns and rebuilds, and can be computed for a fact that arrives before a valid
dimension row does. Every refresh checks for key collisions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from wardcast import domain
from wardcast.functions.calendar import calendar_fields
from wardcast.functions.clock import add_hours, timestamp_lit, time_key
from wardcast.functions.predicates import one_of
from wardcast.operators.constraints import Constraints, satisfies
from wardcast.operators.dedupe import first_per_key
from wardcast.operators.history import apply_scd_type1, apply_scd_type2
from wardcast.operators.merge import insert_new, unread, upsert
from wardcast.plans import audit
from wardcast.session import run_in_parallel, create_literal_df
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Transaction, Table, Warehouse

log = logging.getLogger(__name__)

DEFAULT_ACTOR = "dimension_job"


class KeyCollisionError(RuntimeError):
    """Raised when two dimension rows share a surrogate key. Nothing is committed."""


@dataclass(frozen=True)
class Dimension:
    """A dimension loaded from feed extracts. Rows that violate a constraint are ignored."""

    feed: str
    table: Table
    surrogate: str
    attributes: tuple[str, ...]
    constraints: Constraints

    @property
    def natural_id(self) -> str:
        return self.table.key[0]

    def valid(self, df: DataFrame) -> DataFrame:
        return df.filter(satisfies(self.constraints))

    def with_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.surrogate, surrogate_key(*self.table.key))


DIAGNOSES = Dimension(
    feed="diagnoses",
    table=Table("warehouse", "dim_diagnosis", ("icd10_code",)),
    surrogate="diagnosis_key",
    attributes=("description", "chapter", "is_chronic"),
    constraints={
        "icd10_code": "icd10_code IS NOT NULL",
        "description": "description IS NOT NULL",
        "chapter": "chapter IS NOT NULL",
    },
)
PATIENTS = Dimension(
    feed="patients",
    table=Table("warehouse", "dim_patient", ("patient_pseudo_id",)),
    surrogate="patient_key",
    attributes=("sex", "age_band"),
    constraints={
        "patient_pseudo_id": "patient_pseudo_id IS NOT NULL",
        "sex": f"sex IS NULL OR {one_of('sex', domain.SEXES)}",
        "age_band": one_of("age_band", domain.AGE_BANDS),
    },
)
HOSPITALS = Dimension(
    feed="hospitals",
    table=Table("warehouse", "dim_hospital", ("hospital_id", "valid_from")),
    surrogate="hospital_key",
    attributes=("name", "region", "bed_capacity", "trauma_level"),
    constraints={
        "hospital_id": "hospital_id IS NOT NULL",
        "name": "name IS NOT NULL",
        "region": "region IS NOT NULL",
        "bed_capacity": "bed_capacity > 0",
        "trauma_level": "trauma_level IS NULL OR trauma_level BETWEEN 1 AND 5",
    },
)
STAFF = Dimension(
    feed="staff",
    table=Table("warehouse", "dim_staff", ("staff_id", "valid_from")),
    surrogate="staff_key",
    attributes=("role", "seniority", "fte", "department_id"),
    constraints={
        "staff_id": "staff_id IS NOT NULL",
        "role": one_of("role", domain.STAFF_ROLES),
        "seniority": one_of("seniority", domain.SENIORITIES),
        "fte": "fte > 0 AND fte <= 1",
        "department_id": "department_id IS NOT NULL",
    },
)
FED_DIMENSIONS = (DIAGNOSES, PATIENTS, HOSPITALS, STAFF)

DIM_DEPARTMENT = Table("warehouse", "dim_department", ("department_id",))
DIM_TIME = Table("warehouse", "dim_time", ("time_key",))


def surrogate_key(*key_cols: Column | str) -> Column:
    """Hash a dimension row's key columns into its surrogate key."""
    return xxhash64(*key_cols)


def refresh_dimensions(
    feeds: Feeds,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    actor: str = DEFAULT_ACTOR,
) -> None:
    """Run the daily refresh on extracts landed since the last run, up to ``run_time`` if given."""
    feeds = feeds.landed_by(run_time, *(dimension.feed for dimension in FED_DIMENSIONS))
    with warehouse.change() as change:
        steps = [
            partial(refresh_departments, change),
            partial(refresh_diagnoses, change, feeds),
            partial(refresh_patients, change, feeds, actor),
            partial(refresh_hospitals, change, feeds),
            partial(refresh_staff, change, feeds, actor),
        ]
        run_in_parallel(feeds.spark, steps)


def refresh_departments(change: Transaction) -> None:
    """Upsert the static department list into the department dimension."""
    schema = "department_id string, name string, specialty string, bed_count int"
    departments = create_literal_df(change.spark, domain.DEPARTMENTS, schema).coalesce(
        1
    )
    keyed = departments.withColumn("department_key", surrogate_key("department_id"))
    upsert(change, DIM_DEPARTMENT, keyed)


def refresh_diagnoses(change: Transaction, feeds: Feeds) -> None:
    """Upsert diagnosis codes without keeping history (SCD Type 1)."""
    extracts = _read_new_extracts(change, feeds, DIAGNOSES)
    if extracts is not None:
        codes = apply_scd_type1(
            _read_if_exists(change, DIAGNOSES),
            extracts.fillna({"is_chronic": False}),
            DIAGNOSES.natural_id,
            DIAGNOSES.attributes,
        )
        _replace(change, DIAGNOSES, codes)


def refresh_patients(
    change: Transaction, feeds: Feeds, actor: str = DEFAULT_ACTOR
) -> None:
    """Insert and audit new patients. Existing patients are never updated."""
    registrations = _read_new_extracts(change, feeds, PATIENTS)
    if registrations is None:
        return
    earliest = first_per_key(
        registrations, PATIENTS.table.key, "landed_at", "ingest_seq"
    ).selectExpr(
        PATIENTS.natural_id, *PATIENTS.attributes, "landed_at AS first_landed_at"
    )
    inserted = insert_new(change, PATIENTS.table, PATIENTS.with_key(earliest))
    _check_unique_keys(change, PATIENTS)
    audit.record(
        change,
        PATIENTS.table,
        audit.audit_inserts(inserted, PATIENTS.natural_id),
        actor,
    )


def refresh_hospitals(change: Transaction, feeds: Feeds) -> None:
    """Add an SCD Type 2 version for each new or changed hospital."""
    _refresh_versions(change, feeds, HOSPITALS)


def refresh_staff(
    change: Transaction, feeds: Feeds, actor: str = DEFAULT_ACTOR
) -> None:
    """Add and audit SCD Type 2 versions for new or changed staff. The feed is optional."""
    if not feeds.has(STAFF.feed):
        log.info(
            "no staff feed in %s; the staff dimension is left as it is", feeds.folder
        )
        return
    existing = _read_if_exists(change, STAFF)
    versions = _refresh_versions(change, feeds, STAFF)
    if versions is None:
        return
    audit_rows = audit.audit_version_changes(versions, STAFF.natural_id)
    if existing is not None:
        audit_rows = audit_rows.subtract(
            audit.audit_version_changes(existing, STAFF.natural_id)
        )
    audit.record(change, STAFF.table, audit_rows, actor)


def hours(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Generate one ``ts`` row per hour from ``start`` (inclusive) to ``end`` (exclusive)."""
    num_hours = (end - start) // timedelta(hours=1)
    return spark.range(num_hours).select(
        add_hours(timestamp_lit(start), col("id")).alias("ts")
    )


def refresh_calendar(change: Transaction) -> DataFrame:
    """Rebuild and return the hourly calendar dimension."""
    calendar = hours(change.spark, domain.CALENDAR_START, domain.CALENDAR_END).select(
        time_key("ts").cast("int").alias("time_key"),
        "ts",
        *calendar_fields(
            "ts", "hour_of_day", "day_of_month", "day_of_week", "iso_week"
        ),
        *calendar_fields("ts", "month_number", "season", "is_weekend", "is_holiday"),
    )
    return change.replace(DIM_TIME, calendar)


def _read_new_extracts(
    change: Transaction, feeds: Feeds, dimension: Dimension
) -> DataFrame | None:
    extracts = unread(change, dimension.table.name, feeds.read(dimension.feed))
    return None if extracts is None else dimension.valid(extracts)


def _refresh_versions(
    change: Transaction, feeds: Feeds, dimension: Dimension
) -> DataFrame | None:
    extracts = _read_new_extracts(change, feeds, dimension)
    if extracts is None:
        return None
    existing = _read_if_exists(change, dimension)
    versions = apply_scd_type2(
        existing, extracts, dimension.natural_id, dimension.attributes
    )
    return _replace(change, dimension, versions)


def _read_if_exists(change: Transaction, dimension: Dimension) -> DataFrame | None:
    return change.read(dimension.table) if change.has(dimension.table) else None


def _replace(change: Transaction, dimension: Dimension, df: DataFrame) -> DataFrame:
    written = change.replace(dimension.table, dimension.with_key(df))
    _check_unique_keys(change, dimension)
    return written


def _check_unique_keys(change: Transaction, dimension: Dimension) -> None:
    duplicates = (
        change.read(dimension.table)
        .groupBy(dimension.surrogate)
        .count()
        .filter("count > 1")
    )
    if not duplicates.isEmpty():
        raise KeyCollisionError(
            f"{dimension.surrogate} is not unique in {dimension.table.name}"
        )
