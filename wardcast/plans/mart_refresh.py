"""Incremental refresh of the hourly marts.

A ``refresh_`` function builds a missing mart in full, and otherwise recomputes a lookback window
from the latest stored hour. The recompute functions update exactly the hours affected by the given
rows, however old. Both replace rows by key and leave unaffected month partitions untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, row_number, when

from wardcast.domain import CALENDAR_START, GRACE_HOURS
from wardcast.functions.clock import hour_floor, timestamp_lit, month_start
from wardcast.operators.key_filter import split_by_keys
from wardcast.operators.merge import (
    insert_first_per_key,
    insert_new,
    get_affected_months,
    upsert,
)
from wardcast.operators.series import ordered_window
from wardcast.plans import marts
from wardcast.plans.facts import ADMISSIONS, DISPATCHES, ER_VISITS, UTILIZATION, Fact
from wardcast.plans.marts import (
    ADMISSIONS_BY_DIAGNOSIS,
    ER_WAITS,
    OCCUPANCY,
    ZONE_HOURS,
)
from wardcast.plans.staging import FactStaging, Staging, stage_stays, stage_visits
from wardcast.session import cached, run_in_parallel
from wardcast.sources.warehouse import Transaction, Table, TableReader

LOOKBACK = timedelta(hours=GRACE_HOURS)
WAIT_LOOKBACK = timedelta(days=8)

# Jobs that aggregate raw rows without the quality gate use separate event tables and marts, so that
# they never affect the marts built from the fact tables.
CALLS = Table("staging", "calls", ("source_record_id", "dispatch_ts"), "dispatch_ts")
VISITS = Table("staging", "visits", ("source_record_id", "arrival_ts"), "arrival_ts")
LIVE_ZONE_HOURS = Table(
    "marts", "live_ambulance_zone_hour", ZONE_HOURS.key, "hour_bucket"
)
LIVE_ER_WAITS = Table("marts", "live_er_wait_rolling", ER_WAITS.key, "hour_bucket")


def refresh_occupancy(change: Transaction, staging: Staging) -> None:
    """Recompute occupancy for snapshots strictly after the start of the lookback window."""
    start = lookback_start(change, OCCUPANCY, LOOKBACK)
    snapshots_df = staging.snapshots(start)
    if start is not None:
        snapshots_df = snapshots_df.filter(col("snapshot_ts") > timestamp_lit(start))
    upsert(change, OCCUPANCY, marts.occupancy_hourly(snapshots_df))


def refresh_zone_hours(change: Transaction, staging: Staging) -> None:
    """Recompute hourly zone metrics from the start of the lookback window onward."""
    calls_df = staging.calls(lookback_start(change, ZONE_HOURS, LOOKBACK))
    upsert(change, ZONE_HOURS, marts.ambulance_zone_hour(calls_df))


def refresh_er_waits(change: Transaction, staging: Staging) -> None:
    """Recompute hourly ER waits from the lookback start onward, with full rolling windows."""
    visits_df = staging.visits(lookback_start(change, ER_WAITS, WAIT_LOOKBACK))
    _upsert_waits(change, ER_WAITS, marts.hourly_waits(visits_df))


def lookback_start(
    reader: TableReader, mart: Table, lookback: timedelta
) -> datetime | None:
    """Return the mart's latest timestamp minus the lookback, or None if the mart doesn't exist."""
    if not reader.has(mart):
        return None
    latest_partition = sorted(reader.folders(mart))[-1:]
    latest_ts = reader.read(mart, latest_partition).agg(F.max(mart.month_of)).first()[0]
    return (latest_ts or CALENDAR_START) - lookback


def recompute_marts(
    change: Transaction, changed_facts: Mapping[Fact, DataFrame], as_of: datetime
) -> None:
    """Update existing marts to reflect newly inserted or corrected facts."""
    staging = FactStaging(change, as_of)
    steps_by_fact = {
        ADMISSIONS: (
            ADMISSIONS_BY_DIAGNOSIS,
            partial(_recompute_admissions, staging=staging),
        ),
        UTILIZATION: (OCCUPANCY, partial(_recompute_occupancy, staging=staging)),
        ER_VISITS: (ER_WAITS, _recompute_er_waits),
        DISPATCHES: (ZONE_HOURS, _recompute_zone_hours),
    }
    tasks = [
        partial(recompute_fn, change, changed_facts[fact])
        for fact, (mart, recompute_fn) in steps_by_fact.items()
        if fact in changed_facts and change.has(mart)
    ]
    run_in_parallel(change.spark, tasks)


def add_live_calls(change: Transaction, calls: DataFrame) -> None:
    """Insert new staged calls and recompute their hours in ``LIVE_ZONE_HOURS``."""
    _recompute_zone_hours(
        change, insert_new(change, CALLS, calls), CALLS, LIVE_ZONE_HOURS
    )


def add_live_visits(change: Transaction, visits: DataFrame) -> None:
    """Insert each new visit's first staged record and recompute its hour in ``LIVE_ER_WAITS``."""
    inserted_df = insert_first_per_key(
        change, VISITS, visits, "ingest_seq", keep_order=False
    )
    _recompute_er_waits(change, inserted_df, VISITS, LIVE_ER_WAITS)


def _recompute_zone_hours(
    change: Transaction,
    added: DataFrame,
    calls: Table = DISPATCHES.table,
    mart: Table = ZONE_HOURS,
) -> None:
    """Recompute the zone-hours affected by rows newly inserted into ``calls``."""
    upsert(
        change,
        mart,
        _aggregate_affected_hours(
            change, calls, added, mart, marts.ambulance_zone_hour
        ),
    )


def _recompute_er_waits(
    change: Transaction,
    added: DataFrame,
    visits: Table = ER_VISITS.table,
    mart: Table = ER_WAITS,
) -> None:
    """Recompute the hours and rolling averages affected by rows newly inserted into ``visits``."""

    def aggregate_waits(affected_df: DataFrame) -> DataFrame:
        return marts.hourly_waits(stage_visits(affected_df))

    _upsert_waits(
        change,
        mart,
        _aggregate_affected_hours(change, visits, added, mart, aggregate_waits),
    )


def _recompute_occupancy(
    change: Transaction, reported: DataFrame, staging: FactStaging
) -> None:
    """Recompute occupancy for the reported snapshots, deleting any corrected to zero beds."""
    join_keys = list(OCCUPANCY.key)
    affected_keys_df = (
        reported.select(join_keys)
        .filter(UTILIZATION.constraints["snapshot_ts"])
        .distinct()
    )
    months = get_affected_months(OCCUPANCY, affected_keys_df)
    _, facts_df = split_by_keys(
        change.read(UTILIZATION.table, months), affected_keys_df, join_keys
    )
    unaffected_df, candidates_df = split_by_keys(
        change.read(OCCUPANCY, months), affected_keys_df, join_keys
    )
    unchanged_df = unaffected_df.unionByName(
        candidates_df.join(affected_keys_df, join_keys, "left_anti")
    )
    recomputed_df = marts.occupancy_hourly(
        staging.snapshots_of(facts_df.join(affected_keys_df, join_keys, "left_semi"))
    )
    change.replace(
        OCCUPANCY, recomputed_df.unionByName(unchanged_df), months, rebalance=False
    )


def _recompute_admissions(
    change: Transaction, added: DataFrame, staging: FactStaging
) -> None:
    if months := get_affected_months(ADMISSIONS.table, added):
        stays_df = stage_stays(change.read(ADMISSIONS.table, months), staging.as_of)
        unchanged_df = change.read(ADMISSIONS_BY_DIAGNOSIS).filter(
            ~col("month_start").isin(months)
        )
        recomputed_df = marts.admissions_by_diagnosis(stays_df, staging.diagnoses())
        change.replace(ADMISSIONS_BY_DIAGNOSIS, recomputed_df.unionByName(unchanged_df))


def _aggregate_affected_hours(
    reader: TableReader,
    event_table: Table,
    added: DataFrame,
    mart: Table,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the hourly mart rows affected by new events, re-aggregated from all their events.

    Events are pre-filtered without a shuffle; the exact key match runs on the aggregated rows.
    """
    if not reader.has(mart):
        return aggregate_fn(reader.read(event_table))
    hour_bucket = hour_floor(event_table.month_of).alias("hour_bucket")
    affected_keys_df = added.select("*", hour_bucket).select(*mart.key)
    events_df = reader.read(
        event_table, get_affected_months(event_table, added)
    ).select("*", hour_bucket)
    _, candidates_df = split_by_keys(events_df, affected_keys_df, mart.key)
    hourly_df = aggregate_fn(candidates_df.drop("hour_bucket"))
    return hourly_df.join(affected_keys_df.distinct(), list(mart.key), "left_semi")


def _upsert_waits(change: Transaction, mart: Table, hourly_df: DataFrame) -> None:
    """Upsert hourly metrics into a wait mart and recompute the rolling averages that include them.

    A table of row counts per hospital and month identifies the partitions that hold the required
    preceding and following rows. Only those partitions are read, and only the ones with an affected
    average are rewritten.
    """
    counts_table = Table("ops", f"{mart.name}_tally", ("hospital_id", "month"))
    if not change.has(mart):
        change.replace(
            counts_table,
            _tally(change.append(mart, marts.with_rolling_wait(hourly_df))),
        )
        return
    if not change.has(counts_table):
        change.replace(counts_table, _tally(change.read(mart)))

    window = ordered_window(["hospital_id"], "hour_bucket")
    with cached(hourly_df), cached(
        _months_in_rolling_window(change.read(counts_table), hourly_df)
    ) as months_df:
        months = [
            month.isoformat()
            for (month,) in months_df.select("month").distinct().collect()
        ]
        unchanged_df = (
            change.read(mart, months)
            .withColumn("month", month_start("hour_bucket"))
            .join(months_df, list(counts_table.key), "left_semi")
            .join(hourly_df, list(mart.key), "left_anti")
            .select(*hourly_df.columns, lit(False).alias("is_new"))
        )
        last_new_row_number = F.max(when(col("is_new"), col("place"))).over(window)
        recomputed_df = (
            marts.with_rolling_wait(
                hourly_df.withColumn("is_new", lit(True)).union(unchanged_df)
            )
            .withColumn("place", row_number().over(window))
            .withColumn("rows_since", col("place") - last_new_row_number)
            .filter(col("rows_since") < marts.ROLLING_HOURS)
            .drop("is_new", "place", "rows_since")
        )
        rewritten_df = upsert(change, mart, recomputed_df)
    upsert(change, counts_table, _tally(rewritten_df))


def _tally(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy(
        "hospital_id", month_start("hour_bucket").alias("month")
    ).count()


def _months_in_rolling_window(counts_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Return each hospital's months within one row-based rolling window of its given hours."""
    month = month_start("hour_bucket")
    month_ranges_df = hourly_df.groupBy("hospital_id").agg(
        F.min(month).alias("first"), F.max(month).alias("last")
    )
    window = ordered_window(["hospital_id"], "month")
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    rows_until_first = F.sum(expr("IF(month < first, count, 0)")).over(following_window)
    rows_since_last = F.sum(expr("IF(month > last, count, 0)")).over(preceding_window)
    return (
        counts_df.join(month_ranges_df, "hospital_id")
        .withColumn("rows_between", greatest(rows_until_first, rows_since_last, lit(0)))
        .filter(col("rows_between") < marts.ROLLING_HOURS - 1)
        .select("hospital_id", "month")
    )
