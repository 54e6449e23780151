"""Streaming jobs that maintain hourly metrics and alerts from raw feeds, with no quality gate.

Each job writes to its own tables. For marts built from fact tables, see ``ingest.live_warehouse``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    min_by,
    timestamp_seconds,
    when,
    window,
)

from wardcast.domain import (
    CAPACITY_BREACH_THRESHOLD,
    CAPACITY_CRITICAL_THRESHOLD,
    GRACE_HOURS,
)
from wardcast.functions.clock import seconds_since
from wardcast.operators.dedupe import first_per_key, last_per_key
from wardcast.operators.merge import insert_new, merge
from wardcast.plans import mart_refresh, marts, staging
from wardcast.plans.facts import ER_VISITS, UTILIZATION
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Transaction, Table
from wardcast.streaming.runner import StreamJob

LIVE_OCCUPANCY = Table("marts", "live_occupancy", UTILIZATION.table.key, "snapshot_ts")
CLOSED_HOURS = Table("marts", "er_closed_hours", marts.ER_WAITS.key, "hour_bucket")
CAPACITY_ALERTS = Table(
    "ops", "capacity_alerts", (*UTILIZATION.table.key, "alert_level"), "snapshot_ts"
)

ALERT_LEVELS = {
    "breach": CAPACITY_BREACH_THRESHOLD,
    "critical": CAPACITY_CRITICAL_THRESHOLD,
}


def occupancy_upsert(dimensions: Feeds) -> StreamJob:
    """Upsert the latest version of each snapshot. A correction to zero beds deletes the row."""

    def resolve_latest(df: DataFrame) -> DataFrame:
        return last_per_key(df, LIVE_OCCUPANCY.key, "ingest_seq").filter(
            "beds_total > 0"
        )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = (
            staging.get_latest_bed_counts(batch_df, dimensions.read("hospitals"))
            .withColumn("occupancy_rate", staging.occupancy_rate())
            .select(
                *LIVE_OCCUPANCY.key,
                "ingest_seq",
                "batch_id",
                "beds_total",
                "occupancy_rate",
            )
        )
        merge(
            txn,
            LIVE_OCCUPANCY,
            updates_df.select("*", marts.is_capacity_alert()),
            resolve_latest,
        )

    return StreamJob("occupancy_upsert", "utilization", "ingest_seq", write_batch)


def capacity_alerts() -> StreamJob:
    """Emit one alert per snapshot and level. Corrections can add alerts but never retract them."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        key = CAPACITY_ALERTS.key
        rate = col("occupancy_rate")
        levels = [
            when(rate >= threshold, level) for level, threshold in ALERT_LEVELS.items()
        ]
        alerts_df = (
            batch_df.dropna(subset=list(UTILIZATION.table.key))
            .filter("beds_total > 0 AND beds_occupied >= 0")
            .withColumn("occupancy_rate", staging.occupancy_rate())
            .withColumn("alert_level", explode(array_compact(array(*levels))))
            .selectExpr(*key, "occupancy_rate", "landed_at AS raised_at", "ingest_seq")
        )
        deduped_df = first_per_key(alerts_df, key, "ingest_seq")
        insert_new(txn, CAPACITY_ALERTS, deduped_df.drop("ingest_seq"))

    return StreamJob("capacity_alerts", "utilization", "ingest_seq", write_batch)


def ambulance_zone_hours() -> StreamJob:
    """Recompute the hourly zone aggregates affected by new calls, however late they arrive."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        mart_refresh.add_live_calls(txn, staging.calls(batch_df))

    return StreamJob("ambulance_zone_hours", "dispatches", "ingest_seq", write_batch)


def er_wait_rolling() -> StreamJob:
    """Recompute the hourly aggregates affected by new visits, and subsequent rolling averages."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        columns = (*ER_VISITS.table.key, "hospital_id", "wait_minutes", "ingest_seq")
        visits_df = staging.stage_visits(staging.filter_valid_visits(batch_df)).select(
            *columns
        )
        mart_refresh.add_live_visits(txn, visits_df)

    return StreamJob("er_wait_rolling", "er_visits", "ingest_seq", write_batch)


def er_closed_hours() -> StreamJob:
    """Emit each hospital's hourly aggregate once, after its grace period has passed.

    Emitted aggregates are final. To include late-arriving visits, use ``er_wait_rolling``.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Materialize to temporary Parquet so repeated reads don't rerun the stateful aggregation.
        with txn.folder.temporary("_streams/closing") as path:
            batch_df.write.parquet(path)
            visits_df = txn.spark.read.schema(batch_df.schema).parquet(path)
            txn.append(CLOSED_HOURS, marts.hourly_waits(visits_df))

    return StreamJob(
        "er_closed_hours",
        "er_visits",
        "arrival_ts",
        write_batch,
        visits_of_closed_hours,
    )


def visits_of_closed_hours(er_visits: DataFrame) -> DataFrame:
    """Buffer the first record of each visit until the watermark closes its hourly window.

    Spark then emits all visits in that window in one micro-batch and evicts them from state.
    """
    # Spark's watermark starts at the Unix epoch and would drop pre-1970 events. Measuring from
    # year 1 shifts every possible arrival time past it.
    shifted_ts = timestamp_seconds(seconds_since(datetime.min, "arrival_ts"))
    aggs = [
        min_by(name, "ingest_seq").alias(name)
        for name in ("hospital_id", "wait_minutes")
    ]
    return (
        staging.stage_visits(staging.filter_valid_visits(er_visits))
        .withColumn("clock", shifted_ts)
        .withWatermark("clock", f"{GRACE_HOURS} hours")
        .groupBy(*ER_VISITS.table.key, window("clock", "1 hour"))
        .agg(*aggs)
        .drop("window")
    )
