"""Streaming jobs that ingest feeds into warehouse tables.

Spark's built-in watermark silently drops late rows and evicts old keys. These jobs must do neither,
so they store high-water marks and keys in the warehouse, where each micro-batch reads only the
time range it covers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import StructType

from wardcast.functions.clock import utc_now
from wardcast.operators.dedupe import first_per_key
from wardcast.operators.merge import insert_new, merge
from wardcast.plans import dead_letters, high_water
from wardcast.plans.facts import ADMISSIONS, ER_VISITS, FACTS, UTILIZATION, Fact
from wardcast.plans.loading import load_batches
from wardcast.plans.mart_refresh import recompute_marts
from wardcast.session import run_in_parallel, union_all
from wardcast.sources.feeds import (
    COMBINED_FEED,
    ROW_INDEX,
    SCHEMAS,
    Feeds,
    with_row_index,
)
from wardcast.sources.warehouse import Transaction, Table, TableReader
from wardcast.streaming.runner import StreamJob

DISTINCT_ADMISSIONS = Table("staging", "admissions", ADMISSIONS.table.key, "admit_ts")
ON_TIME_DISPATCHES = Table(
    "staging", "timely_dispatches", ("ingest_seq",), "dispatch_ts"
)
LATEST_FORECASTS = Table(
    "marts", "latest_forecasts", ("model_name", "entity", "forecast_ts"), "forecast_ts"
)

MISSING_EVENT_TIME_REASON = "undated: the row has no event time"


def gated_load(dimensions: Feeds, fact: Fact = ER_VISITS) -> StreamJob:
    """Run one feed's hourly load as a stream. Dimensions are reloaded for each micro-batch."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        load_batches(txn, {fact: batch_df}, dimensions, gated=True)

    return StreamJob(
        f"gated_{fact.feed}", fact.feed, "landed_at", write_batch, with_row_index
    )


def live_warehouse(dimensions: Feeds, as_of: datetime | None = None) -> StreamJob:
    """Run the hourly load of all four fact feeds as a stream, refreshing the marts incrementally.

    The job resumes from a backfill or hourly loads into the same tables. Facts and marts commit in
    one transaction, so the marts always match a full rebuild. Stays after ``as_of`` (default: now)
    are not counted yet.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        def select_feed(feed: str) -> DataFrame:
            columns = StructType.fromDDL(SCHEMAS[feed]).names
            return batch_df.filter(col("feed") == feed).select(*columns, ROW_INDEX)

        incoming = {fact: select_feed(fact.feed) for fact in FACTS}
        inserted = load_batches(txn, incoming, dimensions, gated=True)
        # Bed counts may update existing rows, so recompute for all incoming utilization rows.
        recompute_marts(
            txn, inserted | {UTILIZATION: incoming[UTILIZATION]}, as_of or utc_now()
        )

    return StreamJob(
        "live_warehouse", COMBINED_FEED, "landed_at", write_batch, with_row_index
    )


def admissions_dedupe() -> StreamJob:
    """Deduplicate admissions, keeping the first record however late a duplicate arrives."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = batch_df.dropna(subset=list(DISTINCT_ADMISSIONS.key))
        deduped_df = first_per_key(
            valid_df, DISTINCT_ADMISSIONS.key, "ingest_seq", packed=True
        )
        insert_new(txn, DISTINCT_ADMISSIONS, deduped_df)

    return StreamJob("admissions_dedupe", "admissions", "ingest_seq", write_batch)


def late_routing() -> StreamJob:
    """Accept dispatches within the grace period and route the rest to the dead-letter queue."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        event_ts = col("dispatch_ts")
        name = ON_TIME_DISPATCHES.name
        prev_mark = high_water.read_high_water_marks(txn)[name]
        marks_df = high_water.record(
            txn, name, high_water.batch_marks(batch_df, event_ts, prev_mark)
        )
        with_marks_df = high_water.with_high_water_marks(
            batch_df, marks_df.drop("feed")
        )
        is_on_time = (event_ts >= high_water.cutoff()).eqNullSafe(True)
        columns = batch_df.drop(ROW_INDEX).columns
        on_time_df = with_marks_df.filter(is_on_time).select(*columns).distinct()
        reason = when(event_ts.isNull(), MISSING_EVENT_TIME_REASON).otherwise(
            dead_letters.LATE_REASON
        )
        dlq_df = dead_letters.as_letters(
            with_marks_df.filter(~is_on_time), columns, name, reason
        )
        run_in_parallel(
            txn.spark,
            [
                lambda: txn.append(ON_TIME_DISPATCHES, on_time_df),
                lambda: txn.append(dead_letters.QUEUE, dlq_df),
            ],
        )
        high_water.advance_marks(txn, marks_df)

    return StreamJob(
        "late_routing", "dispatches", "landed_at", write_batch, with_row_index
    )


def read_routed_dispatches(reader: TableReader) -> DataFrame:
    """Return each dispatch with the route ``late_routing`` assigned and the cutoff it applied."""
    columns = ["ingest_seq", "source_record_id", "dispatch_ts"]
    dlq_df = reader.read(dead_letters.QUEUE).filter(
        col("source_table") == ON_TIME_DISPATCHES.name
    )
    routed_df = union_all(
        [
            reader.read(ON_TIME_DISPATCHES).selectExpr(
                *columns, "landed_at", "'accepted' AS route"
            ),
            dead_letters.decode(dlq_df, "dispatches").selectExpr(
                *columns,
                "landed_at",
                "IF(dispatch_ts IS NULL, 'undated', 'late') AS route",
            ),
        ]
    )
    marks_df = reader.read(high_water.BATCH_HIGH_WATER_MARKS).filter(
        col("feed") == ON_TIME_DISPATCHES.name
    )
    with_marks_df = high_water.with_high_water_marks(routed_df, marks_df.drop("feed"))
    return with_marks_df.select(*columns, high_water.cutoff().alias("cutoff"), "route")


def latest_forecast() -> StreamJob:
    """Upsert the latest prediction per model, entity and hour, regardless of arrival order."""
    order_cols = ("predicted_at", "prediction_id")
    value_cols = (*order_cols, "yhat", "yhat_lower", "yhat_upper")

    def resolve_latest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*LATEST_FORECASTS.key)
            .agg(
                max_by(struct(*value_cols), struct(*order_cols)).alias("newest"),
                F.sum("version_count").alias("version_count"),
            )
            .select(*LATEST_FORECASTS.key, "newest.*", "version_count")
        )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = batch_df.selectExpr(
            *LATEST_FORECASTS.key, *value_cols, "1L AS version_count"
        )
        merge(txn, LATEST_FORECASTS, updates_df, resolve_latest)

    return StreamJob(
        "latest_forecast", "forecast_predictions", "prediction_id", write_batch
    )
