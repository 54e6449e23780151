"""Queries that replay a full feed through a streaming job in batches, restarting it for each."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardcast.functions.clock import timestamp_lit
from wardcast.plans import marts
from wardcast.plans.backfill import backfill
from wardcast.plans.facts import ER_VISITS
from wardcast.plans.mart_refresh import LIVE_ER_WAITS, LIVE_ZONE_HOURS
from wardcast.queries.context import FIRST_FACT_RUN, REPORTING_TIME, create_warehouse
from wardcast.session import union_all
from wardcast.sources.feeds import FACT_FEEDS, Feeds
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming import figures, ingest
from wardcast.streaming.runner import StreamJob, replay


def _run_stream_job(spark: SparkSession, data_dir: str, job: StreamJob) -> Warehouse:
    warehouse = create_warehouse(spark)
    replay(job, Feeds(spark, data_dir).read(job.feed), warehouse)
    return warehouse


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    cutover_ts: datetime = FIRST_FACT_RUN,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Backfill rows landed by ``cutover_ts``, stream the rest and return daily totals per mart."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark)
    backfill(feeds.landed_by(cutover_ts, *FACT_FEEDS), warehouse, as_of)
    post_cutover_df = feeds.bundled().filter(
        col("landed_at") > timestamp_lit(cutover_ts)
    )
    replay(ingest.live_warehouse(feeds, as_of), post_cutover_df, warehouse)
    control_specs = [
        (marts.OCCUPANCY, "snapshot_ts", "beds_occupied", "occupancy_rate"),
        (marts.ER_WAITS, "hour_bucket", "visit_count", "wait_7d_rolling_avg"),
        (marts.ZONE_HOURS, "hour_bucket", "dispatch_count", "p90_response_minutes"),
        (
            marts.ADMISSIONS_BY_DIAGNOSIS,
            "month_start",
            "admission_count",
            "avg_los_hours",
        ),
    ]
    return union_all(
        warehouse.read(mart)
        .groupBy(
            lit(mart.name).alias("mart"), col(time_col).cast("date").alias("mart_date")
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(count_col).alias("count_sum"),
            F.sum(measure_col).alias("measure_sum"),
        )
        for mart, time_col, count_col, measure_col in control_specs
    )


def stream_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ER visits through the quality gate and return the loaded fact rows."""
    warehouse = _run_stream_job(
        spark, data_dir, ingest.gated_load(Feeds(spark, data_dir))
    )
    columns = (
        "batch_id",
        "time_key",
        *ER_VISITS.required_ids,
        "triage_level",
        "wait_minutes",
    )
    return warehouse.read(ER_VISITS.table).select(*ER_VISITS.table.key, *columns)


def stream_admissions_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed admissions, keeping the first record received for each."""
    warehouse = _run_stream_job(spark, data_dir, ingest.admissions_dedupe())
    admissions_df = warehouse.read(ingest.DISTINCT_ADMISSIONS)
    return admissions_df.drop("landed_at", "patient_pseudo_id", "discharge_ts")


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed ambulance dispatches labelled as accepted, late or undated."""
    return ingest.read_routed_dispatches(
        _run_stream_job(spark, data_dir, ingest.late_routing())
    )


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streamed prediction for each model, entity and hour."""
    warehouse = _run_stream_job(spark, data_dir, ingest.latest_forecast())
    return warehouse.read(ingest.LATEST_FORECASTS).drop("prediction_id")


def stream_occupancy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy table after upserting streamed snapshots and their corrections."""
    warehouse = _run_stream_job(
        spark, data_dir, figures.occupancy_upsert(Feeds(spark, data_dir))
    )
    return warehouse.read(figures.LIVE_OCCUPANCY).drop("ingest_seq")


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity alerts triggered by streamed snapshots."""
    return _run_stream_job(spark, data_dir, figures.capacity_alerts()).read(
        figures.CAPACITY_ALERTS
    )


def stream_ambulance_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ambulance mart, incrementally updated from streamed dispatches."""
    return _run_stream_job(spark, data_dir, figures.ambulance_zone_hours()).read(
        LIVE_ZONE_HOURS
    )


def stream_er_wait_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ER wait mart, incrementally updated from streamed visits."""
    return _run_stream_job(spark, data_dir, figures.er_wait_rolling()).read(
        LIVE_ER_WAITS
    )


def stream_er_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ER metrics for the hourly windows closed by the watermark."""
    return _run_stream_job(spark, data_dir, figures.er_closed_hours()).read(
        figures.CLOSED_HOURS
    )
