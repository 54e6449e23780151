"""Queries for the staging layer, marts, incremental mart refreshes and serving layer."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardcast.functions.clock import month_start
from wardcast.plans import (
    mart_build,
    mart_refresh,
    marts,
    percentiles,
    serving,
    staging,
)
from wardcast.plans.staging import FeedStaging, Staging
from wardcast.queries.context import (
    FIRST_FACT_RUN,
    REPORTING_TIME,
    create_live_marts,
    create_warehouse,
    run_initial_and_incremental,
    write_and_read_back,
)
from wardcast.session import union_all
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Transaction, Warehouse


def _register_staging_view(feed: str, staged_df: DataFrame) -> DataFrame:
    view_df = staged_df.drop("ingest_seq", "landed_at", "batch_id", "patient_pseudo_id")
    view_df.createOrReplaceTempView(staging.view_name(feed))
    return view_df


def stage_admissions(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return staged admissions and register them as the temp view ``stg_admissions``."""
    admissions_df = staging.stays(Feeds(spark, data_dir).read("admissions"), as_of)
    id_columns = (
        "source_record_id",
        "admit_ts",
        "hospital_id",
        "department_id",
        "icd10_code",
    )
    return _register_staging_view(
        "admissions",
        admissions_df.select(*id_columns, "discharge_ts", "los_hours", "derived"),
    )


def stage_er_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ER visits, cap wait times and register the temp view ``stg_er_visits``."""
    return _register_staging_view(
        "er_visits", staging.visits(Feeds(spark, data_dir).read("er_visits"))
    )


def stage_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bed snapshots, enforce valid ranges and register the view ``stg_utilization``."""
    return _register_staging_view(
        "utilization",
        create_live_marts(spark, data_dir).staging.snapshots().drop("region"),
    )


def stage_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ambulance dispatches and register the temp view ``stg_dispatches``."""
    return _register_staging_view(
        "dispatches", staging.calls(Feeds(spark, data_dir).read("dispatches"))
    )


def mart_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy rate and patient-to-staff ratio per ward and snapshot."""
    return write_and_read_back(
        marts.OCCUPANCY, create_live_marts(spark, data_dir).occupancy()
    )


def mart_er_wait_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ER visit counts and waits per hospital, with a seven-day rolling average."""
    return write_and_read_back(
        marts.ER_WAITS, create_live_marts(spark, data_dir).er_waits()
    )


def mart_ambulance_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ambulance dispatch counts, response times and weather per zone."""
    return write_and_read_back(
        marts.ZONE_HOURS, create_live_marts(spark, data_dir).zone_hours()
    )


def mart_admissions_by_diagnosis(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return monthly admission counts and mean length of stay per diagnosis."""
    monthly_df = create_live_marts(spark, data_dir, as_of).admissions_by_diagnosis()
    return write_and_read_back(marts.ADMISSIONS_BY_DIAGNOSIS, monthly_df)


def mart_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest occupancy forecast for each entity and hour with the actual value."""
    return write_and_read_back(
        marts.FORECAST_VS_ACTUAL,
        create_live_marts(spark, data_dir).forecast_vs_actual(),
    )


def staff_ratio_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean patient-to-staff ratio by date, shift and department."""
    return marts.staff_ratio_by_shift(create_live_marts(spark, data_dir).occupancy())


def _build_and_refresh_mart(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    refresh: Callable[[Transaction, Staging], None],
) -> Warehouse:
    def run_refresh(txn: Transaction, feeds: Feeds) -> None:
        refresh(txn, FeedStaging(feeds, REPORTING_TIME))

    return run_initial_and_incremental(
        Feeds(spark, data_dir), feed, FIRST_FACT_RUN, run_refresh
    )


def refresh_occupancy_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy mart after a full build and an incremental refresh a week later."""
    warehouse = _build_and_refresh_mart(
        spark, data_dir, "utilization", mart_refresh.refresh_occupancy
    )
    return warehouse.read(marts.OCCUPANCY).select(
        *marts.OCCUPANCY.key, "beds_total", "occupancy_rate", "is_capacity_alert"
    )


def refresh_er_wait_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ER wait mart after a full build and an incremental refresh a week later."""
    warehouse = _build_and_refresh_mart(
        spark, data_dir, "er_visits", mart_refresh.refresh_er_waits
    )
    return warehouse.read(marts.ER_WAITS)


def refresh_ambulance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ambulance mart after a full build and an incremental refresh a week later."""
    warehouse = _build_and_refresh_mart(
        spark, data_dir, "dispatches", mart_refresh.refresh_zone_hours
    )
    return warehouse.read(marts.ZONE_HOURS)


def daily_mart_build(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Run the daily mart job and return a row count and control total per mart and month."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark)
    predictions_df = feeds.read("forecast_predictions")
    mart_build.build_marts(FeedStaging(feeds, as_of), predictions_df, warehouse, as_of)
    control_specs = [
        (marts.OCCUPANCY, "snapshot_ts", "occupancy_rate"),
        (marts.ER_WAITS, "hour_bucket", "wait_7d_rolling_avg"),
        (marts.ZONE_HOURS, "hour_bucket", "p90_response_minutes"),
        (marts.ADMISSIONS_BY_DIAGNOSIS, "month_start", "admission_count"),
        (marts.FORECAST_VS_ACTUAL, "forecast_ts", "ape"),
    ]
    measures_df = union_all(
        warehouse.read(mart).select(
            lit(mart.name).alias("mart"),
            month_start(time_col).alias("month_start"),
            col(measure_col).cast("double").alias("measure"),
        )
        for mart, time_col, measure_col in control_specs
    )
    return measures_df.groupBy("mart", "month_start").agg(
        count("*").alias("row_count"), F.sum("measure").alias("measure_sum")
    )


def serving_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving tables and return the row count, time range and control total of each."""
    warehouse = create_warehouse(spark)
    serving.publish(create_live_marts(spark, data_dir), warehouse)
    control_specs = [
        (serving.V_OCCUPANCY, "snapshot_ts", "patients_per_staff"),
        (serving.V_ER_WAITS, "hour_bucket", "p90_wait_minutes"),
        (serving.V_ZONE_HOURS, "hour_bucket", "avg_response_minutes"),
        (
            serving.V_STAFF_RATIO,
            "CAST(shift_date AS TIMESTAMP_NTZ)",
            "avg_patients_per_staff",
        ),
    ]
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"min({time_expr}) AS first_ts",
            f"max({time_expr}) AS last_ts",
            f"sum({measure_col}) AS measure_sum",
        )
        for table, time_expr, measure_col in control_specs
    )


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail wait time percentiles per hospital and month."""
    visits_df = staging.visits(Feeds(spark, data_dir).read("er_visits"))
    return percentiles.monthly_wait_percentiles(visits_df)


def approx_response_p90_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily sketches into approximate p90 response times at three grains."""
    dispatches_df = staging.calls(Feeds(spark, data_dir).read("dispatches"))
    sketches_df = write_and_read_back(
        percentiles.RESPONSE_SKETCHES,
        percentiles.daily_response_sketches(dispatches_df),
    )
    return percentiles.response_p90_rollup(sketches_df)
