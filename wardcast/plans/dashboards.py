"""Queries for the operations, emergency and planning dashboards.

Each query takes its source mart as input. Time windows look back from ``as_of`` and have no upper
bound, so rows that are future-dated because of source clock skew are still included.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    timestamp_add,
    zeroifnull,
)

from wardcast.domain import (
    CAPACITY_CRITICAL_THRESHOLD,
    OCCUPANCY_MODEL,
    SURGE_OCCUPANCY,
)
from wardcast.functions.clock import hour_floor, timestamp_lit, month_start, since
from wardcast.plans.marts import OCCUPANCY

DAY, WEEK = timedelta(days=1), timedelta(days=7)


def occupancy_metrics() -> list[Column]:
    """Return aggregates for snapshot count and mean occupancy, not weighted by ward size."""
    return [
        count("*").alias("snapshot_count"),
        avg("occupancy_rate").alias("avg_occupancy"),
    ]


def occupancy_by_department(
    occupancy: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Operations: mean occupancy per department across all hospitals."""
    return (
        occupancy.filter(since("snapshot_ts", as_of - lookback))
        .groupBy("department_id")
        .agg(*occupancy_metrics())
    )


def forecast_overlay(
    forecast_vs_actual: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Operations: hourly actual occupancy versus the forecast and its upper bound."""
    return (
        forecast_vs_actual.filter(since("forecast_ts", as_of - lookback))
        .groupBy(hour_floor("forecast_ts").alias("hour_bucket"))
        .agg(
            *[
                avg(name).alias(f"avg_{name}")
                for name in ("actual", "yhat", "yhat_upper")
            ]
        )
    )


def staff_shortage_heatmap(
    occupancy: DataFrame, as_of: datetime, lookback: timedelta = 4 * WEEK
) -> DataFrame:
    """Operations: patients per staff member by weekday and hour."""
    return (
        occupancy.filter(since("snapshot_ts", as_of - lookback))
        .groupBy("day_of_week", "hour_of_day")
        .agg(avg("patients_per_staff").alias("avg_patients_per_staff"))
    )


def capacity_alert_panel(
    occupancy: DataFrame, as_of: datetime, lookback: timedelta = DAY, limit: int = 50
) -> DataFrame:
    """Operations: ward snapshots over the capacity threshold, highest occupancy first."""
    return (
        occupancy.filter(
            since("snapshot_ts", as_of - lookback) & col("is_capacity_alert")
        )
        .select(*OCCUPANCY.key, "occupancy_rate", "patients_per_staff")
        .withColumn("is_critical", col("occupancy_rate") >= CAPACITY_CRITICAL_THRESHOLD)
        .orderBy(
            desc("occupancy_rate"), desc("snapshot_ts"), "hospital_id", "department_id"
        )
        .limit(limit)
    )


def er_arrivals(
    er_waits: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Emergency: total arrivals across all hospitals."""
    recent = er_waits.filter(since("hour_bucket", as_of - lookback))
    return recent.agg(zeroifnull(F.sum("visit_count")).alias("arrivals"))


def wait_vs_rolling_average(
    er_waits: DataFrame, as_of: datetime, lookback: timedelta = 30 * DAY
) -> DataFrame:
    """Emergency: hourly wait time versus its 7-day rolling average, weighting hospitals equally."""
    return (
        er_waits.filter(since("hour_bucket", as_of - lookback))
        .groupBy("hour_bucket")
        .agg(
            count("*").alias("hospital_count"),
            avg("avg_wait_minutes").alias("avg_wait_minutes"),
            avg("wait_7d_rolling_avg").alias("avg_rolling_wait"),
        )
    )


def ambulance_activity(
    zone_hours: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Emergency: hourly dispatch counts per zone."""
    recent = zone_hours.filter(since("hour_bucket", as_of - lookback))
    return recent.select("zone", "hour_bucket", "dispatch_count")


def predicted_surge(
    predictions: DataFrame, as_of: datetime, horizon: timedelta = DAY
) -> DataFrame:
    """Emergency: maximum occupancy upper bound over the horizon, including superseded forecasts."""
    in_horizon = col("forecast_ts").between(
        timestamp_lit(as_of), timestamp_lit(as_of + horizon)
    )
    return (
        predictions.filter((col("model_name") == OCCUPANCY_MODEL) & in_horizon)
        .agg(
            count("*").alias("prediction_count"),
            F.max("yhat_upper").alias("max_yhat_upper"),
        )
        .withColumn(
            "is_surge", (col("max_yhat_upper") > SURGE_OCCUPANCY).eqNullSafe(True)
        )
    )


def demand_forecast(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Planning: mean forecast per target, entity and future hour."""
    return (
        predictions.filter(since("forecast_ts", as_of))
        .groupBy("target", "entity", hour_floor("forecast_ts").alias("hour_bucket"))
        .agg(count("*").alias("prediction_count"), avg("yhat").alias("avg_yhat"))
    )


def seasonal_capacity(occupancy: DataFrame) -> DataFrame:
    """Planning: mean occupancy by month and department over the full history."""
    month = month_start("snapshot_ts").alias("month_start")
    return occupancy.groupBy(month, "department_id").agg(*occupancy_metrics())


def efficiency_score(
    occupancy: DataFrame, as_of: datetime, months: int = 12
) -> DataFrame:
    """Planning: mean occupancy, discounted by the fraction of hours at critical capacity."""
    start = timestamp_add("MONTH", lit(-months), timestamp_lit(as_of))
    overloaded = (col("occupancy_rate") >= CAPACITY_CRITICAL_THRESHOLD).cast("double")
    return (
        occupancy.filter(col("snapshot_ts") >= start)
        .agg(*occupancy_metrics(), avg(overloaded).alias("overload_share"))
        .withColumn("efficiency_score", expr("avg_occupancy * (1 - overload_share)"))
    )


def admissions_by_chapter(admissions_by_diagnosis: DataFrame) -> DataFrame:
    """Planning: monthly admissions per diagnosis chapter."""
    return admissions_by_diagnosis.groupBy("month_start", "chapter").agg(
        F.sum("admission_count").alias("admission_count")
    )


def arrivals_by_calendar_hour(calendar: DataFrame, er_visits: DataFrame) -> DataFrame:
    """Planning: emergency arrivals per calendar hour, including hours with no arrivals."""
    arrivals = (
        er_visits.select("source_record_id", "arrival_ts")
        .filter("source_record_id IS NOT NULL AND arrival_ts IS NOT NULL")
        .distinct()
        .groupBy(hour_floor("arrival_ts").alias("ts"))
        .count()
    )
    return calendar.join(arrivals, "ts", "left").select(
        *calendar.columns, zeroifnull("count").alias("arrival_count")
    )
