"""Operational alert rules, evaluated at run time or replayed over historical data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from wardcast import domain
from wardcast.functions.clock import add_hours, explode_hours, hour_ceiling, since
from wardcast.functions.measures import exceeds
from wardcast.plans.dashboards import predicted_surge
from wardcast.plans.marts import Marts
from wardcast.session import union_all

# Each rule's lookback window in hours or, for the surge rule, its forecast horizon.
CAPACITY_HOURS = 1
SPIKE_HOURS = 2
SURGE_HOURS = 4
DRIFT_HOURS = 168
RESPONSE_HOURS = 3


def evaluate_alerts(
    marts: Marts, predictions: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row per rule with its ``observed`` value, ``threshold`` and ``fired`` flag."""

    def hours_ago(hours: int) -> datetime:
        return run_time - timedelta(hours=hours)

    rate = col("occupancy_rate")
    observations = [
        _evaluate_rules(
            marts.since(hours_ago(CAPACITY_HOURS)).occupancy(),
            ("capacity_breach", count_if(rate >= domain.CAPACITY_BREACH_THRESHOLD), 0),
            (
                "critical_capacity",
                count_if(rate >= domain.CAPACITY_CRITICAL_THRESHOLD),
                0,
            ),
        ),
        _evaluate_rules(
            marts.since(hours_ago(SPIKE_HOURS)).er_waits(),
            ("er_wait_spike", F.max(_spike_ratio()), domain.WAIT_SPIKE_RATIO),
        ),
        _evaluate_rules(
            predicted_surge(predictions, run_time, timedelta(hours=SURGE_HOURS)),
            ("predicted_surge", F.max("max_yhat_upper"), domain.SURGE_OCCUPANCY),
        ),
        _evaluate_rules(
            marts.forecast_vs_actual().filter(
                since("forecast_ts", hours_ago(DRIFT_HOURS))
            ),
            ("forecast_drift", avg("ape"), domain.DRIFT_MAPE_THRESHOLD),
        ),
        _evaluate_rules(
            marts.since(hours_ago(RESPONSE_HOURS)).zone_hours(),
            (
                "response_degradation",
                F.max("p90_response_minutes"),
                domain.SLOW_RESPONSE_MINUTES,
            ),
        ),
    ]
    fired = exceeds(col("observed"), col("threshold"))
    return union_all(observations).withColumn("fired", fired)


def capacity_history(occupancy: DataFrame) -> DataFrame:
    """Return the hourly checks at which each hospital would have triggered a capacity alert.

    Each breach is exploded into the one or two checks that cover it, which avoids a range join.
    """
    checks = explode_hours(
        hour_ceiling("snapshot_ts"), add_hours("snapshot_ts", CAPACITY_HOURS)
    )
    return (
        occupancy.filter("is_capacity_alert")
        .select("hospital_id", "occupancy_rate", checks.alias("checked_at"))
        .groupBy("hospital_id", "checked_at")
        .agg(
            count("*").alias("breach_count"),
            count_if(col("occupancy_rate") >= domain.CAPACITY_CRITICAL_THRESHOLD).alias(
                "critical_count"
            ),
            F.max("occupancy_rate").alias("max_occupancy"),
        )
    )


def wait_spike_alert_history(er_waits: DataFrame) -> DataFrame:
    """Return hospital-hours whose ratio of wait to rolling average exceeds the spike threshold."""
    return (
        er_waits.drop("p90_wait_minutes")
        .withColumn("spike_ratio", _spike_ratio())
        .filter(exceeds(col("spike_ratio"), domain.WAIT_SPIKE_RATIO))
    )


def response_history(zone_hours: DataFrame) -> DataFrame:
    """Return the hourly checks at which a zone had a slow p90 response in the lookback window."""
    checks = explode_hours(
        add_hours("hour_bucket", 1), add_hours("hour_bucket", RESPONSE_HOURS)
    )
    return (
        zone_hours.filter(
            exceeds(col("p90_response_minutes"), domain.SLOW_RESPONSE_MINUTES)
        )
        .select("zone", "p90_response_minutes", checks.alias("checked_at"))
        .groupBy("zone", "checked_at")
        .agg(
            count("*").alias("slow_hours"),
            F.max("p90_response_minutes").alias("max_p90_response"),
        )
    )


def _spike_ratio() -> Column:
    return try_divide("avg_wait_minutes", "wait_7d_rolling_avg")


def _evaluate_rules(df: DataFrame, *rules: tuple[str, Column, float]) -> DataFrame:
    """Evaluate (alert, metric, threshold) rules in a single pass and return one row per rule."""
    observations = [
        struct(
            lit(alert).alias("alert"),
            metric.cast("double").alias("observed"),
            lit(float(threshold)).alias("threshold"),
        )
        for alert, metric, threshold in rules
    ]
    return df.agg(array(*observations).alias("readings")).select(inline("readings"))
