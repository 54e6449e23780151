"""Hourly time series for model training, network-wide and per hospital or zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit

from wardcast.domain import OCCUPANCY_MODEL, WAIT_MODEL
from wardcast.functions.clock import hour_floor
from wardcast.operators.series import (
    interpolate_gaps,
    in_last_days,
    in_last_percent,
    in_last_points,
    ordered_window,
)
from wardcast.plans.marts import NETWORK, HourlyMarts
from wardcast.session import union_all

HOURS_PER_WEEK = 168
MAX_INTERPOLATED_HOURS = 3

# Holdout sizes for the different model types.
HOLDOUT_DAYS = 14
HOLDOUT_POINTS = HOURS_PER_WEEK
HOLDOUT_PERCENT = 15


def network_occupancy(occupancy: DataFrame, zone_hours: DataFrame) -> DataFrame:
    """Return hourly mean occupancy with the dispatch temperature, mean-imputed where missing."""
    rates_df = occupancy.groupBy(hour_floor("snapshot_ts").alias("ts")).agg(
        avg("occupancy_rate").alias("occupancy_rate")
    )
    joined_df = rates_df.join(
        _aggregate_network_calls(zone_hours).select("ts", "temp_c"), "ts", "left"
    )
    mean_temp = joined_df.agg(avg("temp_c")).scalar()
    return joined_df.withColumns(
        {
            "temp_c": coalesce("temp_c", mean_temp),
            "temp_imputed": col("temp_c").isNull(),
        }
    )


def network_emergencies(er_waits: DataFrame, zone_hours: DataFrame) -> DataFrame:
    """Join the hourly mean wait (hospitals weighted equally) with ambulance demand and weather."""
    joined_df = _aggregate_network_waits(er_waits).join(
        _aggregate_network_calls(zone_hours), "ts", "full"
    )
    return joined_df.fillna({"dispatch_count": 0})


def _aggregate_network_waits(er_waits: DataFrame) -> DataFrame:
    return er_waits.groupBy(col("hour_bucket").alias("ts")).agg(
        avg("avg_wait_minutes").alias("avg_wait_minutes")
    )


def _aggregate_network_calls(zone_hours: DataFrame) -> DataFrame:
    return zone_hours.groupBy(col("hour_bucket").alias("ts")).agg(
        F.sum("dispatch_count").alias("dispatch_count"),
        avg("avg_temp_c").alias("temp_c"),
        F.sum("total_precip_mm").alias("precip_mm"),
    )


@dataclass(frozen=True)
class NetworkMarts:
    """Adapter exposing the hourly marts as a single hospital and zone for network-level models."""

    marts: HourlyMarts

    def occupancy(self) -> DataFrame:
        return self.marts.occupancy().withColumn("hospital_id", lit(NETWORK))

    def er_waits(self) -> DataFrame:
        return _aggregate_network_waits(self.marts.er_waits()).selectExpr(
            f"'{NETWORK}' AS hospital_id", "ts AS hour_bucket", "avg_wait_minutes"
        )

    def zone_hours(self) -> DataFrame:
        return _aggregate_network_calls(self.marts.zone_hours()).selectExpr(
            f"'{NETWORK}' AS zone",
            "ts AS hour_bucket",
            "dispatch_count",
            "temp_c AS avg_temp_c",
            "precip_mm AS total_precip_mm",
        )


def compute_recent_means(
    marts: HourlyMarts, n_points: int = 2 * HOURS_PER_WEEK
) -> DataFrame:
    """Return the mean of the last ``n_points`` of each model's network-wide target series."""
    network_marts = NetworkMarts(marts)
    occupancy_by_hour = network_marts.occupancy().groupBy(
        hour_floor("snapshot_ts").alias("ts")
    )
    series_by_model = {
        OCCUPANCY_MODEL: occupancy_by_hour.agg(avg("occupancy_rate").alias("y")),
        WAIT_MODEL: interpolate_waits(network_marts.er_waits()).selectExpr(
            "ts", "avg_wait_minutes AS y"
        ),
    }
    return union_all(
        hourly_df.orderBy(desc("ts"))
        .limit(n_points)
        .agg(lit(name).alias("model_name"), avg("y").alias("recent_mean"))
        for name, hourly_df in series_by_model.items()
    )


def get_observed_waits(er_waits: DataFrame) -> DataFrame:
    """Return each hospital's mean wait for hours with at least one visit."""
    return er_waits.selectExpr("hospital_id", "hour_bucket AS ts", "avg_wait_minutes")


def interpolate_waits(er_waits: DataFrame) -> DataFrame:
    """Return each hospital's hourly wait, with the first hours of every gap interpolated."""
    return interpolate_gaps(
        get_observed_waits(er_waits),
        ["hospital_id"],
        "avg_wait_minutes",
        MAX_INTERPOLATED_HOURS,
    )


def get_zone_demand(zone_hours: DataFrame) -> DataFrame:
    """Return each zone's call count ``y`` and weather for hours with at least one call."""
    return zone_hours.selectExpr(
        "zone",
        "hour_bucket AS ts",
        "dispatch_count AS y",
        "avg_temp_c AS temp_c",
        "total_precip_mm AS precip_mm",
    )


def summarise_holdouts(demand: DataFrame) -> DataFrame:
    """Summarise the train/holdout split per zone for each of the three holdout schemes."""
    window = ordered_window(["zone"])
    schemes = {
        f"last_{HOLDOUT_DAYS}_days": in_last_days(HOLDOUT_DAYS, window),
        f"last_{HOLDOUT_POINTS}_points": in_last_points(HOLDOUT_POINTS, window),
        f"last_{HOLDOUT_PERCENT}_percent": in_last_percent(HOLDOUT_PERCENT, window),
    }
    return (
        demand.withColumns(schemes)
        .unpivot(["zone", "ts", "y"], list(schemes), "scheme", "is_holdout")
        .groupBy("zone", "scheme")
        .agg(
            expr("count_if(NOT is_holdout) AS train_points"),
            expr("count_if(is_holdout) AS holdout_points"),
            expr("max(ts) FILTER (WHERE NOT is_holdout) AS train_end"),
            expr("min(ts) FILTER (WHERE is_holdout) AS holdout_start"),
            expr("avg(y) FILTER (WHERE NOT is_holdout) AS train_mean"),
            expr("avg(y) FILTER (WHERE is_holdout) AS holdout_mean"),
        )
    )
