"""Feature tables for forecasting: rolling means, lags, calendar fields and sequence windows.

Windows are row-based and ordered by time, so gaps in a series do not reduce their size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    expr,
    hour,
    row_number,
    sin,
    sort_array,
    struct,
    when,
)

from wardcast.forecasting.series import (
    HOURS_PER_WEEK,
    get_observed_waits,
    get_zone_demand,
)
from wardcast.functions.calendar import calendar_fields, is_weekend
from wardcast.functions.measures import exceeds
from wardcast.operators.series import (
    with_position,
    split_into_overlapping_blocks,
    ordered_window,
    trailing_mean,
)
from wardcast.session import cached
from wardcast.sources.warehouse import Transaction, Table

SEQUENCE_WINDOWS = Table("features", "ambulance_windows", ("zone", "target_ts"))
SEQUENCE_SCALING = Table("features", "ambulance_scaling", ("zone",))

# Rolling mean window sizes, in rows, and the lag features for each target.
ROLLING_WINDOW_SIZES = {"roll_6h": 6, "roll_24h": 24, "roll_7d": 168}
OCCUPANCY_LAGS = (1, 24, 168)
WAIT_LAGS = (1, 2, 24)
AMBULANCE_LAGS = (1, 24, 168)

# The zone measures to standardise, and all six features of each time step in a window.
SCALED_MEASURES = ("y", "temp_c", "precip_mm")
STEP_FEATURES = (*SCALED_MEASURES, "hour_sin", "hour_cos", "is_weekend")

_CALENDAR_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "month_number",
    "is_weekend",
    "is_winter",
    "is_holiday",
)
_FEATURE_BLOCK_POINTS = 20_000
_WINDOW_BLOCK_POINTS = 1_000


def build_occupancy_features(
    occupancy: DataFrame, block_points: int = _FEATURE_BLOCK_POINTS
) -> DataFrame:
    """Build features per ward and snapshot.

    A ward can send any number of snapshots per hour, so its series is split into overlapping blocks
    to avoid processing it all in a single task.
    """
    ward_keys = ["hospital_id", "department_id"]
    points = with_position(
        occupancy.selectExpr(*ward_keys, "snapshot_ts AS ts", "occupancy_rate AS y"),
        ward_keys,
    )
    blocks = split_into_overlapping_blocks(points, block_points, reach=HOURS_PER_WEEK)
    feature_cols = _rolling_and_lag_features(
        ordered_window([*ward_keys, "block"]), OCCUPANCY_LAGS
    )
    features = blocks.select(*ward_keys, "ts", "y", *feature_cols, "is_context").filter(
        "NOT is_context"
    )
    return _finalize_features(features.drop("is_context"))


def build_wait_features(er_waits: DataFrame) -> DataFrame:
    """Build features for each hospital and hour with visits."""
    points = get_observed_waits(er_waits).withColumnRenamed("avg_wait_minutes", "y")
    return _finalize_features(
        points.select(
            "*", *_rolling_and_lag_features(ordered_window(["hospital_id"]), WAIT_LAGS)
        )
    )


def build_ambulance_features(zone_hours: DataFrame) -> DataFrame:
    """Build features for each zone and hour with calls.

    Hours without weather data contribute to lags and rolling means but are dropped from the output.
    """
    points = get_zone_demand(zone_hours)
    return _finalize_features(
        points.select(
            "*", *_rolling_and_lag_features(ordered_window(["zone"]), AMBULANCE_LAGS)
        )
    )


def _rolling_and_lag_features(window: WindowSpec, lags: Sequence[int]) -> list[Column]:
    means = [
        trailing_mean("y", size, window).alias(name)
        for name, size in ROLLING_WINDOW_SIZES.items()
    ]
    return means + [F.lag("y", lag).over(window).alias(f"lag_{lag}") for lag in lags]


def _finalize_features(features: DataFrame) -> DataFrame:
    """Drop rows with missing features, including warm-up rows, and add calendar fields."""
    return features.dropna().select("*", *calendar_fields("ts", *_CALENDAR_FEATURES))


def safe_stddev(stddev: Column) -> Column:
    """Return the standard deviation as a safe divisor: 1 if it is undefined or nearly zero."""
    return when(exceeds(stddev, 0), stddev).otherwise(1.0)


def standardise(measure: str) -> Column:
    """Return a measure's z-score from its ``_mean`` and ``_sd`` columns. Nulls become 0."""
    return expr(f"coalesce(({measure} - {measure}_mean) / {measure}_sd, 0D)")


def store_sequence_windows(txn: Transaction, zone_hours: DataFrame) -> DataFrame:
    """Store each zone's scaling parameters and week-long input windows, and return the windows."""
    with cached(get_zone_demand(zone_hours)) as demand:
        scaling = demand.groupBy("zone").agg(
            *[avg(name).alias(f"{name}_mean") for name in SCALED_MEASURES],
            *[
                safe_stddev(F.stddev(name)).alias(f"{name}_sd")
                for name in SCALED_MEASURES
            ],
        )
        demand_with_scaling = demand.join(
            txn.replace(SEQUENCE_SCALING, scaling), "zone"
        )
        return txn.replace(
            SEQUENCE_WINDOWS, _build_sequence_windows(demand_with_scaling)
        )


def _build_sequence_windows(demand_with_scaling: DataFrame) -> DataFrame:
    """Build one row per target, with each feature as an array of preceding steps, oldest first.

    The windows are 168 times the size of the series. They are sliced from blocks of the series
    after the last shuffle, so the expanded data is never shuffled. ``weighted_sum`` is a
    position-weighted checksum of a window's features that detects missing or reordered steps.
    """
    angle = hour("ts") * (2 * math.pi / 24)
    step = struct(
        "ts",
        *[standardise(name).alias(name) for name in SCALED_MEASURES],
        sin(angle).alias("hour_sin"),
        cos(angle).alias("hour_cos"),
        is_weekend("ts").cast("double").alias("is_weekend"),
    )
    step_total = " + ".join(f"step.{name}" for name in STEP_FEATURES)
    position = row_number().over(ordered_window(["zone"])) - 1
    points = demand_with_scaling.select(
        "zone", step.alias("step"), position.alias("position")
    )
    # An explicit partition count stops AQE from coalescing partitions by their size before slicing.
    num_partitions = int(
        demand_with_scaling.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks = (
        split_into_overlapping_blocks(
            points, _WINDOW_BLOCK_POINTS, reach=HOURS_PER_WEEK
        )
        .repartition(num_partitions, "zone", "block")
        .groupBy("zone", "block")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            "zone",
            *[f"steps.{name} AS {name}" for name in ("ts", *STEP_FEATURES)],
            f"transform(steps, step -> {step_total}) AS totals",
        )
    )
    weighted_totals = f"transform(slice(totals, first, {HOURS_PER_WEEK}), (total, n) -> (n + 1) * total)"
    return (
        blocks.selectExpr("*", "posexplode(ts) AS (earlier, target_ts)")
        .withColumn("first", col("earlier") - HOURS_PER_WEEK + 1)
        .filter("first > 0")
        .selectExpr(
            "zone",
            "target_ts",
            "element_at(ts, first) AS window_start",
            "y[earlier] AS target",
            f"aggregate({weighted_totals}, 0D, (so_far, part) -> so_far + part) AS weighted_sum",
            *[
                f"slice({name}, first, {HOURS_PER_WEEK}) AS {name}"
                for name in STEP_FEATURES
            ],
        )
    )
