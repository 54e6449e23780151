"""Window operations on time series, one series per key.

An hourly series has at most 8,784 rows a year regardless of event volume, so a window partition is
small even for the busiest hospital. For series without that bound, use ``with_position`` and
``split_into_overlapping_blocks`` to split them into fixed-size blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
)

from wardcast.functions.clock import add_hours, epoch_hour


def ordered_window(keys: Sequence[str], time_col: str = "ts") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time_col``."""
    return Window.partitionBy(*keys).orderBy(time_col)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition, reusing the ordered window's sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_mean(value_col: str, num_points: int, window: WindowSpec) -> Column:
    """Average a non-null column over up to ``num_points`` rows, ending at the current row.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same
    for any window size.
    """
    total = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))
    lagged_total = lag(total, num_points, 0).over(window)
    return (total - lagged_total) / least(row_number().over(window), lit(num_points))


def with_position(
    df: DataFrame, keys: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Add each row's zero-based ``position`` in its series, sorting only within each day."""
    day_keys = [*keys, "_day"]
    with_day = df.withColumn("_day", col(time_col).cast("date"))
    day_offset = F.sum("count").over(ordered_window(keys, "_day")) - col("count")
    offsets = (
        with_day.groupBy(*day_keys)
        .count()
        .select(*day_keys, day_offset.alias("_start"))
    )
    position = col("_start") + row_number().over(ordered_window(day_keys, time_col)) - 1
    return (
        with_day.join(offsets, day_keys)
        .withColumn("position", position)
        .drop("_day", "_start")
    )


def split_into_overlapping_blocks(
    df: DataFrame, block_size: int, reach: int
) -> DataFrame:
    """Assign rows to a ``block`` by position, prefixing each block with the prior ``reach`` rows.

    The copied rows are flagged ``is_context``. They allow lookback without the previous block.
    """
    if reach > block_size:
        raise ValueError("a block must be at least as long as the reach")
    primary_block = f"position DIV {block_size}"
    block_ids = f"sequence({primary_block}, (position + {reach}) DIV {block_size})"
    return df.selectExpr("*", f"explode({block_ids}) AS block").withColumn(
        "is_context", expr(f"block != {primary_block}")
    )


def interpolate_gaps(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: int
) -> DataFrame:
    """Fill the first ``limit`` missing hours of every interior gap in hourly series.

    Added rows are flagged ``is_filled`` and linearly interpolated across the whole gap. No hourly
    grid is built, so the cost doesn't grow with the length of the gap.
    """
    window = ordered_window(keys)
    hour = epoch_hour("ts")
    intervals = df.select(
        *keys,
        "ts",
        value_col,
        coalesce(lead(hour).over(window) - hour, lit(1)).alias("_hours"),
        coalesce(lead(value_col).over(window) - col(value_col), lit(0.0)).alias(
            "_rise"
        ),
    )
    steps = intervals.selectExpr(
        "*", f"explode(sequence(0, least({limit}, _hours - 1))) AS _step"
    )
    return steps.select(
        *keys,
        add_hours("ts", col("_step")).alias("ts"),
        expr(f"{value_col} + _rise * _step / _hours").alias(value_col),
        expr("_step > 0").alias("is_filled"),
    )


def in_last_days(days: int, window: WindowSpec) -> Column:
    """Flag rows strictly after the series' latest timestamp minus ``days`` days."""
    return col("ts") > add_hours(F.max("ts").over(unbounded_window(window)), -24 * days)


def in_last_points(num_points: int, window: WindowSpec) -> Column:
    """Flag the last ``num_points`` rows of each series, or all rows if the series is shorter."""
    return (
        row_number().over(window)
        > count("*").over(unbounded_window(window)) - num_points
    )


def in_last_percent(percent: int, window: WindowSpec, warm_up: int = 0) -> Column:
    """Flag the last ``percent`` percent of the rows after the warm-up, rounding the count up."""
    eligible = count("*").over(unbounded_window(window)) - warm_up
    return (row_number().over(window) - warm_up).cast("long") * 100 > eligible * (
        100 - percent
    )
