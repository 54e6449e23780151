"""Running aggregates that avoid sorting a whole time series in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when


def running_max(
    df: DataFrame,
    exprs: Mapping[str, Column],
    time_col: str,
    *,
    keys: Sequence[str] = (),
    ties: Sequence[str] = (),
    include_current: bool = False,
) -> DataFrame:
    """Add each named expression's maximum over the key's preceding rows, or null if there are none.

    Days are processed in parallel. The maximum over previous days comes from a second window over
    one aggregated row per day. Keys and timestamps must not be null.
    """
    day_keys = [*keys, "_day"]
    # Spark would infer this filter for only one side of the join. Applying it explicitly keeps the
    # subplan identical on both sides, so it is computed once.
    with_day = df.withColumns({**exprs, "_day": col(time_col).cast("date")}).filter(
        " AND ".join(f"{column} IS NOT NULL" for column in day_keys)
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_max = (
        with_day.groupBy(*day_keys)
        .agg(*[F.max(name).alias(name) for name in exprs])
        .select(
            *day_keys,
            *[F.max(name).over(prior_days_window).alias(f"_{name}") for name in exprs],
        )
    )
    intraday_window = (
        Window.partitionBy(*day_keys)
        .orderBy(time_col, *ties)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    max_exprs = {
        name: greatest(F.max(name).over(intraday_window), f"_{name}") for name in exprs
    }
    temp_cols = ["_day", *(f"_{name}" for name in exprs)]
    return (
        with_day.join(prior_days_max, day_keys).withColumns(max_exprs).drop(*temp_cols)
    )


def forward_fill(df: DataFrame, columns: Sequence[str], time_col: str) -> DataFrame:
    """Fill nulls with the column's last non-null value. Expects one row per timestamp."""
    timestamped = {
        column: when(
            col(column).isNotNull(), struct(time_col, col(column).alias("value"))
        )
        for column in columns
    }
    latest = running_max(df, timestamped, time_col, include_current=True)
    return latest.withColumns({column: col(f"{column}.value") for column in columns})
