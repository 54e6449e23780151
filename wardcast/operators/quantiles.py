"""Exact percentiles for groups of any size.

Spark's exact percentile collects the counts of all of a group's distinct values in one task, but
only values near the target rank matter. For a large group, a quantile sketch with bounded rank
error first finds a narrow range around that rank, and values are clipped to that range. The
percentile is unchanged, and at most one in 8,000 of the group's values remains distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, percentile_approx, struct

# Groups up to this size need no clipping.
CROWDED_ROWS = 5_000_000

_SKETCH_ACCURACY = 50_000


def narrow_to_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Add ``narrowed``, a clipped copy of ``value_col`` that preserves each group's ``quantile``.

    Null keys are grouped like any other key. Both columns are returned as doubles. If ``narrowed``
    is unused, Spark prunes its computation from the plan.
    """
    columns = df.columns
    # Put the group column first, so all branches below share the same subplan and its shuffles.
    df = df.select(struct(*keys).alias("_group"), "*")
    df = df.withColumn(value_col, col(value_col).cast("double"))
    needs_clipping = (count(value_col) > CROWDED_ROWS) & (
        F.min(value_col) < F.max(value_col)
    )
    groups = df.groupBy("_group").agg(needs_clipping.alias("_is_crowded"))
    # Safe to broadcast: at most one row per five million input rows, or 200,000 per trillion.
    large_groups = broadcast(groups.filter("_is_crowded"))
    # The margin covers the sketch's rank error and the two adjacent values used for interpolation.
    margin = 1.5 / _SKETCH_ACCURACY + 2 / CROWDED_ROWS
    quantile_bounds = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    clip_ranges = (
        df.join(large_groups, "_group", "left_semi")
        .groupBy("_group")
        .agg(
            percentile_approx(value_col, quantile_bounds, _SKETCH_ACCURACY).alias(
                "_range"
            )
        )
    )
    clip_expr = f"IF({value_col} IS NULL, NULL, least(greatest({value_col}, _range[0]), _range[1]))"
    joined = df.join(broadcast(clip_ranges), "_group", "left")
    return joined.selectExpr(*columns, f"{clip_expr} AS narrowed")
