"""Deduplicate to one row per key.

Uses aggregates rather than window functions: partial aggregation runs before the shuffle, so even
a heavily duplicated record reaches the final task only once per input partition.

By default each column is aggregated separately, which lets Spark prune unused columns at the scan.
When all columns are needed, ``packed`` aggregates them as a single struct, which is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: str, packed: bool = False
) -> DataFrame:
    """Return the first row per key. ``order_by`` must be non-null, and tied rows must be identical."""
    return _pick_per_key("min_by", df, key_cols, order_by, packed)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: str, packed: bool = False
) -> DataFrame:
    """Return the last row per key. ``order_by`` must be non-null, and tied rows must be identical."""
    return _pick_per_key("max_by", df, key_cols, order_by, packed)


def _pick_per_key(
    agg_func: str,
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    packed: bool,
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_cols = [column for column in df.columns if column not in key_cols]
    # Keys end with a timestamp. Feeds are nearly in time order, so sorting by it first is far cheaper.
    grouped = df.groupBy(*reversed(key_cols))
    if packed:
        agg_expr = expr(
            f"{agg_func}(struct({', '.join(value_cols)}), {sort_key}) AS _row"
        )
        return grouped.agg(agg_expr).select(*key_cols, "_row.*")
    agg_exprs = [
        expr(f"{agg_func}({column}, {sort_key}) AS {column}") for column in value_cols
    ]
    return grouped.agg(*agg_exprs).select(*key_cols, *value_cols)
