"""Lookup joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, explode, expr, lag, lead, sequence

from wardcast.functions.clock import month_start

FEWEST_SALTS, MOST_SALTS = 8, 256
# Row limit after salt replication: tens of megabytes for an id and one or two numeric columns.
MOST_BROADCAST_ROWS = 500_000


def salt_count(rows: DataFrame) -> int:
    """Return the number of salts, sized so a key with 1/3 of the rows uses 1/3 of the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(max(cores // 3, FEWEST_SALTS), MOST_SALTS)


def broadcast_if_small(members: DataFrame) -> DataFrame:
    """Eagerly count a narrow lookup table and, if small, mark it for broadcast in ``salted_join``.

    Spark estimates size from the source files. If that estimate is too high, it shuffles the entire
    other side of the join before runtime statistics correct it.
    """
    is_small = members.count() * salt_count(members) <= MOST_BROADCAST_ROWS
    return broadcast(members) if is_small else members


def salted_join(
    rows: DataFrame, members: DataFrame, on: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Join ``rows`` to ``members``, salting the join key to distribute hot keys across tasks.

    Spark broadcasts ``members`` if it is small enough. Otherwise each member is replicated once per
    salt and a key's rows are distributed by the hash of ``spread_by``. The salt also keeps the
    join from sharing a shuffle with an adjacent aggregation, which would stop adaptive query
    execution from splitting a partition that is still skewed.
    """
    num_salts = salt_count(rows)
    salted = rows.withColumn("_salt", _salt(spread_by, num_salts))
    replicated = members.withColumn("_salt", _explode_salts(num_salts))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _salt(spread_by: str, num_salts: int) -> Column:
    return expr(f"pmod(hash({spread_by}), {num_salts})")


def _explode_salts(num_salts: int) -> Column:
    return expr(f"explode(sequence(0, {num_salts - 1}))")


def as_of_join(
    rows: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add the key's latest state value at or before each row's timestamp, or null if there is none.

    ``states`` must have one row per key and timestamp, with a non-null value. Each row is compared
    only with its key's current state and the historical states that overlap the row's month.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    num_salts = salt_count(rows)
    periods = (
        states.withColumn("_before", lag(value_col).over(window))
        .filter(~col(value_col).eqNullSafe(col("_before")))
        .select(
            col(key).alias("_key"),
            col(value_col).alias("_value"),
            col(time_col).alias("_from"),
            lead(time_col).over(window).alias("_until"),
        )
    )
    current_states = periods.filter("_until IS NULL").selectExpr(
        f"_key AS {key}", "_value AS _present", "_from AS _since"
    )
    months = sequence(
        month_start("_from"), month_start("_until"), expr("INTERVAL 1 MONTH")
    )
    historical_states = (
        periods.filter("_until IS NOT NULL")
        .withColumn("_month", explode(months))
        .withColumn("_salt", _explode_salts(num_salts))
    )
    same_salt = _salt(spread_by, num_salts) == col("_salt")
    same_bucket = (month_start(time_col) == col("_month")) & same_salt
    in_period = expr(f"{key} = _key AND {time_col} >= _from AND {time_col} < _until")
    return (
        salted_join(rows, current_states, [key], "left", spread_by=spread_by)
        .join(historical_states, same_bucket & in_period, "left")
        .selectExpr(
            *rows.columns, f"IF({time_col} >= _since, _present, _value) AS {value_col}"
        )
    )
