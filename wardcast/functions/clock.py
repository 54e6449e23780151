"""Timestamp helpers for UTC values stored as TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, timestamp_add, when

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the feeds' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_sql(value: datetime) -> str:
    """Format a datetime as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def timestamp_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Comparisons need no cast, which preserves scan pruning."""
    return expr(timestamp_sql(value))


def since(ts_col: str, start: datetime) -> Column:
    """Return a predicate matching timestamps at or after ``start``."""
    return expr(f"{ts_col} >= {timestamp_sql(start)}")


def add_hours(ts_col: Column | str, hours: Column | int) -> Column:
    """Add ``hours``, which may be negative, to a timestamp."""
    return timestamp_add("HOUR", lit(hours), ts_col)


def hour_floor(ts_col: str) -> Column:
    """Round a timestamp down to the hour."""
    return expr(
        f"timestampadd(HOUR, hour({ts_col}), CAST(CAST({ts_col} AS DATE) AS TIMESTAMP_NTZ))"
    )


def hour_ceiling(ts_col: str) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    floor = hour_floor(ts_col)
    return when(floor == col(ts_col), floor).otherwise(add_hours(floor, 1))


def month_start(ts_col: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return expr(f"trunc(CAST({ts_col} AS DATE), 'month')")


def time_key(ts_col: str) -> Column:
    """Return the calendar dimension key: the timestamp as a yyyyMMddHH integer."""
    return expr(
        f"year({ts_col}) * 1000000L + month({ts_col}) * 10000 + day({ts_col}) * 100 + hour({ts_col})"
    )


def seconds_since(origin: datetime, ts_col: str) -> Column:
    """Return the whole seconds elapsed since ``origin``."""
    return expr(f"CAST({ts_col} - {timestamp_sql(origin)} AS BIGINT)")


def epoch_hour(ts_col: str) -> Column:
    """Return the whole hours since the Unix epoch, used to measure cycles and gaps."""
    return F.floor(seconds_since(EPOCH, ts_col) / 3600)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def explode_hours(start: Column, end: Column) -> Column:
    """Generate one row per hour from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end, expr("INTERVAL 1 HOUR")))
