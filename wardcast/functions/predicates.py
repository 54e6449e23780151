"""SQL predicate builders for constraints and validation rules."""

from __future__ import annotations

from collections.abc import Iterable

from wardcast.domain import CALENDAR_END, CALENDAR_START
from wardcast.functions.clock import timestamp_sql


def one_of(column: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate for the allowed values."""
    return f"{column} IN ({', '.join(map(repr, values))})"


def in_range(column: str, min_value: float, max_value: float) -> str:
    """Build a range predicate with inclusive bounds."""
    return f"({column} >= {min_value} AND {column} <= {max_value})"


def in_calendar(column: str) -> str:
    """Build a predicate checking that a timestamp is within the calendar dimension's range."""
    return f"({column} >= {timestamp_sql(CALENDAR_START)} AND {column} < {timestamp_sql(CALENDAR_END)})"
