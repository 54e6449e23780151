"""Row constraints, declared as one SQL condition per column. A null result counts as a violation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr

Constraints = Mapping[str, str]


def satisfies(constraints: Constraints) -> Column:
    """Return a filter for rows that meet every constraint, suitable for predicate pushdown."""
    return expr(
        " AND ".join(f"({condition})" for condition in constraints.values()) or "true"
    )


def violates(constraints: Constraints) -> Column:
    """Return a filter for rows where ``satisfies`` is false or null."""
    return ~satisfies(constraints).eqNullSafe(True)


def failing_columns(constraints: Constraints) -> Column:
    """Return each row's failing column names as an alphabetical, comma-separated string."""
    failure_exprs = [
        f"IF({constraints[column]}, NULL, '{column}')" for column in sorted(constraints)
    ]
    return concat_ws(",", *map(expr, failure_exprs))
