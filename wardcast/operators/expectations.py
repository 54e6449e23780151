"""Declarative data quality rules, evaluated as aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline

from wardcast.functions.predicates import in_range, one_of
from wardcast.session import union_all


@dataclass(frozen=True)
class RowRule:
    """A row-level SQL check with a maximum failure rate, ``may_fail``. Null results are skipped."""

    name: str
    column: str
    condition: str
    may_fail: float = 0.0


@dataclass(frozen=True)
class UniqueRule:
    """A uniqueness check. Violations are counted per row if ``counts_rows``, otherwise per key."""

    column: str
    key: tuple[str, ...]
    counts_rows: bool
    name: str = "unique"
    may_fail: float = 0.0


Rule = RowRule | UniqueRule


def not_null(column: str) -> Rule:
    """Expect the column to contain no nulls."""
    return RowRule("not_null", column, f"{column} IS NOT NULL")


def in_set(column: str, values: Iterable[str | int]) -> Rule:
    """Expect every value to be in the given set."""
    return RowRule("in_set", column, one_of(column, values))


def matches(column: str, pattern: str) -> Rule:
    """Expect every value to contain a match for the Java regular expression."""
    return RowRule("pattern", column, f"{column} RLIKE {pattern!r}")


def between(column: str, low: float, high: float, may_fail: float = 0.0) -> Rule:
    """Expect values to be between ``low`` and ``high``, inclusive."""
    return RowRule("range", column, in_range(column, low, high), may_fail)


def at_least(column: str, other_column: str, may_fail: float = 0.0) -> Rule:
    """Expect ``column`` to be greater than or equal to ``other_column``."""
    return RowRule("pair", column, f"{column} >= {other_column}", may_fail)


def unique(column: str) -> Rule:
    """Expect unique values, counting every row with a duplicated value as a violation."""
    return UniqueRule(column, (column,), counts_rows=True)


def unique_key(*columns: str) -> Rule:
    """Expect the columns to form a unique key, counting each duplicated key as one violation."""
    return UniqueRule("key", columns, counts_rows=False)


def validate(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and rule with row_count, checked, unexpected and success.

    All row rules share one scan and shuffle only their counts. A uniqueness rule shuffles only
    its own columns, partitioned by value, so a very large group is distributed across the cluster.
    """
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    results = [
        _check_unique(df, rule, by) for rule in rules if isinstance(rule, UniqueRule)
    ]
    if row_rules:
        results.append(_check_rows(df, row_rules, by))
    return union_all(results).selectExpr(
        *by,
        "column_name",
        "rule_name",
        "row_count",
        "checked",
        "unexpected",
        "unexpected <= checked * may_fail AS success",
    )


def _check_rows(
    df: DataFrame, rules: Sequence[RowRule], by: Sequence[str]
) -> DataFrame:
    outcomes = df.selectExpr(
        *by, *[f"{rule.condition} AS _{i}" for i, rule in enumerate(rules)]
    )
    count_exprs = [
        _tally(rule, "count(*)", f"count(_{i})", f"count_if(NOT _{i})")
        for i, rule in enumerate(rules)
    ]
    return _aggregate_rule_counts(outcomes, count_exprs, by)


def _check_unique(df: DataFrame, rule: UniqueRule, by: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy(*by, *rule.key).agg(count("*").alias("_copies"))
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in rule.key)
    violations_per_key = "_copies" if rule.counts_rows else "1"
    count_expr = _tally(
        rule,
        "coalesce(sum(_copies), 0)",
        f"coalesce(sum(IF({key_not_null}, _copies, 0)), 0)",
        f"coalesce(sum(IF({key_not_null} AND _copies > 1, {violations_per_key}, 0)), 0)",
    )
    return _aggregate_rule_counts(key_counts, [count_expr], by)


def _tally(rule: Rule, row_count: str, checked: str, unexpected: str) -> str:
    return f"""struct(
        '{rule.column}' AS column_name, '{rule.name}' AS rule_name, {row_count} AS row_count,
        {checked} AS checked, {unexpected} AS unexpected,
        CAST({rule.may_fail} AS DECIMAL(10, 9)) AS may_fail)"""


def _aggregate_rule_counts(
    df: DataFrame, count_exprs: Sequence[str], by: Sequence[str]
) -> DataFrame:
    rule_counts = df.groupBy(*by).agg(
        expr(f"array({', '.join(count_exprs)}) AS _tallies")
    )
    return rule_counts.select(*by, inline("_tallies"))
