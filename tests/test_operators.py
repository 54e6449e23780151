"""Tests for the generic operators against brute-force reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_set, percentile, size

from tests.builders import at
from tests.compare import assert_same_rows, collect_sorted_rows
from wardcast.forecasting.features import build_occupancy_features
from wardcast.operators import expectations, quantiles
from wardcast.operators.dedupe import first_per_key, last_per_key
from wardcast.operators.history import apply_scd_type2
from wardcast.operators.joins import as_of_join
from wardcast.operators.least_squares import solve_per_key
from wardcast.operators.running import running_max
from wardcast.operators.series import interpolate_gaps
from wardcast.session import create_literal_df


@pytest.mark.parametrize("packed", [False, True])
def test_dedupe_preserves_whole_rows_with_nulls(spark, packed):
    rows = [
        ("a", 2, "x"),
        ("a", 1, None),
        ("a", 1, None),
        (None, 3, "y"),
        (None, 4, None),
    ]
    df = create_literal_df(spark, rows, "id string, seq int, value string")
    first_df = first_per_key(df, ["id"], "seq", packed=packed)
    last_df = last_per_key(df, ["id"], "seq", packed=packed)
    assert_same_rows(first_df.collect(), [("a", 1, None), (None, 3, "y")])
    assert_same_rows(last_df.collect(), [("a", 2, "x"), (None, 4, None)])


def test_running_max_carries_across_days(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("ab"),
            at(rng.randrange(0, 900, 9)),
            n,
            rng.choice([None, n * 7 % 90]),
        )
        for n in range(200)
    ]
    df = create_literal_df(spark, rows, "id string, ts timestamp_ntz, n int, value int")
    result_df = running_max(df, {"best": col("value")}, "ts", keys=["id"], ties=["n"])

    def get_preceding_max(row):
        preceding = [
            other[3] for other in rows if other[0] == row[0] and other[1:3] < row[1:3]
        ]
        return max((value for value in preceding if value is not None), default=None)

    assert_same_rows(
        result_df.collect(), [(*row, get_preceding_max(row)) for row in rows]
    )


def test_as_of_join_returns_latest_state_at_event_time(spark):
    rng = random.Random(2)
    states = [
        (key, at(hour), rng.choice("xyz"))
        for key in "ab"
        for hour in range(0, 4000, 500)
    ]
    events = [
        (key, at(hour))
        for key in ("a", "b", "c", None)
        for hour in range(-250, 4500, 250)
    ]
    result_df = as_of_join(
        create_literal_df(spark, events, "id string, ts timestamp_ntz"),
        create_literal_df(spark, states, "id string, ts timestamp_ntz, state string"),
        *("id", "ts", "state"),
        spread_by="ts",
    )

    def get_state_as_of(key, event_ts):
        prior_states = [
            state for state in states if state[0] == key and state[1] <= event_ts
        ]
        return prior_states[-1][2] if prior_states else None

    assert_same_rows(
        result_df.collect(), [(*event, get_state_as_of(*event)) for event in events]
    )


def test_interpolate_gaps_matches_pandas_with_limit(spark):
    observed = pd.Series(
        [1.0, 5.0, 15.0, 3.0, 0.0], [at(hour) for hour in (0, 4, 9, 10, 400)]
    )
    rows = [("a", *point) for point in observed.items()]
    df = create_literal_df(spark, rows, "id string, ts timestamp_ntz, y double")
    expected = observed.asfreq("1h").interpolate(limit=3).dropna()
    assert_same_rows(
        collect_sorted_rows(interpolate_gaps(df, ["id"], "y", 3), "ts", "y"),
        expected.items(),
    )


def test_features_are_independent_of_block_boundaries(spark):
    rng = random.Random(3)
    rates = pd.Series(
        [rng.random() for _ in range(700)], [at(n / 7) for n in range(700)]
    )
    schema = """hospital_id string, department_id string, snapshot_ts timestamp_ntz,
        occupancy_rate double"""
    occupancy_df = create_literal_df(
        spark, [("H1", "ED", *point) for point in rates.items()], schema
    )
    features_df = build_occupancy_features(occupancy_df, block_points=170)
    expected = pd.concat([rates.rolling(168).mean(), rates.shift(168)], axis=1).dropna()
    assert_same_rows(
        collect_sorted_rows(features_df, "ts", "roll_7d", "lag_168"),
        expected.itertuples(),
    )


def test_scd_type2_incremental_load_matches_full_load(spark):
    rng = random.Random(4)
    rows = [
        (n, at(n // 9), rng.choice("abc"), rng.choice(["x", None])) for n in range(90)
    ]
    schema = "ingest_seq bigint, landed_at timestamp_ntz, id string, size string"
    extracts_df = create_literal_df(spark, rows, schema)
    full_df = apply_scd_type2(None, extracts_df, "id", ["size"])
    initial_df = apply_scd_type2(
        None, extracts_df.where("ingest_seq < 45"), "id", ["size"]
    )
    assert collect_sorted_rows(
        apply_scd_type2(initial_df, extracts_df, "id", ["size"])
    ) == collect_sorted_rows(full_df)
    assert collect_sorted_rows(full_df.where("is_current"), "id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_expectation_failure_tolerance_is_inclusive(spark):
    df = spark.range(1999).selectExpr("id DIV 1000 AS batch", "id % 1000 AS value")
    rule = expectations.between("value", 1, 1000, may_fail=0.001)
    result_df = expectations.validate(df, [rule], by=["batch"])
    assert collect_sorted_rows(result_df, "batch", "checked", "success") == [
        (0, 1000, True),
        (1, 999, False),
    ]


def test_uniqueness_counts_rows_or_keys_and_skips_nulls(spark):
    df = create_literal_df(spark, zip(["a", "a", "a", "b", None, None]), "id string")
    rules = [expectations.unique("id"), expectations.unique_key("id")]
    result_df = expectations.validate(df, rules)
    assert collect_sorted_rows(result_df, "column_name", "checked", "unexpected") == [
        ("id", 4, 3),
        ("key", 4, 1),
    ]


@pytest.mark.parametrize("share", [0.0, 0.9, 1.0])
def test_narrowing_preserves_percentile_and_reduces_hot_key_cardinality(
    spark, monkeypatch, share
):
    monkeypatch.setattr(quantiles, "CROWDED_ROWS", 100_000)
    df = spark.range(0, 900_000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS key",
        "IF(id % 101 = 0, NULL, exp(9 * sin(id))) AS value",
    )
    grouped = quantiles.narrow_to_percentile(df, ["key"], "value", share).groupBy("key")
    group_stats = grouped.agg(
        (percentile("narrowed", share) == percentile("value", share)).alias("is_exact"),
        size(collect_set("narrowed")).alias("distinct_values"),
    ).collect()
    assert all(group.is_exact for group in group_stats)
    assert [group.key for group in group_stats if group.distinct_values < 60] == [None]


def test_least_squares_matches_numpy_across_arrow_batches(spark):
    df = spark.range(25_000).selectExpr(
        "'a' AS key", "sin(id) AS x", "sin(id) + id % 3 AS y"
    )

    def solve(factor):
        fit = factor.fit([0, 1])
        return {
            "n": factor.row_count,
            "found": [*fit.coefficients, fit.residual_squares],
        }

    result_df = solve_per_key(
        df, ["key"], ["1", "x", "y"], solve, "n int, found array<double>"
    )
    pdf = df.toPandas()
    coefficients, rss, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(pdf)), pdf.x]), pdf.y
    )
    assert tuple(result_df.first()) == (
        "a",
        25_000,
        pytest.approx([*coefficients, *rss]),
    )


def test_least_squares_sorts_before_projecting_terms(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS k", "id AS x").repartition("k")

    def fit_slope(factor):
        return {"slope": float(factor.fit([0]).coefficients[0])}

    result_df = solve_per_key(
        df, ["k"], ["sin(x)", "(k + 1) * sin(x)"], fit_slope, "slope double"
    )
    result_df.explain()
    after_projection, before_projection = capsys.readouterr().out.split(" AS terms")
    assert "Sort" in before_projection and "Sort" not in after_projection
    assert_same_rows(result_df.collect(), [(0, 1.0), (1, 2.0)])
