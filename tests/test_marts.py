"""Tests for incremental mart refreshes and the error bounds of approximate aggregates."""

import math

from tests.builders import at
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_with_feeds,
    collect_sorted_rows,
)
from wardcast.operators import quantiles
from wardcast.plans import mart_build, mart_refresh, marts, staging
from wardcast.queries import marts_sql
from wardcast.queries.common_sql import EVENT_TIMES, select
from wardcast.queries.context import create_live_marts
from wardcast.queries.marts import approx_response_p90_rollup, approx_wait_percentiles
from wardcast.queries.quality import approx_uniqueness_screen


def test_incremental_refresh_matches_full_rebuild_without_late_data(
    make_feeds, warehouse
):
    visits = [
        {
            "arrival_ts": at(hour),
            "landed_at": at(hour),
            "wait_minutes": float(hour % 97),
        }
        for hour in range(0, 3000, 4)
    ]
    feeds = make_feeds(er_visits=visits)
    for snapshot in (feeds.landed_by(at(2900), "er_visits"), feeds):
        with warehouse.change() as txn:
            mart_refresh.refresh_er_waits(txn, staging.FeedStaging(snapshot, at(3000)))
        if snapshot is not feeds:
            february_dirs = warehouse.folders(marts.ER_WAITS)["2026-02-01"]
    rebuilt_df = marts.er_wait_rolling(staging.visits(feeds.read("er_visits")))
    assert_same_rows(warehouse.read(marts.ER_WAITS).collect(), rebuilt_df.collect())
    assert warehouse.folders(marts.ER_WAITS)["2026-02-01"] == february_dirs


def test_late_arriving_row_affects_only_partitions_in_its_rolling_window(
    make_feeds, warehouse
):
    visits = [
        {"arrival_ts": at(hour), "wait_minutes": float(hour % 97)}
        for hour in range(0, 8000, 6)
    ]
    visits.append({"arrival_ts": at(3601), "wait_minutes": 500.0})
    staged_df = staging.visits(make_feeds(er_visits=visits).read("er_visits"))
    mart = mart_refresh.LIVE_ER_WAITS
    with warehouse.change() as txn:
        mart_refresh.add_live_visits(
            txn, staged_df.filter(f"ingest_seq < {len(visits)}")
        )
    initial_partitions = warehouse.folders(mart)
    months_read = set()
    with warehouse.change() as txn:
        original_read = txn.read

        def spy_on_read(table, months=None):
            if table == mart:
                months_read.update(initial_partitions if months is None else months)
            return original_read(table, months)

        txn.read = spy_on_read
        mart_refresh.add_live_visits(txn, staged_df)
    assert_same_rows(
        warehouse.read(mart).collect(), marts.er_wait_rolling(staged_df).collect()
    )
    months_rewritten = {
        month
        for month, dirs in warehouse.folders(mart).items()
        if dirs != initial_partitions[month]
    }
    assert months_rewritten == {"2026-06-01", "2026-07-01"}
    assert months_read == {"2026-04-01", "2026-05-01", *months_rewritten, "2026-08-01"}


def test_marts_match_reference_sql_with_skewed_hours(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(quantiles, "CROWDED_ROWS", 5)
    live_marts = create_live_marts(spark, odd_dir)
    conn = create_duckdb_with_feeds(odd_dir)
    assert_matches_sql(live_marts.er_waits(), conn, marts_sql.MART_ER_WAIT_ROLLING)
    assert_matches_sql(
        live_marts.zone_hours(), conn, marts_sql.MART_AMBULANCE_ZONE_HOUR
    )
    waits_df = live_marts.er_waits()
    waits_df.collect()
    waits_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1
    live_marts.er_waits().drop("p90_wait_minutes").explain()
    assert "Join" not in capsys.readouterr().out


def test_failed_data_tests_are_reported_without_blocking_mart_build(
    make_feeds, warehouse
):
    feeds = make_feeds(er_visits=[{"triage_level": 9}])
    feed_staging = staging.FeedStaging(feeds, at(0))
    predictions_df = feeds.read("forecast_predictions")
    for _ in range(2):
        assert mart_build.build_marts(
            feed_staging, predictions_df, warehouse, at(0)
        ) == [
            "visits: triage_level_range failed for 1 of 1 rows",
            "mart_occupancy_hourly: the mart is empty",
        ]
        assert collect_sorted_rows(warehouse.read(marts.ER_WAITS)) == [
            ("H1", at(0), 1, 30.0, 30.0, 30.0)
        ]


def assert_within_one_percent_of_rank(estimate, quantile, sorted_values):
    count = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.01) * count), 1)
    max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def groups(data_dir, sql):
    return {
        tuple(key): value
        for *key, value in create_duckdb_with_feeds(data_dir)
        .sql(select(sql))
        .fetchall()
    }


def test_approx_wait_percentiles_are_within_rank_tolerance(spark, sample_dir):
    exact = groups(
        sample_dir,
        """SELECT hospital_id, date_trunc('month', arrival_ts)::DATE, count(*),
        list_sort(list(wait_minutes)) FROM visits GROUP BY ALL""",
    )
    estimates = approx_wait_percentiles(spark, sample_dir).collect()
    assert {row[:3] for row in estimates} == set(exact)
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert_within_one_percent_of_rank(estimate, quantile, exact[row[:3]])


def test_merged_response_sketches_are_within_rank_tolerance(spark, sample_dir):
    exact = groups(
        sample_dir,
        """SELECT ['zone_month', 'zone', '', 'network'][grouping(zone, month) + 1], zone, month,
            count(*), list_sort(list(response_minutes))
        FROM (SELECT *, date_trunc('month', dispatch_ts)::DATE AS month FROM calls)
        GROUP BY ROLLUP (zone, month)""",
    )
    estimates = approx_response_p90_rollup(spark, sample_dir).collect()
    assert {row[:4] for row in estimates} == set(exact)
    for row in estimates:
        assert_within_one_percent_of_rank(row.p90_response, 0.9, exact[row[:4]])


def test_approx_distinct_id_counts_are_within_tolerance(spark, odd_dir):
    exact = groups(
        odd_dir,
        " UNION ALL ".join(
            f"""SELECT '{feed}', date_trunc('month', landed_at)::DATE, count(*),
            count(source_record_id), count(DISTINCT source_record_id) FROM {feed} GROUP BY ALL"""
            for feed in EVENT_TIMES
        ),
    )
    estimates = approx_uniqueness_screen(spark, odd_dir).collect()
    assert {row[:4] for row in estimates} == set(exact)
    for row in estimates:
        assert abs(row.distinct_ids - exact[row[:4]]) <= max(2, exact[row[:4]] / 100)
        assert row.distinct_ids <= row.id_rows
