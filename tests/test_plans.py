"""Tests for physical plan properties that let jobs scale to large, skewed input."""

import re
from collections import Counter

import pytest

from tests.builders import at
from wardcast.operators.joins import salted_join
from wardcast.plans.access import with_region
from wardcast.plans.conform import KeyLookup, build_hospital_keys
from wardcast.queries import dashboards, forecasts, governance, quality, series
from wardcast.sources.feeds import Feeds, with_row_index


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("chart", "time"),
    [
        (dashboards.chart_occupancy_by_department, "snapshot_ts"),
        (dashboards.chart_forecast_overlay, "snapshot_ts"),
        (dashboards.chart_efficiency_score, "snapshot_ts"),
        (dashboards.chart_er_arrivals, "arrival_ts"),
        (dashboards.chart_ambulance_activity, "dispatch_ts"),
    ],
)
def test_charts_push_down_time_filter_and_prune_columns(
    spark, sample_dir, plan_of, chart, time
):
    plan = plan_of(chart(spark, sample_dir))
    assert f"GreaterThanOrEqual({time}," in plan
    assert "batch_id" not in plan
    assert "percentile" not in plan


@pytest.mark.parametrize(
    "query", [dashboards.alert_sweep, forecasts.forecast_drift_check]
)
def test_alerts_and_drift_scan_only_recent_events(spark, make_feeds, plan_of, query):
    feeds = make_feeds(er_visits=[{"arrival_ts": at(-hour)} for hour in range(200)])
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)",
        plan_of(query(spark, feeds.folder, at(0))),
    )
    for time_col in ("arrival_ts", "dispatch_ts", "snapshot_ts"):
        pushed = [filters for filters, columns in scans if time_col in columns]
        assert pushed and all(
            f"GreaterThanOrEqual({time_col}," in filters for filters in pushed
        )


@pytest.mark.parametrize(
    "query",
    [
        dashboards.alert_sweep,
        forecasts.forecast_accuracy,
        governance.analyst_region_view,
        governance.role_access_counts,
        quality.orphan_references,
        series.dispatch_weather_lookup,
        series.occupancy_training_series,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan


def test_pagination_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "1000, Partial" in plan_of(quality.dead_letter_next_page(spark, sample_dir))


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast and AQE disabled, so only salting can mitigate skew."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    return new_session


def test_region_join_spreads_single_hospital_batch_across_partitions(
    session, make_feeds
):
    feeds = Feeds(session, make_feeds(er_visits=[{}] * 900).folder)
    joined_df = with_region(feeds.read("er_visits"), feeds.read("hospitals"))
    partition_counts = Counter(
        joined_df.selectExpr("spark_partition_id()", "region").collect()
    )
    assert max(partition_counts.values()) < 450


def test_key_lookup_spreads_duplicates_across_partitions_without_broadcast(
    session, make_feeds
):
    duplicates = [{"ingest_seq": 1, "source_record_id": "a"}] * 900
    feeds = Feeds(session, make_feeds(er_visits=duplicates).folder)
    lookup = KeyLookup(feeds, build_hospital_keys(feeds.read("hospitals")))
    keyed_df = lookup.resolve(with_row_index(feeds.read("er_visits")))
    partition_counts = Counter(
        keyed_df.selectExpr("spark_partition_id()", "patient_key").collect()
    )
    assert partition_counts.total() == 900
    assert max(partition_counts.values()) < 450


def test_aqe_splits_remaining_skew_in_salted_join_between_aggregates(spark, plan_of):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "adaptive.advisoryPartitionSizeInBytes": "100k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS filler"
    )
    lookup_df = session.range(1000).selectExpr("id % 500 AS key").distinct()
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "inner", spread_by="key")
    aggregated_df = joined_df.groupBy("key").agg({"filler": "max"})
    assert len(aggregated_df.collect()) == 334
    assert "skew=true" in plan_of(aggregated_df, "simple")
