"""Tests for the output size, shuffle volume and sorting behavior of jobs."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_long_id
from tests.compare import assert_same_rows, collect_sorted_rows
from wardcast.operators import key_filter
from wardcast.plans import mart_refresh, marts, staging
from wardcast.plans.facts import ER_VISITS
from wardcast.sources.warehouse import MAX_OPEN_FILES
from wardcast.streaming import figures, runner


@pytest.fixture
def wide_visits(make_feeds):
    """Return ER visits whose IDs total one million bytes."""
    visits = [{"source_record_id": make_long_id(n)} for n in range(1000)]
    return make_feeds(er_visits=visits).read("er_visits")


def total_file_size(directory, pattern):
    return sum(file.stat().st_size for file in Path(directory).glob(pattern))


def test_stored_ids_compress_to_just_over_half_their_size(wide_visits, warehouse):
    with warehouse.change() as txn:
        txn.append(ER_VISITS.table, wide_visits)
    assert (
        500_000 < total_file_size(warehouse.folder.location, "**/*.parquet") < 650_000
    )


def test_append_without_rebalance_or_sort_preserves_row_order(make_feeds, warehouse):
    feeds = make_feeds(
        er_visits=[{"arrival_ts": at(n % 3 * 800 - n)} for n in range(30)]
    )
    with warehouse.change() as txn:
        txn.append(
            ER_VISITS.table, feeds.read("er_visits"), rebalance=False, sort=False
        )
    files = sorted(Path(warehouse.folder.location).rglob("*.parquet"))
    ingest_seqs_per_file = [
        pq.read_table(file)["ingest_seq"].to_pylist() for file in files
    ]
    assert ingest_seqs_per_file == [list(range(start, 31, 3)) for start in (1, 2, 3)]


def test_task_can_write_more_month_partitions_than_max_open_files(
    make_feeds, warehouse
):
    arrival_times = [at(731 * n) for n in range(MAX_OPEN_FILES + 3)]
    visits_df = make_feeds(
        er_visits=[{"arrival_ts": time} for time in arrival_times * 2]
    ).read("er_visits")
    with warehouse.change() as txn:
        txn.append(ER_VISITS.table, visits_df, rebalance=False, sort=False)
    assert len(warehouse.folders(ER_VISITS.table)) == len(arrival_times)
    assert collect_sorted_rows(warehouse.read(ER_VISITS.table)) == collect_sorted_rows(
        visits_df
    )


@pytest.mark.parametrize("words", [1, key_filter.BITMAP_WORDS])
def test_recomputing_one_hour_shuffles_few_unrelated_events(
    spark, make_feeds, warehouse, shuffled_bytes, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    rows = [
        {"dispatch_ts": at(n % 100), "response_minutes": n**0.5} for n in range(20_000)
    ]
    calls_df = make_feeds(dispatches=rows).read("dispatches")
    with warehouse.change() as txn:
        mart_refresh.add_live_calls(txn, calls_df.filter("ingest_seq > 1"))
    bytes_before = shuffled_bytes()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with warehouse.change() as txn:
            mart_refresh.add_live_calls(txn, calls_df.filter("ingest_seq = 1"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled_bytes() - bytes_before < 100_000
    expected_df = marts.ambulance_zone_hour(staging.calls(calls_df))
    assert_same_rows(
        warehouse.read(mart_refresh.LIVE_ZONE_HOURS).collect(), expected_df.collect()
    )


def test_stream_replay_writes_compressed_input_files(spark, wide_visits, warehouse):
    batch_counts = []
    job = runner.StreamJob(
        "counting",
        "er_visits",
        "ingest_seq",
        lambda _, batch_df: batch_counts.append(batch_df.count()),
    )
    runner.replay(job, wide_visits, warehouse)
    assert sum(batch_counts) == 1000
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        500_000
        < total_file_size(checkpoint_dir, "counting-inbox-*/*.parquet")
        < 650_000
    )


def test_streamed_visits_without_duplicates_are_not_shuffled(
    wide_visits, warehouse, shuffled_bytes
):
    with warehouse.change() as txn:
        figures.er_wait_rolling().store(txn, wide_visits)
    assert shuffled_bytes() < 200_000
    assert collect_sorted_rows(
        warehouse.read(mart_refresh.LIVE_ER_WAITS), "visit_count"
    ) == [(1000,)]
