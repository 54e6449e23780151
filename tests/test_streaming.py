"""Tests for streaming jobs across restarts and at watermark boundaries."""

from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, build_feed_table
from tests.compare import collect_sorted_rows
from wardcast.cli import STREAMS
from wardcast.plans import marts
from wardcast.plans.mart_refresh import LIVE_ER_WAITS
from wardcast.plans.repairs import replay_dead_letters
from wardcast.plans.staging import FactStaging
from wardcast.sources.feeds import COMBINED_FEED, FACT_FEEDS
from wardcast.streaming import figures, ingest, runner


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Provide a helper that writes rows to one inbox file, runs a job and returns its query."""
    inbox, sequence = tmp_path / "inbox", count(1)
    inbox.mkdir()

    def write_and_process(job, *rows):
        input_rows = [{"ingest_seq": next(sequence), **row} for row in rows]
        if input_rows:
            pq.write_table(
                build_feed_table(job.feed, input_rows),
                inbox / f"{next(sequence)}.parquet",
            )
        query = runner.start(job, str(inbox), warehouse, availableNow=True)
        query.awaitTermination()
        return query

    return write_and_process


def test_micro_batch_is_applied_exactly_once_across_failures(deliver, warehouse):
    job = ingest.latest_forecast()
    forecast = {"forecast_ts": at(5), "predicted_at": at(0), "yhat": 1.0}

    def store_then_fail(txn, batch_df):
        job.store(txn, batch_df)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        deliver(replace(job, store=store_then_fail), forecast)
    deliver(job)
    # Clear the checkpoint's commit log so Spark replays the batch, simulating a crash before it.
    for commit_file in Path(
        warehouse.folder.path(f"_streams/{job.name}/commits")
    ).iterdir():
        commit_file.unlink()
    deliver(job, forecast | {"predicted_at": at(-1), "yhat": 2.0})
    assert collect_sorted_rows(
        warehouse.read(ingest.LATEST_FORECASTS), "yhat", "version_count"
    ) == [(1.0, 2)]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_after_warehouse_commit(
    warehouse, make_feeds, tmp_path, monkeypatch, name
):
    forecast = {"forecast_ts": at(5), "predicted_at": at(0), "yhat": 1.0}
    rows = dict.fromkeys(FACT_FEEDS, [{"beds_occupied": 20}, {"arrival_ts": at(60)}])
    feeds = make_feeds(**rows, forecast_predictions=[forecast])
    inbox = str(tmp_path / "inbox")
    job = STREAMS[name](feeds)
    publish = warehouse._publish
    (
        feeds.bundled() if job.feed == COMBINED_FEED else feeds.read(job.feed)
    ).write.parquet(inbox)

    def publish_then_fail(txn):
        publish(txn)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "_publish", publish_then_fail)
        runner.run_available_now(job, inbox, warehouse)
    committed = {table: warehouse.folders(table) for table in warehouse.tables()}
    runner.run_available_now(job, inbox, warehouse)
    if name == "closed-hours":
        assert warehouse.tables() == [figures.CLOSED_HOURS]
        assert collect_sorted_rows(
            warehouse.read(figures.CLOSED_HOURS), "visit_count"
        ) == [(1,)]
    else:
        assert committed and committed == {
            table: warehouse.folders(table) for table in committed
        }


def test_micro_batch_is_retried_on_write_conflict(deliver, warehouse):
    job = ingest.admissions_dedupe()

    def store_with_conflict(txn, batch_df):
        job.store(txn, batch_df)
        if not warehouse.has(ingest.DISTINCT_ADMISSIONS):
            with warehouse.change() as concurrent_txn:
                job.store(concurrent_txn, batch_df.filter("ingest_seq = 1"))

    deliver(replace(job, store=store_with_conflict), {}, {})
    assert collect_sorted_rows(
        warehouse.read(ingest.DISTINCT_ADMISSIONS), "ingest_seq"
    ) == [(1,), (2,)]


def test_hourly_window_closes_exactly_at_watermark(deliver, warehouse):
    job = figures.er_closed_hours()
    visit = {"source_record_id": "twice"}
    deliver(job, visit, {"arrival_ts": at(49) - timedelta.resolution})
    assert warehouse.read(figures.CLOSED_HOURS).count() == 0
    query = deliver(job, visit | {"wait_minutes": 99.0}, {"arrival_ts": at(49)})
    assert collect_sorted_rows(warehouse.read(figures.CLOSED_HOURS)) == [
        ("H1", at(0), 1, 30.0, 30.0)
    ]
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2


def test_late_event_updates_subsequent_rolling_averages(deliver, warehouse):
    job = figures.er_wait_rolling()
    deliver(
        job,
        *[{"arrival_ts": at(hour), "wait_minutes": 10.0} for hour in (-2000, 0, 2000)],
    )
    deliver(job, {"source_record_id": "late", "wait_minutes": 130.0})
    assert collect_sorted_rows(
        warehouse.read(LIVE_ER_WAITS), "hour_bucket", "wait_7d_rolling_avg"
    ) == [
        (at(-2000), 10.0),
        (at(0), 40.0),
        (at(2000), 30.0),
    ]


def test_zero_bed_correction_deletes_snapshot(deliver, warehouse, make_feeds):
    job = figures.occupancy_upsert(make_feeds())
    deliver(job, {}, {"department_id": "ICU"})
    deliver(job, {"beds_total": 0})
    assert collect_sorted_rows(
        warehouse.read(figures.LIVE_OCCUPANCY), "department_id"
    ) == [("ICU",)]


def test_correction_adds_alert_levels_without_retracting_existing_alerts(
    deliver, warehouse
):
    job = figures.capacity_alerts()
    deliver(job, {"beds_occupied": 17})
    deliver(job, {"beds_occupied": 19}, {"beds_occupied": 0})
    alerts = collect_sorted_rows(
        warehouse.read(figures.CAPACITY_ALERTS), "alert_level", "occupancy_rate"
    )
    assert alerts == [("breach", 0.85), ("critical", 0.95)]


def test_micro_batches_are_stored_with_adaptive_execution(deliver):
    aqe_settings = []

    def record_aqe_setting(txn, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    deliver(runner.StreamJob("probe", "weather", "ingest_seq", record_aqe_setting), {})
    assert aqe_settings == ["true"]
