"""Tests for loads, the quality gate and repairs: edge cases, idempotency and failure recovery."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from tests.builders import at, make_long_id
from tests.compare import create_duckdb_with_feeds, collect_sorted_rows
from wardcast.operators import joins, key_filter
from wardcast.plans import dead_letters, freshness, gate, high_water, repairs
from wardcast.plans.dead_letters import QUEUE
from wardcast.plans.dimensions import HOSPITALS, PATIENTS, refresh_dimensions
from wardcast.plans.facts import ADMISSIONS, ER_VISITS, UTILIZATION
from wardcast.plans.loading import (
    LOAD_LEDGER,
    OUTCOMES,
    read_batch_ledger,
    load_new_batches,
)
from wardcast.queries.loads import conform_recent_rows

NEW_PATIENT_ID = "cd" * 32


def load_visits(feeds, warehouse, run_time=None, gated=False):
    load_new_batches(feeds, warehouse, run_time, facts=[ER_VISITS], gated=gated)


def test_row_counts_reconcile_across_runs(make_feeds, warehouse):
    feeds = make_feeds(
        er_visits=[
            {"source_record_id": "first", "arrival_ts": at(0)},
            {"source_record_id": "blocked", "landed_at": at(1), "arrival_ts": at(500)},
            {"source_record_id": "blocker", "landed_at": at(1), "triage_level": 9},
            {"source_record_id": "first", "landed_at": at(2), "wait_minutes": 1.0},
            {
                "source_record_id": "on cutoff",
                "landed_at": at(2),
                "arrival_ts": at(-48),
            },
            {"landed_at": at(2), "arrival_ts": at(-48) - timedelta.resolution},
            {"landed_at": at(2), "hospital_id": "unknown", "arrival_ts": at(900)},
        ]
    )
    load_visits(feeds, warehouse, at(0), gated=True)
    load_visits(feeds, warehouse, gated=True)

    assert collect_sorted_rows(
        warehouse.read(LOAD_LEDGER), "landed_at", "received", *OUTCOMES
    ) == [
        (at(0), 1, 0, 0, 0, 0, 1, 0),
        (at(1), 2, 2, 0, 0, 0, 0, 0),
        (at(2), 4, 0, 1, 1, 0, 1, 1),
    ]
    staged_df = feeds.spark.table("stg_er_visits")
    assert collect_sorted_rows(staged_df, "source_record_id", "wait_minutes") == [
        ("first", 30),
        ("on cutoff", 30),
    ]
    assert high_water.read_high_water_marks(warehouse)["er_visits"] == at(0)
    error_types_df = warehouse.read(QUEUE).select(
        "dlq_id", substring_index("error_reason", ":", 1)
    )
    assert dict(error_types_df.collect()) == {
        2: "blocked_batch",
        3: "blocked_batch",
        6: "late_arrival",
        7: "unknown_id",
    }


def test_batch_arriving_in_parts_is_fully_loaded_exactly_once(make_feeds, warehouse):
    def make_visit(seq, hour, **overrides):
        return dict(
            overrides, ingest_seq=seq, source_record_id=f"V{seq}", landed_at=at(hour)
        )

    first_part = [make_visit(1, 0), make_visit(3, 9, triage_level=9), make_visit(6, 10)]
    second_part = [
        make_visit(4, 9),
        make_visit(5, 10),
        make_visit(7, 10),
        make_visit(8, 0),
        make_visit(9, 11),
    ]
    for landed_rows in (first_part, first_part + second_part, first_part + second_part):
        load_visits(make_feeds(er_visits=landed_rows), warehouse, gated=True)
    assert collect_sorted_rows(warehouse.read(ER_VISITS.table), "ingest_seq") == [
        (n,) for n in (1, 5, 6, 7, 8, 9)
    ]
    assert collect_sorted_rows(warehouse.read(QUEUE), "dlq_id") == [(3,), (4,)]
    assert collect_sorted_rows(
        read_batch_ledger(warehouse), "landed_at", "received", "blocked", "inserted"
    ) == [
        (at(0), 2, 0, 2),
        (at(9), 2, 2, 0),
        (at(10), 3, 0, 3),
        (at(11), 1, 0, 1),
    ]


def test_incremental_load_does_not_require_previous_extracts(make_feeds, warehouse):
    load_visits(make_feeds(er_visits=[{}]), warehouse)
    next_ingest_metadata = {"ingest_seq": 2, "landed_at": at(24)}
    incremental_feeds = make_feeds(
        hospitals=[next_ingest_metadata | {"hospital_id": "H2"}],
        patients=[next_ingest_metadata | {"patient_pseudo_id": NEW_PATIENT_ID}],
        er_visits=[
            {},
            {"landed_at": at(25), "hospital_id": "H2"},
            {"landed_at": at(25), "patient_pseudo_id": NEW_PATIENT_ID},
        ],
    )
    load_visits(incremental_feeds, warehouse)
    facts_df = warehouse.read(ER_VISITS.table)
    assert (facts_df.count(), facts_df.select("hospital_key").distinct().count()) == (
        3,
        2,
    )


def test_blocked_load_leaves_fact_stale_while_feed_is_fresh(make_feeds, warehouse):
    invalid_visit = {"landed_at": at(7), "arrival_ts": at(7), "triage_level": 9}
    feeds = make_feeds(er_visits=[{}, invalid_visit])
    load_visits(feeds, warehouse, gated=True)
    visits_filter = "feed = 'er_visits'"
    assert (
        freshness.check_feed_freshness(feeds, at(7))
        .filter(visits_filter)
        .first()
        .status
        == "pass"
    )
    assert set(
        collect_sorted_rows(freshness.check_fact_freshness(warehouse, at(7)), "status")
    ) == {("error",)}
    history_df = freshness.history(feeds, warehouse, at(6), at(7)).filter(visits_filter)
    assert collect_sorted_rows(
        history_df, "checked_at", "fact_count", "status", "raw_status", "load_behind"
    ) == [
        (at(6), 1, "warn", "warn", False),
        (at(7), 1, "error", "pass", True),
    ]


def test_load_interrupted_after_write_restarts_cleanly(
    make_feeds, warehouse, monkeypatch
):
    feeds = make_feeds(er_visits=[{}, {"triage_level": 0}])

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(high_water, "advance_marks", raise_interrupted)
        load_visits(feeds, warehouse)
    assert warehouse.tables() == []

    for _ in range(2):
        load_visits(feeds, warehouse)
        assert (
            warehouse.read(ER_VISITS.table).count(),
            warehouse.read(QUEUE).count(),
        ) == (1, 1)


def test_fact_foreign_keys_match_stored_dimensions(make_feeds, warehouse):
    feeds = make_feeds(
        hospitals=[{}, {"landed_at": at(1), "region": "south"}], er_visits=[{}]
    )
    refresh_dimensions(feeds, warehouse)
    load_visits(feeds, warehouse)
    joined_df = (
        warehouse.read(ER_VISITS.table)
        .join(warehouse.read(HOSPITALS.table), "hospital_key")
        .join(warehouse.read(PATIENTS.table), "patient_key")
    )
    assert collect_sorted_rows(joined_df, "region", "age_band") == [("south", "40-64")]


def test_upsert_skips_invalid_corrections_and_unaffected_partitions(
    make_feeds, warehouse
):
    feeds = make_feeds(
        utilization=[
            {"snapshot_ts": at(-2000), "beds_occupied": 1},
            {"beds_occupied": 2},
            {"landed_at": at(900), "beds_occupied": 3},
            {"landed_at": at(900), "beds_occupied": -4},
        ]
    )
    load_new_batches(feeds, warehouse, at(0), facts=[UTILIZATION], gated=False)
    october_dirs = warehouse.folders(UTILIZATION.table)["2025-10-01"]
    load_new_batches(feeds, warehouse, facts=[UTILIZATION], gated=False)
    assert collect_sorted_rows(warehouse.read(UTILIZATION.table), "beds_occupied") == [
        (1,),
        (3,),
    ]
    assert warehouse.folders(UTILIZATION.table)["2025-10-01"] == october_dirs


def test_replay_retries_once_and_includes_late_rows_only_on_request(
    make_feeds, warehouse
):
    visits = [
        {},
        {"patient_pseudo_id": NEW_PATIENT_ID, "arrival_ts": at(1e-7)},
        {"triage_level": 0},
        {"landed_at": at(1), "arrival_ts": at(-100)},
    ]
    load_visits(make_feeds(er_visits=visits), warehouse)
    updated_feeds = make_feeds(patients=[{}, {"patient_pseudo_id": NEW_PATIENT_ID}])

    def replay(**options):
        outcomes_df = repairs.replay_dead_letters(
            updated_feeds, warehouse, at(4), **options
        )
        return collect_sorted_rows(outcomes_df, "dlq_id", "replay_status", "inserted")

    assert replay() == [(2, "succeeded", True), (3, "failed_again", False)]
    assert collect_sorted_rows(
        warehouse.read(QUEUE), "dlq_id", "replay_status", "replayed_at"
    ) == [
        (2, "succeeded", at(4)),
        (3, "failed_again", at(4)),
        (4, "pending", None),
    ]
    assert replay(include_late=True) == [(4, "succeeded", True)]
    arrivals = collect_sorted_rows(warehouse.read(ER_VISITS.table), "arrival_ts")
    assert arrivals == [(at(-100),), (at(0),), (at(1e-7),)]


def test_replay_ignores_duplicate_extra_keys_and_rejects_objects_in_string_fields(
    make_feeds, warehouse
):
    dispatch_fields = (
        '"dispatch_ts": "2026-01-10 00:00:00", "priority": 1, "response_minutes": 5'
    )
    payloads = [
        f'{{"source_record_id": "a", {dispatch_fields}, "zone": "Z1", "note": 1, "note": 2}}',
        f'{{"source_record_id": "b", {dispatch_fields}, "zone": {{"a": 1}}}}',
    ]
    source = {"source_table": "warehouse.fact_ambulance_dispatch"}
    feeds = make_feeds(
        dead_letter_queue=[source | {"payload": payload} for payload in payloads]
    )
    with warehouse.change() as txn:
        dlq_df = txn.append(QUEUE, feeds.read("dead_letter_queue"))
    assert collect_sorted_rows(
        dead_letters.get_next_page(dlq_df), "source_record_id"
    ) == [("a",), ("b",)]
    outcomes_df = repairs.replay_dead_letters(feeds, warehouse, at(4))
    assert collect_sorted_rows(outcomes_df, "dlq_id", "replay_status") == [
        (1, "succeeded"),
        (2, "failed_again"),
    ]


def test_quarantine_returns_valid_rows_and_queues_invalid_rows_once(
    make_feeds, warehouse
):
    feeds = make_feeds(patients=[{}, {"age_band": None, "sex": "?", "zip3": "007"}])
    for _ in range(2):
        with warehouse.change() as txn:
            valid_by_feed = dead_letters.quarantine_invalid_rows(txn, feeds, [PATIENTS])
    (dlq_record,) = warehouse.read(QUEUE).collect()
    assert collect_sorted_rows(valid_by_feed["patients"], "ingest_seq") == [(1,)]
    assert dlq_record.error_reason == "age_band,sex"
    assert not {"mrn", "zip3", "birth_year"} & set(json.loads(dlq_record.payload))


def test_long_error_reasons_are_truncated(make_feeds):
    df = make_feeds().read("hospitals")
    dlq_record = dead_letters.as_letters(df, df.columns, "table", "x" * 5000).first()
    assert len(dlq_record.error_reason) == 2000


def test_quality_gate_identifies_loadable_batches_and_fails_empty_feed(
    make_feeds, warehouse
):
    feeds = make_feeds(
        dispatches=[{}, {"landed_at": at(1), "zone": "Z1\n"}], er_visits=[{}]
    )
    result = gate.validate_feed(feeds, warehouse, "dispatches")
    assert collect_sorted_rows(result.verdicts) == [(at(0), True), (at(1), False)]
    assert not result.passed
    assert gate.validate_feed(feeds, warehouse, "er_visits").passed
    assert not gate.validate_feed(feeds, warehouse, "admissions").passed


def test_conformed_natural_and_surrogate_keys_map_one_to_one(spark, odd_dir):
    conn = create_duckdb_with_feeds(odd_dir)
    conn.register("conformed", conform_recent_rows(spark, odd_dir).toArrow())
    for natural_key, surrogate_key, feeds in (
        ("hospital_id", "hospital_key", ("admissions", "er_visits", "utilization")),
        ("patient_pseudo_id", "patient_key", ("admissions", "er_visits")),
        ("department_id", "department_key", ("admissions", "utilization")),
        ("icd10_code", "diagnosis_key", ("admissions",)),
    ):
        key_pairs_sql = " UNION ".join(
            f"""SELECT DISTINCT raw.{natural_key} AS id, {surrogate_key} AS key FROM {feed} raw
            JOIN conformed USING (ingest_seq) WHERE feed = '{feed}'"""
            for feed in feeds
        )
        ids, keys = zip(*conn.sql(key_pairs_sql).fetchall(), strict=True)
        assert None not in keys
        assert len(set(ids)) == len(set(keys)) == len(ids) > 1


@pytest.mark.parametrize("fact", [ER_VISITS, UTILIZATION], ids=lambda fact: fact.feed)
def test_load_shuffles_only_rows_with_duplicate_keys(
    make_feeds, warehouse, shuffled_bytes, fact
):
    rows = [
        {
            "source_record_id": f"R{n % 1980}",
            fact.event_time: at(n % 1980 / 100),
            "landed_at": at(n // 1000),
            "batch_id": make_long_id(n),
        }
        for n in range(2000)
    ]
    feeds = make_feeds(**{fact.feed: rows})
    for run_time in (at(0), None):
        load_new_batches(feeds, warehouse, run_time, facts=[fact])
    assert shuffled_bytes() < 500_000
    expected_seqs = range(1, 1981) if fact.is_event else range(21, 2001)
    assert sorted(
        collect_sorted_rows(warehouse.read(fact.table), "ingest_seq")
    ) == list(zip(expected_seqs))


def test_lookups_shuffle_only_rows_with_unknown_patients(
    make_feeds, warehouse, shuffled_bytes, large_lookups
):
    matched_rows = [{"batch_id": make_long_id(n)} for n in range(2000)]
    unmatched_rows = [{"patient_pseudo_id": make_long_id(n)[:64]} for n in range(20)]
    load_new_batches(
        make_feeds(admissions=matched_rows + unmatched_rows),
        warehouse,
        facts=[ADMISSIONS],
    )
    assert shuffled_bytes() < 500_000
    assert collect_sorted_rows(
        read_batch_ledger(warehouse), "unmatched", "inserted"
    ) == [(20, 2000)]


def test_lookups_are_exact_with_saturated_key_filter_and_broadcast_limit_exceeded(
    make_feeds, warehouse, large_lookups, monkeypatch
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", 1)
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 0)
    patients = [{"patient_pseudo_id": make_long_id(n)[:64]} for n in range(200)]
    visits = [*patients, {"patient_pseudo_id": None}]
    load_visits(make_feeds(patients=patients[:100], er_visits=visits), warehouse)
    stored_df = warehouse.read(ER_VISITS.table).filter(
        "patient_key = xxhash64(patient_pseudo_id)"
    )
    assert sorted(collect_sorted_rows(stored_df, "ingest_seq")) == list(
        zip(range(1, 101))
    )
    assert sorted(collect_sorted_rows(warehouse.read(QUEUE), "dlq_id")) == list(
        zip(range(101, 202))
    )


def test_blocked_batch_is_queued_once_and_only_duplicates_are_shuffled(
    make_feeds, warehouse, shuffled_bytes
):
    rows = [
        {"ingest_seq": n, "source_record_id": f"R{n}", "batch_id": make_long_id(n)}
        for n in range(2000)
    ]
    load_visits(make_feeds(er_visits=rows + rows[:20]), warehouse, gated=True)
    assert shuffled_bytes() < 500_000
    assert collect_sorted_rows(read_batch_ledger(warehouse), "received", "blocked") == [
        (2020, 2020)
    ]
    dlq_rows = sorted(collect_sorted_rows(warehouse.read(QUEUE), "dlq_id", "batch_id"))
    assert dlq_rows == [(n, make_long_id(n)) for n in range(2000)]
    files = Path(warehouse.folder.path(QUEUE.path)).rglob("*.parquet")
    ids_in_feed_order = list(range(20, 2000))
    assert ids_in_feed_order in [
        pq.read_table(file)["dlq_id"].to_pylist() for file in files
    ]


def test_replay_shuffles_only_stored_keys_that_are_potential_duplicates(
    make_feeds, warehouse, shuffled_bytes, large_lookups
):
    visits = [{"source_record_id": make_long_id(n)} for n in range(2000)]
    unmatched_visits = [
        {"source_record_id": make_long_id(n), "patient_pseudo_id": NEW_PATIENT_ID}
        for n in (0, 2000)
    ]
    load_visits(make_feeds(er_visits=visits + unmatched_visits), warehouse)
    updated_feeds = make_feeds(patients=[{}, {"patient_pseudo_id": NEW_PATIENT_ID}])
    outcomes_df = repairs.replay_dead_letters(updated_feeds, warehouse, at(4))
    assert shuffled_bytes() < 500_000
    assert collect_sorted_rows(outcomes_df, "dlq_id", "replay_status", "inserted") == [
        (2001, "succeeded", False),
        (2002, "succeeded", True),
    ]
    assert warehouse.read(ER_VISITS.table).count() == 2001
