"""Tests for warehouse transactions, merge operations and storage layout."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest

from tests.builders import at
from tests.compare import collect_sorted_rows
from wardcast.operators.merge import delete_matching, insert_new, upsert
from wardcast.plans import upkeep
from wardcast.session import create_literal_df, new_scratch_path
from wardcast.sources.warehouse import ConcurrentWriteError, Table, Warehouse

EVENTS = Table("test", "events", ("id", "ts"), "ts")
OTHER = Table("test", "other", ("id", "ts"))
JANUARY, MARCH = at(0), at(24 * 60)


@pytest.fixture
def events(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "id string, ts timestamp_ntz, value int"
    )


@pytest.fixture
def filled(warehouse, events):
    with warehouse.change() as txn:
        txn.append(EVENTS, events(("a", JANUARY, 1), ("b", MARCH, 2)))
    return warehouse


def test_failed_transaction_commits_nothing(filled, events):
    rows_before = collect_sorted_rows(filled.read(EVENTS))
    with pytest.raises(InterruptedError), filled.change() as txn:
        txn.replace(EVENTS, events(("c", MARCH, 3)))
        txn.set_bookmark("job", 1)
        assert txn.read(EVENTS).count() == 1
        raise InterruptedError
    assert collect_sorted_rows(filled.read(EVENTS)) == rows_before
    assert filled.bookmark("job") is None


def test_concurrent_transactions_conflict_only_on_same_table(filled, events):
    with filled.change() as outer_txn, filled.change() as inner_txn:
        outer_txn.append(EVENTS, events(("c", MARCH, 3)))
        inner_txn.append(OTHER, events())
    assert set(filled.tables()) == {EVENTS, OTHER}
    with pytest.raises(
        ConcurrentWriteError
    ), filled.change() as outer_txn, filled.change() as inner_txn:
        outer_txn.append(EVENTS, events(("lost", MARCH, 4)))
        inner_txn.append(EVENTS, events(("d", MARCH, 5)))
    assert collect_sorted_rows(filled.read(EVENTS), "id") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_concurrent_writers_do_not_lose_updates(warehouse):
    writers, trials = 4, 30
    barrier = threading.Barrier(writers, timeout=60)

    def run_writer(writer_id):
        writer_warehouse = Warehouse(warehouse.spark, warehouse.folder.location)
        contested_commits = 0
        for trial in range(trials):
            with writer_warehouse.change() as txn:
                txn.set_bookmark(f"{writer_id}-{trial}", trial)
                barrier.wait()
            with suppress(ConcurrentWriteError):
                with writer_warehouse.change() as txn:
                    txn.set_bookmark(f"contested-{trial}", writer_id)
                    barrier.wait()
                contested_commits += 1
        return contested_commits

    with ThreadPoolExecutor(writers) as pool:
        assert sum(pool.map(run_writer, range(writers))) == trials
    bookmarks = [
        warehouse.bookmark(f"{n}-{trial}")
        for n in range(writers)
        for trial in range(trials)
    ]
    assert bookmarks == list(range(trials)) * writers


def test_table_is_readable_after_old_version_expires(filled, events):
    with filled.change() as txn:
        txn.append(EVENTS, events(("c", MARCH, 3)))
    min(Path(filled.folder.path("_versions")).glob("*.json")).unlink()
    assert Warehouse(filled.spark, filled.folder.location).read(EVENTS).count() == 3


def test_append_rejects_schema_mismatch(filled, events):
    with pytest.raises(ValueError, match="value"), filled.change() as txn:
        txn.append(EVENTS, events().drop("value"))


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(
    filled, events
):
    snapshot_df = filled.read(EVENTS)
    january_folders = filled.folders(EVENTS)["2026-01-01"]
    with filled.change() as txn:
        upsert(txn, EVENTS, events(("b", MARCH, 20), ("c", MARCH, 30)))
    assert collect_sorted_rows(filled.read(EVENTS), "id", "value") == [
        ("a", 1),
        ("b", 20),
        ("c", 30),
    ]
    assert filled.folders(EVENTS)["2026-01-01"] == january_folders
    assert collect_sorted_rows(snapshot_df, "id", "value") == [("a", 1), ("b", 2)]


def test_read_since_prunes_earlier_partitions(filled):
    recent_df = filled.read_since(EVENTS, MARCH)
    assert collect_sorted_rows(recent_df, "id") == [("b",)]
    assert [Path(file).parent.name for file in recent_df.inputFiles()] == [
        "event_month=2026-03-01"
    ]


def test_insert_new_preserves_existing_rows_and_returns_inserted_rows(filled, events):
    with filled.change() as txn:
        inserted_df = insert_new(
            txn, EVENTS, events(("a", JANUARY, 9), ("a", MARCH, 8))
        )
    assert collect_sorted_rows(inserted_df) == [("a", MARCH, 8)]
    assert collect_sorted_rows(filled.read(EVENTS), "value") == [(1,), (2,), (8,)]


def test_delete_drops_empty_partition_and_is_idempotent(spark, filled):
    delete_keys_df = create_literal_df(spark, [(2,)], "value int")
    for expected in ([("b", MARCH, 2)], []):
        with filled.change() as txn:
            assert (
                collect_sorted_rows(delete_matching(txn, EVENTS, delete_keys_df))
                == expected
            )
    assert list(filled.folders(EVENTS)) == ["2026-01-01"]


def test_compaction_merges_folders_and_deletes_nothing(filled, events):
    with filled.change() as txn:
        txn.append(EVENTS, events(("c", MARCH, 3)))
    rows_before = collect_sorted_rows(filled.read(EVENTS))
    assert upkeep.compact(filled, max_folders=1) == [EVENTS]
    assert collect_sorted_rows(filled.read(EVENTS)) == rows_before
    assert [len(folders) for folders in filled.folders(EVENTS).values()] == [1, 1]
    assert [
        Path(folder).exists() for folder in upkeep.find_unreferenced_folders(filled)
    ] == [True]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
