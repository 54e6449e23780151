"""Tests that keyed inserts and upserts are correct regardless of key filter false positives."""

import random

import pytest

from tests.builders import at
from wardcast.operators import key_filter
from wardcast.operators.merge import insert_first_per_key, upsert_last_per_key
from wardcast.session import create_literal_df
from wardcast.sources.warehouse import Table

FIRSTS, LASTS = (
    Table("test", name, ("id", "ts"), "ts") for name in ("firsts", "lasts")
)


@pytest.mark.parametrize("words", [1, key_filter.BITMAP_WORDS])
def test_insert_first_and_upsert_last_match_brute_force(
    spark, warehouse, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    rng = random.Random(1)
    rows = [
        (f"R{rng.randrange(300)}", at(900 * rng.randrange(2)), n) for n in range(600)
    ]
    for batch in (rows[:400], rows[400:]):
        batch_df = create_literal_df(
            spark, reversed(batch), "id string, ts timestamp_ntz, seq int"
        )
        with warehouse.change() as txn:
            insert_first_per_key(txn, FIRSTS, batch_df, "seq")
            upsert_last_per_key(txn, LASTS, batch_df, "seq")
    for table, ordered_rows in ((FIRSTS, rows[::-1]), (LASTS, rows)):
        expected = {row[:2]: row for row in ordered_rows}
        assert sorted(map(tuple, warehouse.read(table).collect())) == sorted(
            expected.values()
        )
