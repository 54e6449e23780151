"""Bloom-style filtering that splits rows by key without shuffling them.

Keys are hashed into a fixed-size bitmap, which is broadcast. A row whose bit is unset cannot match.
A set bit may be a false positive, so an exact check must follow. Rows with equal keys always end up
on the same side of the split, and a fuller bitmap only raises the false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

from wardcast.session import cached, union_all

# Size in 64-bit words. Three million keys give a false positive rate of about 1 in 12.
BITMAP_WORDS = 1 << 19


def split_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (definite non-matches, possible matches). Key types must be identical."""
    return _split_by_bitmap(rows, key, _build_bitmap(_hash_keys(lookup_keys, key)))


@contextmanager
def split_repeats(
    rows: DataFrame, key: Sequence[str], *others: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (unique rows, possible duplicates), comparing keys across ``rows`` and ``others``."""
    hashes = union_all(_hash_keys(df, key) for df in (rows, *others))
    with cached(
        _build_bitmap(hashes.groupBy("hash").count().filter("count > 1"))
    ) as bitmap:
        yield _split_by_bitmap(rows, key, bitmap)


def _hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(xxhash64(*key).alias("hash"))


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    word_index, bit_mask = _bit_position(col("hash"))
    return hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )


def _split_by_bitmap(
    rows: DataFrame, key: Sequence[str], bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index, bit_mask = _bit_position(xxhash64(*key))
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(~is_set).select(rows.columns), joined.filter(is_set).select(
        rows.columns
    )


def _bit_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1), bit_mask
