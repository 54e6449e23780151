"""Tokenise and hash batches of Arrow text with NumPy, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# The odd constants of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    last_bytes: np.ndarray


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if start < stop)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], chunk_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def load_uint64s(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run ID and its index within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_A
    values ^= values >> 27
    values *= MIX_B
    values ^= values >> 31
    return values


def hash_ranges(
    uint64s: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. ``uint64s`` comes from :func:`load_uint64s`."""
    head = uint64s[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * GOLDEN)
    if len(long_ranges := np.flatnonzero(lengths > 8)):
        num_tail_blocks = (lengths[long_ranges] - 1) // 8
        run_ids, block_idx = expand_runs(num_tail_blocks)
        range_idx = long_ranges[run_ids]
        offsets = 8 * (block_idx + 1)
        tail = (
            uint64s[starts[range_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
        )
        tail = mix64(tail + offsets.astype(np.uint64) * MIX_A)
        hashes[long_ranges] += np.add.reduceat(
            tail, sizes_to_offsets(num_tail_blocks)[:-1]
        )
    return hashes


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = _space_terminated_bytes(pc.ascii_lower(texts))
    return _words(data, offsets, (data != 0x20) & ~_in_byte_range(data, 0x09, 0x0D))


def split_on_whitespace_and_punctuation(texts: pa.Array) -> Words:
    """Tokenise on whitespace and punctuation, with Unicode-aware lowercasing."""
    data, offsets = _space_terminated_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        _in_byte_range(data, ord("a"), ord("z"))
        | _in_byte_range(data, ord("0"), ord("9"))
        | (data > 0x7F)
    )
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general and E3 80 for CJK punctuation.
    symbol_pos = np.flatnonzero(data == 0xC2)
    punct_pos = np.flatnonzero(
        _in_byte_range(data[:-1], 0xE2, 0xE3) & (data[1:] == 0x80)
    )
    is_word_byte[
        np.concatenate(
            [symbol_pos, symbol_pos + 1, punct_pos, punct_pos + 1, punct_pos + 2]
        )
    ] = False
    return _words(data, offsets, is_word_byte)


def _in_byte_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes, appending a space to each so that words never span two texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return flatten_bytes(pc.binary_join_element_wise(texts, empty, space))


def _words(data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    hashes = hash_ranges(load_uint64s(data), starts, ends - starts)
    return Words(hashes, np.searchsorted(starts, offsets), data[ends - 1])
