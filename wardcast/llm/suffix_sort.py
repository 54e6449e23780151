"""Task-local suffix operations: anchor selection, sorting and duplicate detection."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardcast.llm.text import (
    GOLDEN,
    LOW_BYTE_MASKS,
    MIX_A,
    load_uint64s,
    flatten_bytes,
    sizes_to_offsets,
    expand_runs,
)

KEY_BYTES = 7
WINDOWS_PER_STEP = 1 << 15
ANCHORS_PER_BLOCK = 1 << 13


class Anchors(NamedTuple):
    """Selected suffixes. Each represents all windows in the byte range ``start`` to ``end``."""

    text: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead_hash: np.ndarray


def choose_anchors(
    uint64s: np.ndarray, offsets: np.ndarray, window: int, prefix_len: int
) -> Iterator[Anchors]:
    """Select each window's minimizer: the suffix whose first ``prefix_len`` bytes hash lowest.

    Selection depends only on the window's bytes, so identical windows select the same offset.
    Anchors are yielded in bounded blocks, with positions relative to the start of the first text.
    """
    num_windows, buffered = int(offsets[-1]) - window + 1, []
    for chunk_start in range(0, num_windows, WINDOWS_PER_STEP):
        chunk_end = min(chunk_start + WINDOWS_PER_STEP, num_windows)
        hashes = _hash_prefixes(
            uint64s[chunk_start : chunk_end + window - min(prefix_len, 8)], prefix_len
        )
        min_positions = _sliding_argmin(hashes, window - prefix_len + 1)
        boundaries = np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1
        first = np.append(0, boundaries)
        last = np.append(boundaries, len(min_positions)) - 1
        anchor_pos = chunk_start + min_positions[first].astype(np.int64)
        text_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
        start = np.maximum(chunk_start + first, offsets[text_idx])
        end = np.minimum(chunk_start + last + window, offsets[text_idx + 1])
        columns = np.stack(
            [
                text_idx,
                anchor_pos,
                start,
                end,
                hashes[anchor_pos - chunk_start].view(np.int64),
            ]
        )
        buffered.append(columns[:, end - start >= window])
        if (
            chunk_end == num_windows
            or sum(chunk.shape[1] for chunk in buffered) >= ANCHORS_PER_BLOCK
        ):
            yield Anchors(*np.ascontiguousarray(np.concatenate(buffered, axis=1)))
            buffered = []


def _hash_prefixes(uint64s: np.ndarray, prefix_len: int) -> np.ndarray:
    covered = min(prefix_len, 8)
    hashes = ((uint64s & LOW_BYTE_MASKS[covered]) + GOLDEN) * MIX_A
    while covered < prefix_len:
        step = min(covered, prefix_len - covered)
        hashes = (hashes[step:] ^ (hashes[:-step] >> 7)) * MIX_A
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window by the upper 32 bits, taking the leftmost on ties."""
    minima = (hashes & ~LOW_BYTE_MASKS[4]) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


class ByteStrings(NamedTuple):
    """Byte strings stored as ranges of a shared buffer."""

    loads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, values: pa.Array, backwards: bool = False) -> ByteStrings:
        data, offsets = flatten_bytes(values)
        if backwards:
            return cls(
                load_uint64s(data[::-1]), len(data) - offsets[1:], np.diff(offsets)
            )
        return cls(load_uint64s(data), offsets[:-1], np.diff(offsets))

    def keys(self, row_indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return sort keys for the next seven bytes, with the valid byte count in the low byte."""
        num_bytes = np.minimum(self.lengths[row_indices] - depths, KEY_BYTES)
        key_bytes = (
            self.loads[self.starts[row_indices] + depths] & LOW_BYTE_MASKS[num_bytes]
        )
        return key_bytes.byteswap() | num_bytes.astype(np.uint64)

    def shared_with_previous(self, order: np.ndarray) -> np.ndarray:
        """Return each string's longest common prefix (LCP) length with its predecessor in ``order``."""
        prev_starts = self.starts[order[:-1]]
        curr_starts = self.starts[order[1:]]
        max_lcp = np.minimum(self.lengths[order[:-1]], self.lengths[order[1:]])
        lcp = max_lcp.copy()
        active = np.arange(len(max_lcp))
        depth = 0
        while len(active):
            difference = (
                self.loads[prev_starts[active] + depth]
                ^ self.loads[curr_starts[active] + depth]
            )
            differs = difference != 0
            equal_bytes = ((difference[differs, None] & LOW_BYTE_MASKS[1:]) == 0).sum(
                axis=1
            )
            lcp[active[differs]] = depth + equal_bytes
            depth += 8
            active = active[~differs & (max_lcp[active] > depth)]
        return np.append(0, np.minimum(lcp, max_lcp))[: len(order)]


def multikey_quicksort(strings: ByteStrings) -> np.ndarray:
    """Return the indices that sort the strings lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a random pivot, and only the equal part advances to
    the next key. All unsorted partitions are split at once, so each step is a few array operations.
    """
    order = np.arange(len(strings.starts))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(order)])
    depths = np.array([0])
    while sizes.any():
        partition_ids, local_idx = expand_runs(sizes)
        positions = starts[partition_ids] + local_idx
        row_indices = order[positions]
        keys = strings.keys(row_indices, depths[partition_ids])
        pivots = keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        subpartition_ids = (
            3 * partition_ids
            + (keys >= pivots[partition_ids])
            + (keys > pivots[partition_ids])
        )
        order[positions] = row_indices[np.argsort(subpartition_ids, kind="stable")]

        counts = np.bincount(subpartition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        unsorted = counts > 1
        unsorted[:, 1] &= (pivots & 0xFF) == KEY_BYTES
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts)[unsorted]
        depths = (depths[:, None] + [0, KEY_BYTES, 0])[unsorted]
        sizes = counts[unsorted]
    return order


class WindowExtent:
    """Tracks how far a set of windows extends before and after the start of each suffix."""

    def __init__(self, count: int):
        self.back, self.ahead = np.zeros((2, count), np.int64)

    def add(self, row_indices: np.ndarray, left_len: int, right_len: int) -> None:
        self.back[row_indices] = np.maximum(self.back[row_indices], left_len)
        self.ahead[row_indices] = np.maximum(self.ahead[row_indices], right_len)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of suffixes with a recorded window, and their left and right extents."""
        row_indices = np.flatnonzero(self.ahead)
        return row_indices, self.back[row_indices], self.ahead[row_indices]


def scan_bucket(
    before: pa.Array, suffixes: pa.Array, window: int
) -> tuple[WindowExtent, WindowExtent]:
    """Find windows that repeat within a bucket, and those that may have a duplicate in another.

    A window is the ``left_len`` bytes before a suffix plus its first ``window - left_len`` bytes.
    Equal prefixes are adjacent in the suffix array, and the same holds for the reversed preceding
    bytes, so two windows are equal if and only if they share a run in both orders. Only the first
    and last runs can continue into another bucket; one copy of each distinct window in those runs
    is reported.
    """
    left = ByteStrings.of(before, backwards=True)
    right = ByteStrings.of(suffixes)
    order = multikey_quicksort(right)
    left_order = multikey_quicksort(left)
    right_lcp = right.shared_with_previous(order)
    left_lcp = left.shared_with_previous(left_order)
    left_rank = np.argsort(left_order)[order]
    min_left_len = window - right.lengths[order]
    max_left_len = left.lengths[order]

    repeated = WindowExtent(len(order))
    at_boundary = WindowExtent(len(order))
    for left_len in range(min_left_len.min(), max_left_len.max() + 1):
        active = np.flatnonzero((min_left_len <= left_len) & (left_len <= max_left_len))
        all_right_runs = np.cumsum(right_lcp < window - left_len)
        right_run = all_right_runs[active]
        left_run = np.cumsum(left_lcp < left_len)[left_rank[active]]
        _, first, group_ids, counts = np.unique(
            (right_run << 32) | left_run,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        repeated.add(order[active[counts[group_ids] > 1]], left_len, window - left_len)
        in_boundary_run = (right_run[first] == all_right_runs[0]) | (
            right_run[first] == all_right_runs[-1]
        )
        at_boundary.add(
            order[active[first[in_boundary_run]]], left_len, window - left_len
        )
    return repeated, at_boundary
