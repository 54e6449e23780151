"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. Sorting every suffix would shuffle
hundreds of times the corpus size, so each window is represented by one suffix inside it, its
*anchor*, selected by content. Identical windows select the same anchor, and adjacent windows
usually share one.

1. Drop anchors whose prefix is unique in the corpus, since none of their windows can repeat.
2. Range-partition the remaining anchors by prefix, along with the bytes of their windows. The
   boundaries are sampled by ``repartitionByRange`` and can split hot prefixes across buckets.
3. Sort each bucket with multikey quicksort and scan the sorted order for duplicate windows.
4. Compare windows at bucket boundaries across buckets in two more, much smaller passes. The first
   reverses the windows to separate those that shared a hot prefix. The last sorts individual
   windows and always keeps identical ones in the same partition.

All matches are verified byte for byte, so hash collisions affect only performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    least,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardcast.llm.frames import (
    ROW_KEY,
    limit_arrow_batch_size,
    skew_safe_join,
    text_or_empty,
    row_key,
    unique_column_names,
    expand_struct,
)
from wardcast.llm.storage import materialise_table, working_tables
from wardcast.llm.suffix_sort import ByteStrings, choose_anchors, scan_bucket
from wardcast.llm.text import load_uint64s, flatten_bytes, hash_ranges
from wardcast.session import union_all

PREFIX_BYTES = 64
SUFFIXES_PER_BUCKET = 40_000

# Each row is either a repeated span [start, end) or a suffix at start that still needs sorting.
# Positions in reversed text are negated.
SCAN_RESULT_SCHEMA = (
    "id_hash long, text_hash long, start long, end long, before binary, suffix binary"
)
REMOVAL_RESULT_SCHEMA = (
    "kept_bytes binary, kept_text string, n_bytes long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)

Suffix = tuple[int, bytes, bytes]
SuffixTransform = Callable[[int, bytes, bytes, int], list[Suffix]]


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_bytes: int = 400,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including repeats within a document. Matches never cross document
    boundaries. Adds these columns to ``docs_df`` (doc_id, text), replacing any existing ones:

    - ``removed_spans``: the merged removed spans, as half-open ranges of UTF-8 bytes;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, without partial characters left at span boundaries;
    - ``n_bytes`` and ``n_removed``.

    Null text is treated as empty. IDs may be null or duplicated, and a duplicate row counts as
    another occurrence of its text. Empty input produces an empty result. Documents of any length
    are processed in full.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    limit_arrow_batch_size(docs_df.sparkSession)
    (spans_col,) = unique_column_names(docs_df, "spans")
    spans_df = _find_repeated_spans(docs_df, min_bytes, suffixes_per_bucket).toDF(
        "owner", spans_col
    )
    result = arrow_udf(_remove_spans, REMOVAL_RESULT_SCHEMA)(
        text_or_empty("text").cast("binary"), spans_col
    )
    return expand_struct(skew_safe_join(docs_df, row_key(), spans_df), result).drop(
        spans_col
    )


def _prefix_length(window: int) -> int:
    return min(PREFIX_BYTES, (window + 1) // 2)


def _find_repeated_spans(
    docs_df: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Return the spans, possibly overlapping, that cover each document's repeated windows."""
    texts = docs_df.select(
        row_key().alias("owner"), text_or_empty("text").alias("text")
    )
    is_span = col("suffix").isNull()
    with working_tables(docs_df.sparkSession, "suffixes") as store:
        result_dfs = [
            store(
                _extract_candidate_suffixes(
                    texts, store(_find_unique_anchors(texts, window)), window
                )
            )
        ]
        for transform in (_reverse_suffix, _split_into_windows, None):
            pending_df = result_dfs[-1].filter(~is_span)
            result_dfs.append(
                store(_sort_in_buckets(pending_df, window, bucket_size, transform))
            )

        start, end = F.abs("start"), F.abs("end")
        span = struct(
            least(start, end).alias("start"), greatest(start, end).alias("end")
        )
        spans_by_doc = (
            union_all(result_dfs)
            .filter(is_span)
            .groupBy(struct(*ROW_KEY).alias("owner"))
        )
        return materialise_table(
            spans_by_doc.agg(collect_set(span).alias("spans")), "repeated-spans"
        )


def _find_unique_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the positions of anchors whose prefix is unique among all anchors."""

    def hash_anchor_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            for anchors in choose_anchors(
                load_uint64s(data), offsets, window, _prefix_length(window)
            ):
                doc_keys = {name: batch[name].take(anchors.text) for name in ROW_KEY}
                anchor_pos = anchors.at - offsets[anchors.text]
                yield pa.record_batch(
                    {**doc_keys, "at": anchor_pos, "lead": anchors.lead_hash}
                )

    return (
        texts.select("owner.*", "text")
        .mapInArrow(
            hash_anchor_prefixes, "id_hash long, text_hash long, at long, lead long"
        )
        .groupBy("lead")
        .agg(
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in [*ROW_KEY, "at"]),
        )
        .filter(col("copies") == 1)
        .select(struct(*ROW_KEY).alias("owner"), "at")
        .repartition("owner")
        .groupBy("owner")
        .agg(collect_list("at").alias("lone"))
    )


def _extract_candidate_suffixes(
    texts: DataFrame, unique_anchors_df: DataFrame, window: int
) -> DataFrame:
    """Extract non-unique anchors with their bytes, resolving local duplicates within the task."""

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            uint64s, raw, is_candidate = (
                load_uint64s(data),
                data.tobytes(),
                np.ones(len(data), bool),
            )
            parent_idx = batch["lone"].value_parent_indices().to_numpy()
            is_candidate[offsets[parent_idx] + batch["lone"].flatten().to_numpy()] = (
                False
            )
            for anchors in choose_anchors(
                uint64s, offsets, window, _prefix_length(window)
            ):
                text_idx, anchor_pos, start, end, _ = (
                    column[is_candidate[anchors.at]] for column in anchors
                )
                duplicate_idx, distinct_idx = _find_duplicates(
                    ByteStrings(uint64s, start, end - start)
                )
                base = offsets[text_idx]
                first, last = (
                    duplicate_idx[mask]
                    for mask in _merged_range_boundaries(
                        start[duplicate_idx], end[duplicate_idx]
                    )
                )
                yield _build_span_batch(
                    batch, text_idx[first], (start - base)[first], (end - base)[last]
                )
                ranges = zip(
                    *(
                        column[distinct_idx].tolist()
                        for column in (anchor_pos - base, start, anchor_pos, end)
                    )
                )
                suffixes = [
                    (position, raw[a:b], raw[b:c]) for position, a, b, c in ranges
                ]
                yield _build_suffix_batch(batch, text_idx[distinct_idx], suffixes)

    joined_df = skew_safe_join(texts, col("owner"), unique_anchors_df)
    return joined_df.select("owner.*", "text", "lone").mapInArrow(
        extract_candidates, SCAN_RESULT_SCHEMA
    )


def _find_duplicates(strings: ByteStrings) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of strings with a detected duplicate, and those left after deduplication."""
    order = np.argsort(hash_ranges(*strings), kind="stable")
    lengths = strings.lengths[order]
    equals_previous = strings.shared_with_previous(order) == np.maximum(
        lengths, np.roll(lengths, 1)
    )
    return np.sort(order[equals_previous | np.roll(equals_previous, -1)]), np.sort(
        order[~equals_previous]
    )


def _merged_range_boundaries(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted ranges, return masks for the first and last range of each overlapping group."""
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= ends[:-1]
    return is_first, np.roll(is_first, -1)


def _sort_in_buckets(
    suffixes_df: DataFrame,
    window: int,
    bucket_size: int,
    transform: SuffixTransform | None,
) -> DataFrame:
    """Run one sort pass, returning spans repeated within a bucket and suffixes for the next pass."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        bucket = pa.concat_batches(buffered)
        buffered.clear()
        anchor_pos = bucket["start"].to_numpy()
        before = bucket["before"]
        suffix = bucket["suffix"]
        repeated, at_boundary = scan_bucket(before, suffix, window)
        row_indices, left_len, right_len = repeated.found()
        yield _build_span_batch(
            bucket,
            row_indices,
            anchor_pos[row_indices] - left_len,
            anchor_pos[row_indices] + right_len,
        )
        if transform:
            source_indices, next_suffixes = [], []
            for i, left_len, right_len in zip(*at_boundary.found()):
                left, right = before[i].as_py(), suffix[i].as_py()
                transformed = transform(
                    anchor_pos[i],
                    left[len(left) - left_len :],
                    right[:right_len],
                    window,
                )
                source_indices += [i] * len(transformed)
                next_suffixes += transformed
            yield _build_suffix_batch(
                bucket, np.array(source_indices, np.int64), next_suffixes
            )

    parallelism = suffixes_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(suffixes_df.count() / bucket_size))
    tie_breakers = (
        [xxhash64(*ROW_KEY, "start"), spark_partition_id()] if transform else []
    )
    return suffixes_df.repartitionByRange(
        num_buckets, "suffix", *tie_breakers
    ).mapInArrow(process_bucket, SCAN_RESULT_SCHEMA)


def _reverse_suffix(at: int, before: bytes, suffix: bytes, window: int) -> list[Suffix]:
    """Reverse a suffix's windows, keeping them anchored on the same prefix bytes."""
    prefix_len = _prefix_length(window)
    return [
        (
            -(at + prefix_len),
            suffix[prefix_len:][::-1],
            (before + suffix[:prefix_len])[::-1],
        )
    ]


def _split_into_windows(
    at: int, before: bytes, suffix: bytes, window: int
) -> list[Suffix]:
    """Return each window as a separate suffix."""
    start, data = at - len(before), before + suffix
    return [
        (start + n, b"", data[n : n + window]) for n in range(len(data) - window + 1)
    ]


def _build_span_batch(
    source: pa.RecordBatch, row_indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    nulls = pa.nulls(len(row_indices), pa.binary())
    return _build_result_batch(
        source, row_indices, start=start, end=end, before=nulls, suffix=nulls
    )


def _build_suffix_batch(
    source: pa.RecordBatch, row_indices: np.ndarray, suffixes: list[Suffix]
) -> pa.RecordBatch:
    start, before, suffix = (
        pa.array([values[field_idx] for values in suffixes], dtype)
        for field_idx, dtype in enumerate([pa.int64(), pa.binary(), pa.binary()])
    )
    end = pa.nulls(len(row_indices), pa.int64())
    return _build_result_batch(
        source, row_indices, start=start, end=end, before=before, suffix=suffix
    )


def _build_result_batch(
    source: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: source[name].take(row_indices) for name in ROW_KEY} | columns
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        merged: list[list[int]] = []
        for start, end in sorted(
            (span["start"], span["end"]) for span in text_spans or []
        ):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        boundaries = [
            0,
            *(offset for interval in merged for offset in interval),
            len(text),
        ]
        parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        kept_bytes = b"".join(parts)
        kept_text = "".join(part.decode(errors="ignore") for part in parts)
        results.append(
            (
                kept_bytes,
                kept_text,
                len(text),
                len(text) - len(kept_bytes),
                list(map(tuple, merged)),
            )
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    fields = {
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
        "n_bytes": pa.int64(),
    }
    fields |= {"n_removed": pa.int64(), "removed_spans": pa.list_(span_type)}
    return pa.array(results, pa.struct(fields))
