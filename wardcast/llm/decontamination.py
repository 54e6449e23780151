"""Benchmark contamination detection, including paraphrased items.

Every corpus passage is compared with the benchmark by cosine similarity in a latent space.
Candidates are then verified with a word-level longest common subsequence (LCS), weighted by
surprisal so that runs of common words do not cause false positives. A lower threshold applies when
the item's answer appears nearby.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.llm.frames import (
    ROW_KEY,
    limit_arrow_batch_size,
    skew_safe_join,
    text_or_empty,
    row_key,
)
from wardcast.llm.latent import (
    PASSAGE_WORDS,
    LatentIndex,
    Passages,
    TermWeights,
    extract_corpus_passages,
    hashes_to_terms,
)
from wardcast.llm.storage import materialise_table, working_tables
from wardcast.llm.text import split_on_whitespace_and_punctuation, chunk_batches
from wardcast.session import create_literal_df, union_all

T = TypeVar("T")

PART_WORDS = 64
CLOSING_WORDS = 5
BLOCKS_PER_SCAN = 8

HIT_SCHEMA = "id_hash long, text_hash long, item_id {id_type}, overlap double, answer_found boolean"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Benchmark indexing parameters and leak detection thresholds.

    Items are split into parts of at most 64 words. Each block of ``parts_per_block`` parts gets a
    latent space of ``rank`` dimensions, fitted on those parts and every corpus passage. Frequency
    counts, search and verification also cover the full corpus.

    A passage is a candidate if its cosine similarity reaches ``closeness`` times that of a verbatim
    copy. It is a leak if the alignment covers ``min_overlap`` of the part's total surprisal, or
    ``overlap_with_answer`` when the answer is nearby. This threshold, in nats, is clamped between
    ``chance`` (a score unrelated text can reach) and ``proof`` (about 20 words).
    """

    rank: int = 128
    parts_per_block: int = 256
    closeness: float = 0.4
    min_overlap: float = 0.6
    overlap_with_answer: float = 0.4
    chance: float = 40.0
    proof: float = 120.0
    min_words: int = 5
    seed: int = 0

    def demand(self, total_surprisal: float, answer_found: bool) -> float:
        """Return the minimum alignment score for a leak, capped just below ``total_surprisal``."""
        min_fraction = self.overlap_with_answer if answer_found else self.min_overlap
        return min(
            max(min_fraction * total_surprisal, self.chance),
            self.proof,
            0.999 * total_surprisal,
        )


class BenchmarkPart(NamedTuple):
    """A chunk of a benchmark item, represented as word hashes."""

    item_id: object
    words: np.ndarray
    surprises: np.ndarray
    answer: np.ndarray


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add or replace the ``contaminated`` and ``leaks`` columns on ``docs_df`` (doc_id, text).

    ``benchmark_df`` has item_id, text and an optional ``answer``. If an item has no answer, its
    last five words are used instead, as in a completion task. ``leaks`` holds one (item_id,
    overlap, answer_found) entry per matched item, where ``overlap`` is the highest aligned fraction
    of any part. Matching ignores case and punctuation.

    Null or empty text is never flagged, and an empty benchmark flags nothing. Items that are null
    or shorter than ``min_words`` words cannot identify a leak and are skipped; duplicate items
    count once. Ids may be null or duplicated, since each row is evaluated on its own text, which
    may be any length. Empty input returns an empty result.
    """
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    texts_df = docs_df.select(
        row_key().alias("key"), text_or_empty("text").alias("text")
    )
    texts_df = texts_df.select("key.*", "text")
    schema = HIT_SCHEMA.format(id_type=benchmark_df.select("item_id").dtypes[0][1])

    weights = TermWeights.count(texts_df)
    with working_tables(spark, "leak-search") as store:
        hit_dfs = [create_literal_df(spark, [], schema)]
        if weights.strips:
            corpus_df = store(extract_corpus_passages(texts_df))
            blocks = _batched(
                _iter_benchmark_parts(benchmark_df, weights, config),
                config.parts_per_block,
            )
            for block_batch in _batched(blocks, BLOCKS_PER_SCAN):
                indexed_blocks = [
                    (parts, _build_index(parts, corpus_df, weights, config))
                    for parts in block_batch
                ]
                hit_dfs.append(
                    store(_scan(texts_df, indexed_blocks, weights, config, schema))
                )
        leaks_df = materialise_table(
            _aggregate_leaks_by_row(union_all(hit_dfs)), "leaks"
        )

    joined_df = skew_safe_join(docs_df, row_key(), leaks_df)
    return joined_df.withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def _batched(values: Iterable[T], batch_size: int) -> Iterator[list[T]]:
    values = iter(values)
    while batch := list(islice(values, batch_size)):
        yield batch


def _iter_benchmark_parts(
    benchmark_df: DataFrame, weights: TermWeights, config: LeakSearchConfig
) -> Iterator[BenchmarkPart]:
    """Yield benchmark parts, fetching one partition at a time to the driver."""
    answer_col = (
        text_or_empty("answer") if "answer" in benchmark_df.columns else lit("")
    )
    items_df = benchmark_df.select(
        "item_id", text_or_empty("text").alias("text"), answer_col.alias("answer")
    )
    for item_id, text, answer in (
        items_df.distinct().orderBy(items_df.columns).toLocalIterator()
    ):
        tokenized = split_on_whitespace_and_punctuation(pa.array([text, answer]))
        words, answer_words = np.split(tokenized.hashes, tokenized.offsets[1:2])
        if len(words) >= max(config.min_words, 1):
            effective_answer = (
                answer_words if len(answer_words) else words[-CLOSING_WORDS:]
            )
            for part in np.array_split(words, -(-len(words) // PART_WORDS)):
                yield BenchmarkPart(
                    item_id,
                    part,
                    weights.idf[hashes_to_terms(part)].astype(float),
                    effective_answer,
                )


def _build_index(
    parts: list[BenchmarkPart],
    corpus_df: DataFrame,
    weights: TermWeights,
    config: LeakSearchConfig,
) -> LatentIndex:
    queries = [hashes_to_terms(part.words) for part in parts]
    return LatentIndex.fit(queries, corpus_df, weights, config.rank, config.seed)


def _scan(
    texts_df: DataFrame,
    indexed_blocks: list[tuple[list[BenchmarkPart], LatentIndex]],
    weights: TermWeights,
    config: LeakSearchConfig,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def find_hits(batch: pa.RecordBatch) -> Iterator[dict]:
        words = split_on_whitespace_and_punctuation(batch["text"])
        passages = Passages.of(words)
        norms = weights.norms(passages.terms())
        for parts, index in indexed_blocks:
            for passage_index, part_index in index.search(
                passages, norms, config.closeness
            ):
                row_index = passages.text[passage_index]
                doc_words = words.hashes[
                    words.offsets[row_index] : words.offsets[row_index + 1]
                ]
                if hit := _verify_candidate(
                    parts[part_index],
                    doc_words,
                    passages.first_word[passage_index],
                    config,
                ):
                    yield hit | {
                        name: batch[name][row_index].as_py() for name in ROW_KEY
                    }

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            if hits := list(find_hits(batch)):
                yield pa.RecordBatch.from_pylist(hits, arrow_schema)

    return texts_df.mapInArrow(scan_partition, schema)


def _verify_candidate(
    part: BenchmarkPart, doc_words: np.ndarray, offset: int, config: LeakSearchConfig
) -> dict | None:
    """Return a hit if ``part`` matches near the passage starting at word ``offset``, else None."""
    start = max(offset - len(part.words), 0)
    end = offset + PASSAGE_WORDS + len(part.words)
    match_matrix = part.words[:, None] == doc_words[start:end]
    total_surprisal = part.surprises.sum()
    if part.surprises @ match_matrix.any(axis=1) < config.demand(
        total_surprisal, answer_found=True
    ):
        return None
    alignment_score = weighted_lcs(match_matrix, part.surprises)
    answer_window = doc_words[start : end + PASSAGE_WORDS + len(part.answer)]
    answer_found = part.answer.tobytes() in answer_window.tobytes()
    if alignment_score < config.demand(total_surprisal, answer_found):
        return None
    overlap = round(alignment_score / total_surprisal, 6)
    return {"item_id": part.item_id, "overlap": overlap, "answer_found": answer_found}


def weighted_lcs(match_matrix: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted longest common subsequence score from a pairwise equality matrix."""
    scores = np.zeros(match_matrix.shape[1] + 1)
    for match_weights in match_matrix * weights[:, None]:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + match_weights)
        )
    return scores[-1]


def _aggregate_leaks_by_row(hits_df: DataFrame) -> DataFrame:
    item_hits_df = hits_df.groupBy(struct(*ROW_KEY).alias("key"), "item_id").agg(
        F.max("overlap").alias("overlap"), bool_or("answer_found").alias("answer_found")
    )
    leak = struct("item_id", "overlap", "answer_found")
    return item_hits_df.groupBy("key").agg(
        sort_array(collect_list(leak)).alias("leaks")
    )
