"""TF-IDF passage vectors, distributed randomised SVD, and latent-space cosine similarity search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardcast.llm.frames import sum_over_partitions
from wardcast.llm.text import (
    Words,
    split_on_whitespace_and_punctuation,
    chunk_batches,
    sizes_to_offsets,
    expand_runs,
)
from wardcast.session import cached, create_literal_df

# Words are hashed to a fixed number of terms. An extra zero-weight term pads short rows.
NUM_TERMS = 1 << 20
PAD_TERM = NUM_TERMS
STRIP_WORDS = 16
PASSAGE_WORDS = 2 * STRIP_WORDS
OVERSAMPLING = 16
POWER_ITERATIONS = 2
DENSE_ROWS = 256
# Per-task limits on Gram matrix cells: the dense accumulator size and the overflow buffer size.
SUMMED_CELLS = 1 << 22
HELD_CELLS = 1 << 19


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_TERMS - 1)).astype(np.int32)


def pad_rows(rows: list[np.ndarray]) -> np.ndarray:
    """Stack variable-length rows of terms into a matrix, padding with ``PAD_TERM``."""
    matrix = np.full((len(rows), max(map(len, rows))), PAD_TERM, np.int32)
    matrix[expand_runs(np.array([len(row) for row in rows]))] = np.concatenate(rows)
    return matrix


class Passages(NamedTuple):
    """Texts split into strips of ``STRIP_WORDS`` words.

    A passage is a sliding window of two consecutive strips, so passages overlap by half.
    """

    strips: np.ndarray
    first_strip: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Passages:
        counts = np.diff(words.offsets)
        strips_per_text = np.maximum(-(-counts // STRIP_WORDS), 2) * (counts > 0)
        starts = sizes_to_offsets(strips_per_text)
        strips = np.full(starts[-1] * STRIP_WORDS, PAD_TERM, np.int32)
        shifts = np.repeat(starts[:-1] * STRIP_WORDS - words.offsets[:-1], counts)
        strips[shifts + np.arange(len(shifts))] = hashes_to_terms(words.hashes)
        text_idx, pos = expand_runs(np.maximum(strips_per_text - 1, 0))
        return cls(
            strips.reshape(-1, STRIP_WORDS),
            starts[text_idx] + pos,
            text_idx,
            pos * STRIP_WORDS,
        )

    def terms(self) -> np.ndarray:
        return np.hstack(
            [self.strips[self.first_strip], self.strips[self.first_strip + 1]]
        )


class TermWeights(NamedTuple):
    """Inverse document frequencies (IDF) in nats, treating each corpus strip as a document."""

    idf: np.ndarray
    strips: float
    typical_norm: float

    @classmethod
    def count(cls, texts_df: DataFrame) -> TermWeights:
        """Compute IDF weights by counting the strips containing each term in the ``text`` column."""

        def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts, n_strips = np.zeros(NUM_TERMS + 1), 0
            for chunk in chunk_batches(batches):
                terms = np.sort(
                    Passages.of(
                        split_on_whitespace_and_punctuation(chunk["text"])
                    ).strips
                )
                np.add.at(counts, terms[_run_start_mask(terms)], 1.0)
                n_strips += len(terms)
            counts[PAD_TERM] = n_strips
            return counts

        counts = sum_over_partitions(
            texts_df.select("text"), count_terms, NUM_TERMS + 1
        )
        n_strips = counts[PAD_TERM]
        idf = np.log((n_strips + 2) / (counts + 1))
        idf[PAD_TERM] = 0
        typical_norm = np.sqrt(2 * (counts @ idf**2) / max(n_strips, 1))
        return cls(idf.astype(np.float32), float(n_strips), float(typical_norm))

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row's TF-IDF vector."""
        sorted_terms = np.sort(terms)
        starts = np.flatnonzero(_run_start_mask(sorted_terms))
        weights = self.idf[sorted_terms.ravel()[starts]] * np.diff(
            starts, append=sorted_terms.size
        )
        return np.sqrt(np.bincount(starts // terms.shape[1], weights**2)).astype(
            np.float32
        )


def _run_start_mask(sorted_terms: np.ndarray) -> np.ndarray:
    return np.diff(sorted_terms, prepend=np.int32(-1)) != 0


def extract_corpus_passages(texts_df: DataFrame) -> DataFrame:
    """Return one row per corpus passage, with its term ids in the ``terms`` column."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            terms = Passages.of(
                split_on_whitespace_and_punctuation(chunk["text"])
            ).terms()
            offsets = np.arange(len(terms) + 1, dtype=np.int32) * PASSAGE_WORDS
            yield pa.record_batch(
                {"terms": pa.ListArray.from_arrays(offsets, terms.ravel())}
            )

    return texts_df.select("text").mapInArrow(split_passages, "terms array<int>")


@dataclass(frozen=True)
class LatentIndex:
    """Latent-space index of query passages, for similarity search against corpus passages.

    The space spans only the queries' terms, since no other term contributes to a dot product with
    them. Cosine similarities are still normalised by the passages' full norms.
    """

    columns: np.ndarray
    term_vectors: np.ndarray
    queries: np.ndarray
    full_cosines: np.ndarray

    @classmethod
    def fit(
        cls,
        queries: list[np.ndarray],
        corpus_df: DataFrame,
        weights: TermWeights,
        rank: int,
        seed: int,
    ) -> LatentIndex:
        """Fit a truncated SVD on the queries and corpus passages, weighting both sets equally."""
        terms = pad_rows(queries)
        vocabulary = np.setdiff1d(terms, [PAD_TERM])
        vocabulary = vocabulary[np.argsort(weights.idf[vocabulary], kind="stable")]
        columns = np.zeros(NUM_TERMS + 1, np.min_scalar_type(len(vocabulary)))
        columns[vocabulary] = np.arange(1, len(vocabulary) + 1)

        spark = corpus_df.sparkSession
        rows = [(query.tolist(), 1.0) for query in queries]
        scale = (len(queries) / max(corpus_df.count(), len(queries))) ** 0.5
        passages = create_literal_df(spark, rows, "terms array<int>, scale double")
        passages = passages.union(corpus_df.withColumn("scale", lit(scale)))
        passages = passages.coalesce(spark.sparkContext.defaultParallelism)
        term_vectors = right_singular_vectors(passages, columns, weights, rank, seed)
        term_vectors *= np.append(0, weights.idf[vocabulary])[:, None]

        # Rescale so that each query's estimated self-similarity is 1 despite rank truncation.
        norms = weights.norms(terms)
        latent = _embed(term_vectors, columns[terms]) / norms[:, None]
        latent /= np.maximum((latent**2).sum(axis=1, keepdims=True), 1e-12)
        ratios = norms / weights.typical_norm
        return cls(columns, term_vectors, latent, np.minimum(ratios, 1 / ratios))

    def cosines(self, passages: Passages, rows: slice, norms: np.ndarray) -> np.ndarray:
        """Estimate the cosine similarity of each passage in the ``rows`` slice to every query."""
        starts = passages.first_strip[rows]
        strips = _embed(
            self.term_vectors, self.columns[passages.strips[starts[0] : starts[-1] + 2]]
        )
        latent = (strips[:-1] + strips[1:])[starts - starts[0]] / norms[rows, None]
        return latent @ self.queries.T

    def search(
        self, passages: Passages, norms: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the (passage, query) index pairs that meet the similarity threshold.

        ``min_similarity`` is relative to the cosine of a verbatim copy, which is below 1 when the
        query is shorter or longer than a typical passage.
        """
        thresholds = min_similarity * self.full_cosines
        batch_size = 4 * DENSE_ROWS
        for start in range(0, len(norms), batch_size):
            matches = np.flatnonzero(
                self.cosines(passages, slice(start, start + batch_size), norms)
                >= thresholds
            )
            passage_idx, query_idx = np.divmod(matches, len(thresholds))
            yield from zip((start + passage_idx).tolist(), query_idx.tolist())


def _embed(term_vectors: np.ndarray, columns: np.ndarray) -> np.ndarray:
    total = np.zeros((len(columns), term_vectors.shape[1]), np.float32)
    for column in columns.T:
        total += term_vectors.take(column, axis=0)
    return total


def right_singular_vectors(
    passages: DataFrame, columns: np.ndarray, weights: TermWeights, rank: int, seed: int
) -> np.ndarray:
    """Compute the leading right singular vectors of the TF-IDF matrix A (Halko et al., 2011).

    Each row of ``passages`` (terms, scale) is a row of A, normalised and then scaled. ``columns``
    maps terms to columns of A; column 0 stays empty. The passages are scanned once to build
    distributed blocks of the Gram matrix A^T A. Each iteration is one Spark job that multiplies
    these blocks by a thin basis, and only that basis is ever collected to the driver.
    """
    width = int(columns.max()) + 1
    idf = np.zeros((width, 1), np.float32)
    idf[columns[columns > 0], 0] = weights.idf[columns > 0]

    def multiply_gram(blocks_df: DataFrame, basis: np.ndarray) -> np.ndarray:
        def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            weighted = idf * basis
            total = np.zeros(basis.shape)
            for block in (block for batch in batches for block in batch.to_pylist()):
                rows = slice(block["first_row"], block["first_row"] + DENSE_ROWS)
                dense = np.zeros((len(basis[rows]), width), np.float32)
                cells = np.frombuffer(block["cells"], np.int32)
                dense.ravel()[cells] = np.frombuffer(block["sums"], np.float32)
                total[rows] += dense @ weighted
                total += dense.T @ weighted[rows]
            return idf * total

        return sum_over_partitions(blocks_df, multiply_partition, basis.shape)

    sketch = np.random.default_rng(seed).standard_normal((width, rank + OVERSAMPLING))
    with cached(_partial_gram_matrix(passages, columns, weights, width)) as blocks_df:
        for _ in range(POWER_ITERATIONS + 1):
            basis = np.linalg.qr(sketch).Q.astype(np.float32)
            sketch = multiply_gram(blocks_df, basis)
    rotation = np.linalg.eigh(basis.T @ sketch).eigenvectors[:, ::-1]
    return (basis @ rotation[:, :rank]).astype(np.float32)


def _partial_gram_matrix(
    passages: DataFrame, columns: np.ndarray, weights: TermWeights, width: int
) -> DataFrame:
    """Build sparse row blocks that, with their transposes, sum to A^T A before IDF weighting.

    Each task sums the leading rows in a dense accumulator, which covers most pairs if the most
    frequent terms come first. Other pairs go to a buffer that is flushed when full to bound memory.
    """
    dense_cells = min(SUMMED_CELLS, width**2)
    max_buffered = HELD_CELLS
    block_cells = DENSE_ROWS * width

    def encode_block(
        block_id: int, cells: np.ndarray, sums: np.ndarray
    ) -> pa.RecordBatch:
        cells = cells.astype(np.int32).tobytes()
        sums = sums.astype(np.float32).tobytes()
        return pa.record_batch(
            {"first_row": [block_id * DENSE_ROWS], "cells": [cells], "sums": [sums]}
        )

    def flush(buffer: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        cells, values = map(np.concatenate, zip(*buffer))
        cells, inverse = np.unique(cells, return_inverse=True)
        sums, (block_ids, offsets) = np.bincount(inverse, values), np.divmod(
            cells, block_cells
        )
        for block_id in np.unique(block_ids).tolist():
            yield encode_block(
                block_id, offsets[block_ids == block_id], sums[block_ids == block_id]
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last cell is a dummy slot for overflow pairs, which are buffered instead.
        dense_sums = np.zeros(dense_cells + 1)
        buffer = []
        n_buffered = 0
        for cells, values in _iter_term_pairs(batches, columns, weights, width):
            np.add.at(dense_sums, np.minimum(cells, dense_cells), values)
            if len(overflow := np.flatnonzero(cells >= dense_cells)):
                buffer.append((cells[overflow], values[overflow]))
                n_buffered += len(overflow)
            if n_buffered >= max_buffered:
                yield from flush(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield from flush(buffer)
        for block_id, start in enumerate(range(0, dense_cells, block_cells)):
            sums = dense_sums[:-1][start : start + block_cells]
            if len(cells := np.flatnonzero(sums)):
                yield encode_block(block_id, cells, sums[cells])

    return passages.mapInArrow(
        aggregate_partition, "first_row long, cells binary, sums binary"
    )


def _iter_term_pairs(
    batches: Iterator[pa.RecordBatch],
    columns: np.ndarray,
    weights: TermWeights,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat upper-triangle indices and Gram contributions for each passage's term pairs."""
    step = 16 * DENSE_ROWS
    for chunk in (
        batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
    ):
        lengths = chunk["terms"].value_lengths().to_numpy()
        terms = np.full((len(chunk), lengths.max()), PAD_TERM, np.int32)
        terms[np.arange(lengths.max()) < lengths[:, None]] = (
            chunk["terms"].flatten().to_numpy()
        )
        squared_scales = (chunk["scale"].to_numpy() / weights.norms(terms)) ** 2
        sorted_cols = np.sort(columns[terms].astype(np.int64))
        counts = np.count_nonzero(sorted_cols, axis=1)
        for count in np.unique(counts[counts > 0]).tolist():
            row_mask, (left, right) = counts == count, np.triu_indices(count)
            vocab_cols = sorted_cols[row_mask, -count:].T.copy()
            values = np.outer(
                np.where(left == right, 0.5, 1.0), squared_scales[row_mask]
            )
            yield (
                (vocab_cols * width)[left] + vocab_cols[right]
            ).ravel(), values.ravel()
