"""Compute shingle sets and MinHash signatures for batches of texts."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from wardcast.llm.text import (
    GOLDEN,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    split_on_whitespace,
    chunk_texts,
    expand_runs,
)

# Maximum probability that signature verification rejects a pair exactly at the threshold.
VERIFICATION_FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. With the default banding, a pair at 80% similarity has a 1 in 20
    million chance of sharing no band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows_per_band: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingle_words, bands and rows_per_band must be positive")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> int:
        """Required number of equal signature values, given ``VERIFICATION_FALSE_NEGATIVE_RATE``."""
        n, p = self.hashes, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, prob in enumerate(binomial_cdf)
            if prob > VERIFICATION_FALSE_NEGATIVE_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        shingle_chunks = [self._shingles(texts[chunk]) for chunk in chunk_texts(texts)]
        list_arrays = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64))
            for shingles, offsets in shingle_chunks
        ]
        return pa.concat_arrays(list_arrays)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest and MinHash signature."""
        rng = np.random.default_rng(self.seed)
        hash_params = rng.integers(1 << 64, size=(self.hashes, 2), dtype=np.uint64)
        rows = []
        for chunk in chunk_texts(texts):
            shingles, offsets = self._shingles(texts[chunk])
            signatures = _compute_signatures(shingles, offsets, hash_params)
            for (start, end), signature in zip(pairwise(offsets.tolist()), signatures):
                digest = hashlib.sha256(shingles[start:end]).digest()[:16]
                rows.append((end - start, digest, signature.tobytes()))
        fields = {"size": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
        return pa.array(rows, pa.struct(fields))

    def signatures_agree(
        self, left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        """Return whether each signature pair has enough equal values to warrant an exact comparison."""
        left, right = (
            flatten_bytes(side)[0].view(np.uint32)
            for side in (left_signatures, right_signatures)
        )
        match_counts = (left == right).reshape(-1, self.hashes).sum(axis=1)
        return pa.array(match_counts >= self.least_agreement)

    def sets_link(self, left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        """Return whether the exact Jaccard similarity of each shingle set pair meets the threshold."""
        matches = []
        for left, right in zip(left_sets, right_sets):
            combined = np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
            combined.sort()
            overlap = np.count_nonzero(combined[1:] == combined[:-1])
            matches.append(100 * overlap >= self.percent * (len(combined) - overlap))
        return pa.array(matches, pa.bool_())

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(texts)
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        pad_width = self.shingle_words - 1
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_width), 0)
        ngram_hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for shift in range(self.shingle_words):
            ngram_hashes = mix64(
                ngram_hashes + padded[shift : shift + len(ngram_hashes)] + GOLDEN
            )

        sizes = np.where(word_counts > 0, np.maximum(word_counts - pad_width, 1), 0)
        text_idx, pos = expand_runs(sizes)
        shingles = ngram_hashes[words.offsets[text_idx] + pad_width * text_idx + pos]
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = (pos == 0) | (shingles != np.roll(shingles, 1))
        return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def _compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, hash_params: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash signature using multiply-add-shift, a strongly universal hash family."""
    signatures = np.zeros((len(hash_params), len(offsets) - 1), np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    keys = shingles >> 32
    hashed = np.empty_like(shingles)
    starts = offsets[non_empty]
    for row, (multiplier, increment) in zip(signatures, hash_params):
        np.multiply(keys, multiplier, out=hashed)
        hashed += increment
        row[non_empty] = np.minimum.reduceat(hashed, starts) >> 32
    return signatures.T
