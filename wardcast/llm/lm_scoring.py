"""Score documents with a GRU language model trained on the corpus.

Spark counts every training token. The network predicts the most frequent words plus a single
out-of-vocabulary (OOV) token, whose probability is split across the remaining words by their counts,
so any text has a valid probability. Training runs for one epoch, divided into rounds: each partition
trains a local model on its share of the round's documents, and the parameters are then averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from wardcast.llm.frames import (
    limit_arrow_batch_size,
    skew_safe_join,
    text_or_empty,
    sum_over_partitions,
)
from wardcast.llm.gru import Network, PackedSequences
from wardcast.llm.storage import materialise_table, working_tables
from wardcast.llm.text import (
    Words,
    chunk_batches,
    sizes_to_offsets,
    split_on_whitespace,
)

# Hash value reserved for the end-of-text token.
END = 0
# Token id for out-of-vocabulary words.
OTHER = 0
TOKENS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Counts of words that make up more than ``1 / carried_words`` of all tokens are sent to every
    task. There are at most ``carried_words`` such words. Counts of rarer words are fetched by a join.
    """

    vocabulary: int = 4_096
    classes: int = 48
    units: int = 24
    rounds: int = 4
    rate: float = 0.01
    carried_words: int = 1 << 22
    seed: int = 0


class Lexicon(NamedTuple):
    """Frequent words and their counts, in descending order of frequency, plus corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    vocabulary: int

    @property
    def smoothed_total(self) -> int:
        """Total token count after add-one smoothing, including one entry for unseen words."""
        return self.tokens + self.distinct + 1

    def output_counts(self) -> np.ndarray:
        """Return the smoothed count of each output token id, starting with ``OTHER``."""
        vocab_counts = self.counts[: self.vocabulary] + 1
        return np.append(self.smoothed_total - vocab_counts.sum(), vocab_counts)


class TokenBatch(NamedTuple):
    """A batch of tokenised documents, with lexicon ranks and the words missing from the lexicon."""

    rows: pa.RecordBatch
    sequences: PackedSequences
    ranks: np.ndarray
    rare_words: np.ndarray


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out``, then score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Each output row has doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    and two log10 probabilities of the full text: ``base_score`` from a unigram model with add-one
    smoothing, and ``score`` from the network. The latter varies slightly with input partitioning.

    Null text is treated as empty and has only the end-of-text token. A null ``held_out`` is treated
    as false. Ids may be null or duplicated, and duplicate rows are each counted and scored. With no
    training rows, both scores are 0. Other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select("doc_id", is_held_out, text_or_empty("text").alias("text"))
    train_texts = texts.where(~col("held_out"))
    with working_tables(docs.sparkSession, "language-model") as store:
        word_counts = store(_count_words(train_texts))
        lexicon = _build_lexicon(word_counts, config)
        network, parameters = _train(train_texts, lexicon, config)
        partial_scores = _score_known_words(texts, lexicon, network, parameters)
        partial_scores = store(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        return materialise_table(
            _add_rare_word_scores(partial_scores, word_counts, lexicon), "scores"
        )


def _words_with_end_tokens(texts: pa.Array) -> Words:
    words = split_on_whitespace(texts)
    ends = words.offsets[1:]
    offsets = words.offsets + np.arange(len(words.offsets))
    return Words(
        np.insert(words.hashes, ends, END),
        offsets,
        np.insert(words.last_bytes, ends, 0),
    )


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield (non-text columns, words) for whole documents, about ``TOKENS_PER_BATCH`` tokens at a time."""

    def concat_buffers() -> tuple[pa.RecordBatch, Words]:
        hashes, offsets, last_bytes = zip(*word_buffer)
        sizes = np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
        words = Words(
            np.concatenate(hashes), sizes_to_offsets(sizes), np.concatenate(last_bytes)
        )
        return pa.concat_batches(row_buffer), words

    row_buffer, word_buffer, buffered_tokens = [], [], 0
    for chunk in chunk_batches(batches):
        # Copy the rows, since a slice would keep the whole batch's text in memory.
        row_buffer.append(chunk.drop_columns("text").take(np.arange(len(chunk))))
        word_buffer.append(_words_with_end_tokens(chunk["text"]))
        buffered_tokens += len(word_buffer[-1].hashes)
        if buffered_tokens >= TOKENS_PER_BATCH:
            yield concat_buffers()
            row_buffer, word_buffer, buffered_tokens = [], [], 0
    if row_buffer:
        yield concat_buffers()


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _iter_word_batches(batches):
            unique_hashes, counts = np.unique(
                words.hashes.view(np.int64), return_counts=True
            )
            yield pa.record_batch({"word": unique_hashes, "count": counts})

    partial_counts = texts.mapInArrow(count_partition, "word long, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(word_counts: DataFrame, config: TrainingConfig) -> Lexicon:
    n_tokens, n_distinct = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    frequent = word_counts.where(
        col("count") > n_tokens // config.carried_words
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words, counts = (column.to_numpy() for column in frequent.columns)
    return Lexicon(
        words, counts, n_tokens, n_distinct, min(config.vocabulary, len(words))
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[TokenBatch]:
    """Encode documents as input and target token ids.

    An OOV input word is encoded by its last byte, which hints at punctuation and language.
    """
    index = pd.Index(lexicon.words)
    id_type = np.min_scalar_type(_input_vocab_size(lexicon))
    for rows, words in _iter_word_batches(batches):
        hashes = words.hashes.view(np.int64)
        ranks = index.get_indexer(hashes).astype(np.int32)
        targets = np.where(ranks < lexicon.vocabulary, ranks + 1, OTHER).astype(id_type)
        last_byte_ids = words.last_bytes.astype(id_type) + (lexicon.vocabulary + 1)
        # Each text's first input is the preceding end-of-text token; the first text wraps around.
        inputs = np.roll(np.where(targets == OTHER, last_byte_ids, targets), 1)
        sequences = PackedSequences(inputs, targets, np.diff(words.offsets))
        yield TokenBatch(rows, sequences, ranks, hashes[ranks < 0])


def _input_vocab_size(lexicon: Lexicon) -> int:
    return 1 + lexicon.vocabulary + 256


def _train(
    texts: DataFrame, lexicon: Lexicon, config: TrainingConfig
) -> tuple[Network, np.ndarray]:
    counts = lexicon.output_counts()
    vocab_slice = slice(lexicon.vocabulary)
    network = Network.for_counts(
        counts, _input_vocab_size(lexicon), config.units, config.classes
    )
    parameters = network.initial(counts, config.seed)
    lexicon = lexicon._replace(
        words=lexicon.words[vocab_slice], counts=lexicon.counts[vocab_slice]
    )
    assigned_round = pmod(xxhash64("doc_id", "text"), lit(config.rounds))
    for round_idx in range(config.rounds):
        learning_rate = config.rate * (1 - round_idx / config.rounds)
        parameters = _train_round(
            texts.where(assigned_round == round_idx),
            lexicon,
            network,
            parameters,
            learning_rate,
        )
    return network, parameters


def _train_round(
    texts: DataFrame,
    lexicon: Lexicon,
    network: Network,
    parameters: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train a local model on each partition and average the parameters, weighted by token count."""

    def compute_weighted_update(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_parameters, n_tokens = parameters, 0
        for token_batch in _tokenise(batches, lexicon):
            local_parameters = network.train(
                local_parameters, token_batch.sequences, learning_rate
            )
            n_tokens += len(token_batch.ranks)
        return np.append((local_parameters - parameters) * n_tokens, n_tokens)

    totals = sum_over_partitions(texts, compute_weighted_update, len(parameters) + 1)
    return (parameters + totals[:-1] / max(totals[-1], 1)).astype(np.float32)


def _score_known_words(
    texts: DataFrame, lexicon: Lexicon, network: Network, parameters: np.ndarray
) -> DataFrame:
    """Compute both scores, treating words outside the lexicon as unseen and listing them in ``rare``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(lexicon.counts + 1), 0)
        log_total, log_oov_total = np.log10(
            [lexicon.smoothed_total, lexicon.output_counts()[OTHER]]
        )
        for rows, sequences, ranks, rare_words in _tokenise(batches, lexicon):
            starts = sizes_to_offsets(sequences.lengths)[:-1]
            token_log_counts = log_counts[ranks]
            oov_log_probs = np.add.reduceat(
                (token_log_counts - log_oov_total) * (sequences.targets == OTHER),
                starts,
            )
            n_rare = np.add.reduceat(ranks < 0, starts)
            metrics = {
                "n_tokens": sequences.lengths,
                "n_known": sequences.lengths - n_rare,
                "base_score": np.add.reduceat(token_log_counts - log_total, starts),
                "score": network.log_likelihoods(parameters, sequences) / np.log(10)
                + oov_log_probs,
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(n_rare).astype(np.int32), rare_words
                ),
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "held_out": rows["held_out"]} | metrics
            )

    return texts.mapInArrow(
        score_partition,
        f"doc_id {texts.dtypes[0][1]}, held_out boolean, n_tokens long, n_known long, "
        "base_score double, score double, rare array<long>",
    )


def _add_rare_word_scores(
    partial_scores: DataFrame, word_counts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    rare_words = partial_scores.select("row", explode("rare").alias("word"))
    matches = skew_safe_join(
        rare_words, col("word"), word_counts, "inner", spread=col("row")
    ).groupBy("row")
    adjustments = matches.agg(
        count("*").alias("seen"), F.sum(log10(col("count") + 1)).alias("gain")
    )
    n_matched, score_adjustment = (coalesce(name, lit(0)) for name in ("seen", "gain"))
    return partial_scores.join(adjustments, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + n_matched).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (col("base_score") + score_adjustment).alias("base_score"),
        (col("score") + score_adjustment).alias("score"),
    )
