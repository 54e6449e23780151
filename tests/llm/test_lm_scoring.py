import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import VOCABULARY, documents, generate_text, with_clashing_columns
from wardcast.llm.gru import Network, PackedSequences
from wardcast.llm.lm_scoring import TrainingConfig, score_documents

HOLDOUT_FILTER = "doc_id >= 1000"


@pytest.fixture
def model():
    counts = np.array([40, 20, 9, 5, 3, 2, 2, 1, 1])
    network = Network.for_counts(counts, n_inputs=9, units=3, classes=4)
    return network, np.random.default_rng(1).normal(
        size=len(network.initial(counts, 0))
    )


def test_gradient_matches_finite_differences(model):
    (network, params), rng = model, np.random.default_rng(2)
    window = (
        rng.normal(size=(3, 4)),
        *rng.integers(9, size=(2, 6, 4)),
        rng.random((6, 4)) < 0.8,
    )
    perturbations = 1e-6 * np.eye(len(params))
    losses = [
        [network.gradient(params + sign * delta, *window)[0] for sign in (-1, 1)]
        for delta in perturbations
    ]
    assert np.allclose(
        network.gradient(params, *window)[1], np.diff(losses)[:, 0] / 2e-6, atol=1e-7
    )


def test_windowed_scoring_matches_full_sequence_scoring(model, monkeypatch):
    monkeypatch.setattr("wardcast.llm.gru.SCORED_AT_ONCE", 7)
    (network, params), lengths = model, np.array([3, 1, 40, 12, 40])
    inputs, targets = np.random.default_rng(3).integers(9, size=(2, lengths.sum()))

    def score_sequence(indices):
        window = (
            inputs[indices, None],
            targets[indices, None],
            np.ones((len(indices), 1)),
        )
        return -len(indices) * network.gradient(params, np.zeros((3, 1)), *window)[0]

    expected = [
        score_sequence(indices)
        for indices in np.split(np.arange(len(inputs)), lengths.cumsum()[:-1])
    ]
    actual = network.log_likelihoods(params, PackedSequences(inputs, targets, lengths))
    assert np.allclose(actual, expected)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("scale", [1, 1_000], ids=["ordinary", "saturated"])
def test_scores_match_reference_gru_equations(model, scale):
    network, params = model
    layers = network.layers(params)
    class_starts = network.class_starts
    layers.from_input[:] *= scale
    inputs, targets = np.random.default_rng(6).integers(9, size=(2, 50))

    def log_softmax(logits):
        return logits - np.logaddexp.reduce(logits)

    state, expected = np.zeros(3), 0.0
    for input_id, target_id in zip(inputs, targets):
        input_proj = (
            layers.from_input @ layers.embedding[input_id] + layers.gate_bias[:, 0]
        )
        hidden_proj = layers.from_state @ state
        reset_gate, update_gate = np.split(
            (1 + np.tanh((input_proj + hidden_proj)[:6] / 2)) / 2, 2
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[6:] + reset_gate * hidden_proj[6:]
        )
        class_id = np.searchsorted(class_starts, target_id, "right") - 1
        word_logits = (layers.to_word @ state + layers.word_bias)[
            class_starts[class_id] : class_starts[class_id + 1]
        ]
        expected += log_softmax(layers.to_class @ state + layers.class_bias)[class_id]
        expected += log_softmax(word_logits)[target_id - class_starts[class_id]]

    actual = network.log_likelihoods(
        params, PackedSequences(inputs, targets, np.array([50]))
    )
    assert actual == pytest.approx([expected])


def test_next_word_probabilities_sum_to_one(model):
    network, params = model
    single_word_sequences = PackedSequences(
        np.zeros(9, int), np.arange(9), np.ones(9, int)
    )
    assert np.exp(
        network.log_likelihoods(params, single_word_sequences)
    ).sum() == pytest.approx(1)


def test_gru_learns_word_order_that_unigram_baseline_ignores(spark):
    rng = random.Random(4)

    def generate_cyclic_sequence():
        start = rng.randrange(40)
        return [VOCABULARY[(start + n) % 40] for n in range(100)]

    ordered_words = generate_cyclic_sequence()
    rows = [(n, " ".join(generate_cyclic_sequence())) for n in range(500)]
    rows += [
        (1000, " ".join(ordered_words)),
        (1001, " ".join(rng.sample(ordered_words, 100))),
    ]
    scores = score_documents(
        documents(spark, rows).repartition(2, "doc_id"), expr(HOLDOUT_FILTER)
    )
    ordered, shuffled = scores.filter("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score < 0


def test_counts_match_brute_force_on_edge_case_rows(spark, without_broadcasts):
    rng = random.Random(5)
    rows = [(n % 40, generate_text(rng, 60)) for n in range(50)] + [
        (1000 + n, generate_text(rng, 60)) for n in range(9)
    ]
    rows += [
        (1, None),
        (1001, ""),
        (None, "É é\x0bA a\xa0a \0"),
        (2, generate_text(rng, 30_000)),
        *rows[:2],
    ]
    tokens_per_doc = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    counts = Counter(
        t
        for (doc_id, _), tokens in zip(rows, tokens_per_doc)
        if (doc_id or 0) < 1000
        for t in tokens
    )
    total = counts.total()

    def compute_unigram_score(tokens):
        return sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )

    # With a zero learning rate the network predicts unigram frequencies, so both scores must match.
    untrained_config = TrainingConfig(
        vocabulary=100, rounds=1, rate=0.0, carried_words=5_000
    )
    docs = with_clashing_columns(documents(spark, rows), "held_out", "score", "word")
    result = score_documents(docs, expr(HOLDOUT_FILTER), untrained_config).collect()
    assert_same_rows(
        (row[:-1] for row in result),
        (
            (
                doc_id,
                (doc_id or 0) >= 1000,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                compute_unigram_score(tokens),
            )
            for (doc_id, _), tokens in zip(rows, tokens_per_doc)
        ),
    )
    assert all(row.score == pytest.approx(row.base_score, rel=1e-5) for row in result)


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(False)).collect() == []
    holdout_scores = score_documents(documents(spark, [(1, "a b")]), lit(True))
    assert holdout_scores.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
