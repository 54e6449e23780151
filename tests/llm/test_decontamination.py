import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from wardcast.llm import latent
from wardcast.llm.decontamination import LeakSearchConfig, find_leaks, weighted_lcs
from wardcast.llm.text import split_on_whitespace_and_punctuation
from wardcast.session import create_literal_df


def benchmark(spark, rows, has_answers=False):
    return create_literal_df(
        spark, rows, "item_id long, text string" + ", answer string" * has_answers
    )


def embed_in_random_text(rng, passage):
    return f"{generate_text(rng, rng.randrange(100))} {passage} {generate_text(rng, rng.randrange(100))}"


def collect_leaked_item_ids(result):
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in result.filter("contaminated").collect()
    }


def terms(text):
    return latent.hashes_to_terms(
        split_on_whitespace_and_punctuation(pa.array([text])).hashes
    )


def test_flags_copies_and_paraphrases_but_not_clean_documents(spark):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(20, 60)) for _ in range(300)] + [
        generate_text(rng, 500)
    ]
    perturbations = [
        lambda text: text,
        lambda text: text.upper().replace(" ", " — ").replace(".", "»"),
        lambda text: replace_random_words(rng, text, len(text.split()) // 8),
        lambda text: text.replace(". ", ", and so it is said that "),
    ]
    rows = [
        (n, embed_in_random_text(rng, perturbations[n % 4](items[n])))
        for n in range(0, 300, 3)
    ]
    rows.append((300, embed_in_random_text(rng, " ".join(items[300].split()[200:290]))))
    expected_leaks = {n: [n] for n, _ in rows}
    rows += [(1000 + n, generate_text(rng, 400)) for n in range(400)]
    rows.append((2000, embed_in_random_text(rng, " ".join(reversed(items[1].split())))))
    result = find_leaks(documents(spark, rows), benchmark(spark, enumerate(items)))
    assert collect_leaked_item_ids(result) == expected_leaks


def test_flags_loose_paraphrase_only_when_answer_is_nearby(spark):
    rng = random.Random(2)
    question = " ".join(f"q{n}" for n in range(24))
    paraphrase = " ".join(f"q{n}" if n % 2 else f"other{n}" for n in range(24))
    rows = [
        (1, embed_in_random_text(rng, f"{paraphrase}? Lake Vostok.")),
        (2, embed_in_random_text(rng, f"{paraphrase}? Nobody knows.")),
    ]
    rows += [(10 + n, generate_text(rng, 300)) for n in range(50)]
    result = find_leaks(
        documents(spark, rows), benchmark(spark, [(7, question, "lake vostok")], True)
    )
    assert collect_leaked_item_ids(result) == {1: [7]}


def test_latent_search_has_high_recall_against_exact_cosine_search(spark):
    rng = random.Random(3)
    items = [generate_text(rng, rng.randint(15, 60)) for _ in range(256)]
    texts = [
        embed_in_random_text(
            rng, replace_random_words(rng, item, len(item.split()) // 3)
        )
        for item in items
    ]
    corpus = documents(spark, enumerate(texts))
    weights = latent.TermWeights.count(corpus)
    queries = [terms(item) for item in items]
    index = latent.LatentIndex.fit(
        queries, latent.extract_corpus_passages(corpus), weights, 128, 0
    )
    passages = latent.Passages.of(split_on_whitespace_and_punctuation(pa.array(texts)))
    retrieved = set(
        index.search(
            passages, weights.norms(passages.terms()), LeakSearchConfig().closeness
        )
    )

    vocabulary = np.unique(np.concatenate([passages.strips.ravel(), *queries]))

    def compute_normalised_tfidf(rows):
        counts = [
            np.bincount(np.searchsorted(vocabulary, row), minlength=len(vocabulary))
            for row in rows
        ]
        vectors = np.array(counts) * weights.idf[vocabulary]
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    exact_cosines = (
        compute_normalised_tfidf(passages.terms()) @ compute_normalised_tfidf(queries).T
    )
    relevant = set(zip(*np.nonzero(exact_cosines >= 0.5 * index.full_cosines)))
    assert len(relevant) > 256
    assert len(relevant & retrieved) >= 0.9 * len(relevant)
    assert len(retrieved) < 0.02 * exact_cosines.size


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = np.random.default_rng(4)
    rows = [
        (rng.integers(20, size=32) + 20 * rng.integers(10)).tolist() for _ in range(600)
    ]
    term_to_column = np.zeros(latent.NUM_TERMS + 1, np.uint8)
    term_to_column[:200] = np.arange(1, 201)
    weights = latent.TermWeights(np.ones(latent.NUM_TERMS + 1, np.float32), 600, 1.0)
    passages = create_literal_df(spark, zip(rows), "terms array<int>").withColumn(
        "scale", lit(1.0)
    )
    vectors = latent.right_singular_vectors(
        passages.repartition(3), term_to_column, weights, 10, 0
    )
    matrix = np.array([np.bincount(np.add(row, 1), minlength=201) for row in rows])
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.svd(matrix, compute_uv=False)[:10]
    assert np.allclose(np.linalg.norm(matrix @ vectors, axis=0), expected, rtol=0.01)


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    rng = random.Random(7)
    passage_counts = []
    original_svd = latent.right_singular_vectors

    def svd_spy(passages, *args):
        passage_counts.append(passages.count())
        return original_svd(passages, *args)

    monkeypatch.setattr(latent, "right_singular_vectors", svd_spy)
    texts = [generate_text(rng, 1000) for _ in range(300)]
    find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(1, generate_text(rng, 30))]),
    )
    assert passage_counts == [
        1
        + len(
            latent.Passages.of(
                split_on_whitespace_and_punctuation(pa.array(texts))
            ).text
        )
    ]


@pytest.mark.parametrize("summed_cells", [1_000, 1 << 22])
def test_svd_includes_all_term_pairs_under_task_memory_limits(
    spark, monkeypatch, summed_cells
):
    monkeypatch.setattr(latent, "SUMMED_CELLS", summed_cells)
    monkeypatch.setattr(latent, "HELD_CELLS", 5_000)
    rng = np.random.default_rng(8)
    rows = [
        (rng.integers(400, size=1 + n % 40).tolist(), rng.random()) for n in range(900)
    ]
    term_to_column = np.zeros(latent.NUM_TERMS + 1, np.uint16)
    term_to_column[:300] = np.arange(1, 301)
    idf = np.append(1 + rng.random(latent.NUM_TERMS), 0).astype(np.float32)
    passages = create_literal_df(
        spark, rows, "terms array<int>, scale double"
    ).repartition(2)
    weights = latent.TermWeights(idf, 900, 1.0)
    vectors = latent.right_singular_vectors(passages, term_to_column, weights, 290, 0)
    matrix = np.array([np.bincount(row, minlength=400) for row, _ in rows]) * idf[:400]
    matrix *= ([scale for _, scale in rows] / np.linalg.norm(matrix, axis=1))[:, None]
    expected = np.linalg.svd(matrix[:, :300], compute_uv=False)[:290]
    assert np.allclose(
        np.linalg.norm(matrix[:, :300] @ vectors[1:], axis=0), expected, rtol=1e-3
    )


def test_weighted_lcs_maximises_weight_not_length():
    match_matrix = np.array(list("abcz"))[:, None] == np.array(list("zaxbc"))
    assert weighted_lcs(match_matrix, np.array([1.0, 1, 1, 1])) == 3
    assert weighted_lcs(match_matrix, np.array([1.0, 1, 1, 5])) == 5


def test_handles_edge_case_rows(spark, without_broadcasts):
    rng = random.Random(5)
    item = generate_text(rng, 30)
    null_id_item = generate_text(rng, 30)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "bababa"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, item),
        (4, item),
        (4, item),
        (4, generate_text(rng, 50)),
    ]
    rows += [(None, null_id_item), (5, f"{generate_text(rng, 150_000)} {item}")]
    docs = with_clashing_columns(
        documents(spark, rows), "leaks", "contaminated", "key", "item_id"
    )
    result = find_leaks(docs, benchmark(spark, items)).select(
        "doc_id", "key", "leaks.item_id"
    )
    expected = [(), (), (), (1, 2), (1, 2), (1, 2), (), (None,), (1, 2)]
    actual = Counter(
        (row.doc_id, row.key, tuple(row.item_id)) for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, "mine", ids) for (doc_id, _), ids in zip(rows, expected)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    text = generate_text(random.Random(6), 40)
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, text)])).collect() == []
    )
    assert (
        collect_leaked_item_ids(
            find_leaks(documents(spark, [(1, text)]), benchmark(spark, []))
        )
        == {}
    )
