import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words,
)
from wardcast.llm.components import connected_components
from wardcast.llm.minhash import MinHash
from wardcast.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from wardcast.llm.storage import working_tables
from wardcast.session import create_literal_df


def shingle_set(text, shingle_size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    return {tuple(tokens[n : n + shingle_size]) for n in starts}


def reference_components(num_nodes, edges):
    components = [{n} for n in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def reference_near_dedup(rows, shingle_size):
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    results = Counter()
    for (doc_id, _), shingles, group in zip(
        rows, shingle_sets, reference_components(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        results[doc_id, len(shingles), min_doc_id, doc_id == min_doc_id] += 1
    return results


def make_adversarial_corpus():
    """Build near-threshold clusters with and without their base text, a chain, and a shared passage."""
    rng = random.Random(3)
    included_base = generate_text(rng, 150)
    omitted_base = generate_text(rng, 140)
    passage = generate_text(rng, 90)
    texts = [included_base] * 5 + [
        replace_random_words(rng, included_base, rng.randint(1, 6)) for _ in range(80)
    ]
    texts += [
        replace_random_words(rng, omitted_base, rng.randint(2, 3)) for _ in range(80)
    ]
    texts += [f"{generate_text(rng, rng.randint(3, 60))} {passage}" for _ in range(120)]
    chain_words = words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("crowded_bucket", [8, 1000])
def test_groups_match_brute_force_with_and_without_oversized_buckets(
    spark, crowded_bucket
):
    rows = make_adversarial_corpus()
    result = find_near_duplicate_groups(
        documents(spark, rows), MinHash(4), crowded_bucket
    )
    assert Counter(map(tuple, result.collect())) == reference_near_dedup(rows, 4)


def make_edge_case_rows():
    rng = random.Random(4)
    text = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    null_id_text = generate_text(rng, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (3, " \t\n"),
        (4, "One two"),
        (5, "one\x0bTWO"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (9, text),
        (9, text),
        (None, text),
        (9, generate_text(rng, 80)),
    ]
    rows += [
        (10, long_text),
        (-1, replace_random_words(rng, long_text, 300)),
        (None, null_id_text),
        (9, text.upper().lower()),
    ]
    return rows + [
        (20, "a b c d e f g h"),
        (21, "a b c d e f g h i"),
        (22, "a b c d e f g"),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, without_broadcasts):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "kept", "node", "signature"
    )
    assert Counter(
        map(tuple, find_near_duplicate_groups(docs).collect())
    ) == reference_near_dedup(make_edge_case_rows(), 5)


def test_keeps_exactly_one_row_per_group(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    docs = docs.withColumn("tags", create_map(lit("a"), lit(1)))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    id_counts = Counter(row.doc_id for row in deduped_df.collect())
    assert id_counts == Counter([1, 2, 3, 4, 6, 7, 9, 9, -1, None, 20, 22])


def test_deduplicates_frequent_rows_across_partitions(spark, without_broadcasts):
    rng = random.Random(6)
    first = generate_text(rng, 200)
    second = generate_text(rng, 200)
    rows = [(1, first), (3, replace_random_words(rng, second, 1))] * 40 + [(2, second)]
    deduped_df = drop_near_duplicates(documents(spark, rows).repartition(8))
    assert sorted(map(tuple, deduped_df.collect())) == [(1, first), (2, second)]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_on_chain_and_star_graphs(spark, without_broadcasts):
    rng = random.Random(5)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 199)),
        (70, 70),
        (71, 72),
    ] * 2
    edges_df = create_literal_df(spark, [*edges, (None, 71)], "one long, other long")
    with working_tables(spark, "test") as store:
        result = sorted(map(tuple, connected_components(edges_df, store).collect()))
    components = enumerate(reference_components(200, edges))
    assert result == [
        (node, min(component))
        for node, component in components
        if min(component) < node
    ]
