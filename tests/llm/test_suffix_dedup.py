import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from wardcast.llm.suffix_dedup import remove_repeated_substrings
from wardcast.llm.suffix_sort import ByteStrings, multikey_quicksort


def reference_suffix_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    offsets_per_text = [range(len(text) - window + 1) for text in texts]
    substring_counts = Counter(
        text[n : n + window]
        for text, offsets in zip(texts, offsets_per_text)
        for n in offsets
    )
    results = Counter()
    for (doc_id, _), text, offsets in zip(rows, texts, offsets_per_text):
        removal_mask = bytearray(len(text))
        for n in offsets:
            if substring_counts[text[n : n + window]] > 1:
                removal_mask[n : n + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        results[
            doc_id, kept_bytes, sum(removal_mask), (b"\0" + removal_mask).count(b"\0\1")
        ] += 1
    return results


def found(result):
    return Counter(
        (row.doc_id, bytes(row.kept_bytes), row.n_removed, len(row.removed_spans))
        for row in result.collect()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"abcdefg"])).map(b"".join),
        min_size=1,
    )
)
def test_multikey_quicksort_matches_builtin_sort(values):
    order = multikey_quicksort(ByteStrings.of(pa.array(values, pa.binary())))
    assert [values[n] for n in order] == sorted(values)


@pytest.mark.parametrize("window", [1, 13, 20])
def test_random_repeats_match_brute_force_across_many_buckets(spark, window):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(120)))) for n in range(60)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), window, suffixes_per_bucket=40 + 200 // window
    )
    assert found(result) == reference_suffix_dedup(rows, window)


def test_frequent_passages_match_brute_force_across_bucket_boundaries(
    spark, without_broadcasts
):
    rng = random.Random(1)
    passages = [
        generate_text(rng, 200).replace("é", "e")[:size]
        for size in (390, 399, 400, 450, 900)
    ]

    def generate_noise():
        return "".join(rng.choices("xyz", k=rng.randrange(60)))

    rows = [
        (
            n,
            generate_noise()
            + rng.choices(passages, [9, 1, 1, 1, 2])[0]
            + generate_noise(),
        )
        for n in range(400)
    ]
    base_text = generate_text(rng, 900)
    rows += [(1000 + n, replace_random_words(rng, base_text, 6)) for n in range(5)]
    result = remove_repeated_substrings(documents(spark, rows), suffixes_per_bucket=50)
    assert found(result) == reference_suffix_dedup(rows, 400)


def test_matches_brute_force_on_edge_cases(spark, without_broadcasts):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 100)
    long_text = generate_text(rng, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(rng, 90)),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, duplicate_text),
    ]
    rows += [
        (3, generate_text(rng, 90)),
        (4, long_text + long_text[70_000:70_500]),
        (5, "a" * 70_000),
    ]
    rows += [
        (6, "\0" * 400),
        (7, long_text[:300]),
        (8, long_text[300:600]),
        (None, long_text[900:1400]),
    ]
    docs = with_clashing_columns(documents(spark, rows), "N_BYTES", "lone", "start")
    result = remove_repeated_substrings(docs)
    assert found(result) == reference_suffix_dedup(rows, 400)
    assert result.select("owner", "_spans", "`a.b c`").distinct().collect() == [
        ("mine",) * 3
    ]


def test_kept_text_drops_partial_utf8_characters(spark):
    rows = [(1, "one 0123456789é!"), (2, "two,0123456789è?")]
    result = (
        remove_repeated_substrings(documents(spark, rows), 10)
        .orderBy("doc_id")
        .collect()
    )
    assert [bytes(row.kept_bytes) for row in result] == [b"one \xa9!", b"two,\xa8?"]
    assert [row.kept_text for row in result] == ["one !", "two,?"]


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
