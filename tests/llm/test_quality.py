import random
import re
from collections import Counter

from tests.llm.corpus import documents, generate_text, with_clashing_columns
from wardcast.llm.quality import WORD, apply_quality_rules

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    counts = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return *counts, len(lines) - len(set(lines)), n_repeat_words, failed


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\u2028",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        None,
        "",
        "\n \n",
        "a",
        "a b",
        "a b c",
        "a a a a",
        "go " * 200_000,
        generate_text(rng, 200_000),
    ]
    rows = [(n % 5 or None, text) for n, text in enumerate(texts + texts[:3])]
    docs = with_clashing_columns(
        documents(spark, rows), "KEPT", "n_words", "_words", "_lines"
    )
    result = apply_quality_rules(docs)
    actual = Counter(
        map(tuple, result.select("doc_id", "_words", *METRIC_COLUMNS).collect())
    )
    assert actual == Counter(
        (doc_id, "mine", *reference_quality_metrics(text or ""))
        for doc_id, text in rows
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_removes_only_failing_lines(spark):
    rng = random.Random(2)
    first_line = generate_text(rng, 12)
    good_lines = [
        first_line,
        "",
        "Yes.",
        "",
        "Yes.",
        'She asked: "Who? Me? Why?"',
        generate_text(rng, 80) + " [1]",
    ]
    bad_lines = [
        "Home | News | Sport | Contact.",
        "Skip to content.",
        "© 2024 Example Press. All rights reserved.",
        "BUY!! NOW!! CHEAP!! PILLS!!",
        "a line that simply trails off",
        first_line,
    ]
    clean = "\n".join(good_lines)
    mixed = "\n".join([*bad_lines[:2], *good_lines, *bad_lines[2:]])
    result = apply_quality_rules(documents(spark, [(1, clean), (2, mixed)])).orderBy(
        "doc_id"
    )
    assert result.select(
        "clean_text", "n_lines_removed", "lost_chars", "kept"
    ).collect() == [
        (clean, 0, 0, True),
        (clean, len(bad_lines), len(mixed) - len(clean), True),
    ]


def test_rejects_document_when_too_much_text_is_removed(spark):
    rng = random.Random(3)
    text = generate_text(rng, 60) + "\n" + generate_text(rng, 90).replace(" ", " | ")
    row = apply_quality_rules(documents(spark, [(1, text)])).first()
    assert (row.base_failed, row.kept) == (False, False)


def test_quality_filter_tokenizes_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    filtered_df = apply_quality_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"{WORD}, 0)") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
