import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from wardcast.llm.byte_bpe import ByteBPE
from wardcast.session import create_literal_df

ITEM, PASSAGE, *TEXTS = (
    generate_text(random.Random(n), 30 if n == 0 else 120) for n in range(10)
)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_literal_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    rows = [
        (1, TEXTS[0]),
        (2, f"Home | News | Contact\n{TEXTS[1]}"),
        (3, "Too short."),
        (4, TEXTS[0]),
        (5, replace_random_words(random.Random(1), TEXTS[1], 1)),
        (6, f"{TEXTS[2]}\n{PASSAGE}"),
        (7, f"{PASSAGE} {TEXTS[3]}"),
        (8, PASSAGE),
        (9, f"{TEXTS[4]} {ITEM}"),
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    result = (
        ByteBPE.from_file()
        .decode(corpus_pipeline.run(spark, data_dir))
        .filter("round_trips")
    )
    texts = {row.doc_id: row.decoded.decode() for row in result.collect()}
    assert texts == {1: TEXTS[0], 2: TEXTS[1], 6: f"{TEXTS[2]}\n", 7: f" {TEXTS[3]}"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    long_text = generate_text(random.Random(99), 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, TEXTS[0]),
        (3, TEXTS[0]),
        (None, TEXTS[1]),
        (4, long_text),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs = with_clashing_columns(
        docs, "kept", "clean_text", "n_removed", "leaks", "own:text", "`"
    )
    result = stage(spark, docs, data_dir)
    dropped_indices = {
        "quality_rules": [0, 1],
        "near_dedup": [2],
        "suffix_dedup": [2, 3],
    }.get(name, [])
    expected_rows = [row for n, row in enumerate(rows) if n not in dropped_indices]
    if name == "byte_bpe":
        assert result.filter("round_trips").count() == len(expected_rows)
    else:
        assert result.dtypes == docs.dtypes
        assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(
            documents(spark, expected_rows)
        )
        assert {value for row in result.collect() for value in row[3:]} == {"mine"}
    assert stage(spark, docs.limit(0), data_dir).collect() == []
