"""Corpus pipeline: clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
Documents require ``doc_id`` and ``text``. Other columns pass through regardless of name, and
``n_chars`` is updated when the text changes. Every stage handles nulls, duplicate rows and
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from wardcast.llm.byte_bpe import ByteBPE
from wardcast.llm.decontamination import find_leaks
from wardcast.llm.near_dedup import drop_near_duplicates
from wardcast.llm.quality import apply_quality_rules
from wardcast.llm.storage import read_table, materialise_table, working_tables
from wardcast.llm.suffix_dedup import remove_repeated_substrings

# About 50 words, assuming four letters and a space per word.
MIN_DUPLICATE_BYTES = 250

# Operator input columns, and the prefix that protects passthrough columns from name collisions.
READ, OWN = ("doc_id", "text"), "own:"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty texts."""
    return _restore_columns(
        apply_quality_rules(_prefix_passthrough_columns(docs)).filter("kept"),
        "clean_text",
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings and drop documents that become blank as a result."""
    deduplicated_df = remove_repeated_substrings(
        _prefix_passthrough_columns(docs), MIN_DUPLICATE_BYTES
    )
    retained_df = deduplicated_df.filter(
        (col("n_removed") == 0) | col("kept_text").rlike(r"\S")
    )
    return _restore_columns(retained_df, "kept_text")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    flagged_df = find_leaks(
        _prefix_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter(~col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and whether the ids decode back to the original text."""
    return (
        ByteBPE.from_file()
        .round_trip(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            "token_ids",
            size("token_ids").cast("long").alias("n_tokens"),
            (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
                "round_trips"
            ),
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark, "corpus-stages") as materialise:
        for _, stage in intermediate_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return materialise_table(final_stage(spark, docs, sf_dir), "corpus")


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Prefix passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*(name if name in READ else OWN + name for name in docs.columns))


def _restore_columns(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Restore the input schema, updating ``text`` and ``n_chars`` where ``text_col`` differs."""
    updates = {"text": col(text_col), OWN + "n_chars": length(text_col)}
    is_changed = col(text_col) != col("text")
    columns = []
    for field in df.schema:
        if field.name in READ or field.name.startswith(OWN):
            column = col(f"`{field.name.replace('`', '``')}`")
            if field.name in updates:
                updated = updates[field.name].cast(field.dataType)
                column = when(is_changed, updated).otherwise(column)
            columns.append(column.alias(field.name.removeprefix(OWN)))
    return df.select(columns)
