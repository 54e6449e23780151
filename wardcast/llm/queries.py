"""Report queries for the corpus operators. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from wardcast.llm.byte_bpe import ByteBPE
from wardcast.llm.decontamination import find_leaks
from wardcast.llm.extraction import extract_main_text
from wardcast.llm.frames import text_or_empty
from wardcast.llm.lm_scoring import score_documents
from wardcast.llm.minhash import MinHash
from wardcast.llm.near_dedup import find_near_duplicate_groups
from wardcast.llm.quality import apply_quality_rules
from wardcast.llm.sharding import assign_shards, build_uniform_tree, assign_slots
from wardcast.llm.storage import read_table
from wardcast.llm.suffix_dedup import remove_repeated_substrings
from wardcast.llm.url_filter import filter_urls
from wardcast.session import create_literal_df

# The crawl policy: (action, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SHARDS = 24


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return (
        ByteBPE.from_file()
        .round_trip(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            hash_token_ids("token_ids").alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line cleaning statistics and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "n_lines_removed", "lost_chars"]
    return apply_quality_rules(docs).select("doc_id", *metric_cols, *result_cols)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the path it was extracted from."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report the result for each document.

    ``n_bytes`` is the original size. ``kept_sha256`` is the digest of the remaining bytes, and
    ``text`` is those bytes decoded, without any partial characters left at the edges of removed spans.
    """
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        col("kept_text").alias("text"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the crawl policy verdict for each page's URL, falling back to its aliases."""
    rules = create_literal_df(
        spark, URL_RULES, "action string, host string, path string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules, redirects).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard similarity >= 80% on four-word shingles)."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six sevenths of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after resharding to 25.

    ``size`` is the text's byte length plus eight bytes for the id. ``law`` is the placement strategy,
    always ``key`` because the key determines the shard.
    """
    text_bytes = text_or_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_slots(assign_shards(records, build_uniform_tree(SHARDS)))
    resharded = assign_shards(sharded, build_uniform_tree(SHARDS + 1), "grown_shard")
    return resharded.select(*records.columns, "shard", "slot", "grown_shard")
