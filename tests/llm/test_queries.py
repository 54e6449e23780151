import hashlib
import html
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tests.compare import assert_matches_sql
from tests.llm.corpus import documents, generate_text
from wardcast.llm import queries, queries_sql
from wardcast.llm.storage import read_table


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES),
        (queries.url_verdicts, queries_sql.URL_RULINGS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    ],
    ids=["quality", "urls", "scores"],
)
def test_results_match_sql(spark, sample_dir, database, query, sql):
    assert_matches_sql(query(spark, sample_dir), database, sql)


def test_neural_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score / 0.98 < 0


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, database
):
    leaks_df = queries.benchmark_leaks(spark, sample_dir).withColumn(
        "item_id", explode("item_ids")
    )
    expected_sql = """SELECT doc_id, item_id FROM documents, benchmark
        WHERE contains(lower(documents.text), lower(benchmark.text))"""
    assert_matches_sql(leaks_df, database, expected_sql)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row.page_id: extract_article(row.html)
        for row in read_table(spark, sample_dir, "pages").collect()
    }
    result = queries.page_texts(spark, sample_dir).select("page_id", "text")
    assert dict(result.collect()) == expected


def test_encoding_and_sharding_preserve_sample_documents(spark, sample_dir, database):
    digests_sql = "SELECT doc_id, sha256(text) AS decoded_sha256 FROM documents"
    assert_matches_sql(
        queries.byte_bpe_round_trip(spark, sample_dir), database, digests_sql
    )
    sharded_df = queries.shard_placement(spark, sample_dir).filter(
        "grown_shard IN (shard, 24) AND shard < 24"
    )
    assert_matches_sql(
        sharded_df, database, "SELECT doc_id, strlen(text) + 8 AS size FROM documents"
    )


def test_suffix_dedup_returns_counts_followed_by_remaining_text(spark, tmp_path):
    # The texts are synthetic test data.
    rng = random.Random(3)
    long_text, short_text, split_char_prefix = (
        generate_text(rng, 90).replace("é", "e")[:size] for size in (400, 399, 399)
    )
    texts = [
        f"<{long_text}>",
        f"[{long_text}]",
        long_text,
        f"<{short_text}>",
        f"[{short_text}]",
    ]
    texts += [f"<{split_char_prefix}é>", f"[{split_char_prefix}è]", None]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def digest(data):
        return hashlib.sha256(data).hexdigest()

    result = queries.suffix_dedup(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert result.orderBy("doc_id").collect() == [
        (0, 402, 400, 1, digest(b"<>"), "<>"),
        (1, 402, 400, 1, digest(b"[]"), "[]"),
        (2, 400, 400, 1, digest(b""), ""),
        (3, 401, 0, 0, digest(texts[3].encode()), texts[3]),
        (4, 401, 0, 0, digest(texts[4].encode()), texts[4]),
        (5, 403, 400, 1, digest(b"<\xa9>"), "<>"),
        (6, 403, 400, 1, digest(b"[\xa8]"), "[]"),
        (7, 0, 0, 0, digest(b""), ""),
    ]
