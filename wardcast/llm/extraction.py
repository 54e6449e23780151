"""Main content extraction from web pages, using per-host majority voting.

Scoring a page in isolation is unreliable, for example when the comments are longer than the
article. Because pages on a host share templates, each page votes for the DOM path of its
highest-scoring container. Votes are aggregated per host, and a second pass extracts the text using
the selected content paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardcast.llm.frames import (
    limit_arrow_batch_size,
    skew_safe_join,
    text_or_empty,
    unique_column_names,
)
from wardcast.llm.html_pages import parse_page
from wardcast.llm.storage import Store, materialise_table, working_tables
from wardcast.llm.urls import extract_host


def host_paths(pages_df: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return (host, path, votes) for the content paths of each host in ``pages_df`` (url, html).

    A path is selected if it scores highest on more than half of the host's pages that contain it,
    and on at least ``min_votes`` pages. A host can therefore have one content path per template,
    with no limit on the number of templates.
    """

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_counts, vote_counts = Counter(), Counter()
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                scores = parse_page(html).scores()
                ((best_path, score),) = scores.most_common(1)
                if score:
                    page_counts.update((host, path) for path in scores)
                    vote_counts[host, best_path] += 1
            if page_counts:
                hosts, paths = zip(*page_counts)
                counts = {
                    "pages": list(page_counts.values()),
                    "votes": [vote_counts[key] for key in page_counts],
                }
                yield pa.record_batch({"host": hosts, "path": paths, **counts})

    limit_arrow_batch_size(pages_df.sparkSession)
    return (
        _select_voting_pages(pages_df)
        .mapInArrow(count_votes, "host string, path string, pages long, votes long")
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.sum("votes").alias("votes"))
        .filter((col("votes") >= min_votes) & (2 * col("votes") > col("pages")))
        .drop("pages")
    )


def extract_main_text(
    pages_df: DataFrame, paths_df: DataFrame | None = None, carried_paths: int = 32
) -> DataFrame:
    """Add or replace the ``text`` and ``content_path`` columns on ``pages_df`` (url, html).

    ``paths_df`` may be the output of :func:`host_paths` for an earlier crawl; by default it is
    computed from ``pages_df``. Text comes from the first content path that matches the page, with
    boilerplate and markup removed, HTML entities decoded and blocks joined by a single space. A
    page with no matching path or no host falls back to its highest-scoring container, with ties
    going to the one that closes first.

    For hosts with at most ``carried_paths`` content paths, the full list is joined to each page.
    Pages on other hosts are joined on the paths they contain instead, which gives the same text.

    Null or empty HTML produces empty text. Malformed and very long pages are parsed in full.
    Duplicate rows each count as a vote and get the same text. Empty input returns an empty result.
    """

    @arrow_udf("text string, content_path string")
    def extract_text_udf(html_batch: pa.Array, paths_batch: pa.Array) -> pa.Array:
        results = []
        for html, candidate_paths in zip(
            html_batch.to_pylist(), paths_batch.to_pylist()
        ):
            page = parse_page(html)
            path = page.choose(candidate_paths or [])
            results.append((page.text(path), path))
        return pa.array(
            results, pa.struct({"text": pa.string(), "content_path": pa.string()})
        )

    limit_arrow_batch_size(pages_df.sparkSession)
    host_paths_col, page_paths_col, result_col = unique_column_names(
        pages_df, "paths", "page_paths", "found"
    )
    host = extract_host(text_or_empty("url"))
    html = text_or_empty("html")
    with working_tables(pages_df.sparkSession, "host-votes") as store:
        content_paths_df = store(host_paths(pages_df)) if paths_df is None else paths_df
        # Keep one extra path to detect hosts that exceed the limit.
        host_paths_df = materialise_table(
            _top_paths_by_host(content_paths_df, carried_paths + 1), "host-paths"
        )
        joined_df, candidate_paths = skew_safe_join(
            pages_df, host, host_paths_df.toDF("host", host_paths_col)
        ), col(host_paths_col)
        overflow_hosts_df = host_paths_df.filter(size("paths") > carried_paths).select(
            "host"
        )
        if not overflow_hosts_df.isEmpty():
            overflow_pages_df = skew_safe_join(
                _select_voting_pages(pages_df),
                col("host"),
                store(overflow_hosts_df),
                "semi",
            )
            page_paths_df = materialise_table(
                _paths_by_page(overflow_pages_df, content_paths_df, store), "page-paths"
            )
            joined_df = skew_safe_join(
                joined_df,
                _page_key(host, html),
                page_paths_df.toDF("page", page_paths_col),
            )
            candidate_paths = coalesce(page_paths_col, host_paths_col)

    extracted_df = joined_df.withColumn(
        result_col, extract_text_udf(html, candidate_paths)
    )
    output_cols = {name: col(result_col)[name] for name in ("text", "content_path")}
    return extracted_df.withColumns(output_cols).drop(
        host_paths_col, page_paths_col, result_col
    )


def _select_voting_pages(pages_df: DataFrame) -> DataFrame:
    host_pages_df = pages_df.select(
        extract_host(text_or_empty("url")).alias("host"),
        text_or_empty("html").alias("html"),
    )
    return host_pages_df.filter(col("host") != "")


def _page_key(host: Column, html: Column) -> Column:
    return struct(host.alias("host"), xxhash64(html).alias("html_hash"))


def _paths_by_votes() -> Column:
    ranked_path = struct((-col("votes")).alias("rank"), "path")
    return sort_array(collect_list(ranked_path))["path"].alias("paths")


def _top_paths_by_host(content_paths_df: DataFrame, limit: int) -> DataFrame:
    """Return (host, paths) with each host's top ``limit`` content paths by vote count."""
    window = Window.partitionBy("host").orderBy(desc("votes"), "path")
    ranked_df = content_paths_df.withColumn("rank", row_number().over(window))
    return ranked_df.filter(col("rank") <= limit).groupBy("host").agg(_paths_by_votes())


def _paths_by_page(
    pages_df: DataFrame, content_paths_df: DataFrame, store: Store
) -> DataFrame:
    """Return (page, paths) with the content paths present on each distinct page.

    The size of each list is bounded by the page's container count.
    """

    @arrow_udf("array<string>")
    def list_paths_udf(html_batch: pa.Array) -> pa.Array:
        path_lists = [
            list(parse_page(html).scores()) for html in html_batch.to_pylist()
        ]
        return pa.array(path_lists, pa.list_(pa.string()))

    page_key = _page_key(col("host"), col("html"))
    join_key = struct("host", "path")
    exploded_df = pages_df.select(
        page_key.alias("page"), "host", explode(list_paths_udf("html")).alias("path")
    )
    votes_df = content_paths_df.select(join_key, "votes")
    matched_df = skew_safe_join(
        store(exploded_df.distinct()), join_key, votes_df, "inner", spread=col("page")
    )
    return matched_df.groupBy("page").agg(_paths_by_votes())
