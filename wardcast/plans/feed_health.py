"""Data quality reports for the raw feeds: duplicate ids and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    when,
    xxhash64,
)

from wardcast.domain import DEPARTMENT_IDS
from wardcast.functions.clock import month_start
from wardcast.operators.joins import salted_join
from wardcast.plans.dimensions import DIAGNOSES, HOSPITALS, PATIENTS
from wardcast.plans.facts import SURROGATE_KEY_BY_ID
from wardcast.session import create_literal_df, union_all
from wardcast.sources.feeds import EVENT_FEEDS, FACT_FEEDS, ROW_INDEX, Feeds

# A HyperLogLog sketch with 2**19 registers has a standard error of 0.14% and uses at most 256 kB.
_LOG2_REGISTERS = 19


def find_duplicate_records(feeds: Feeds) -> DataFrame:
    """Return duplicate record ids, with metrics that distinguish retries from redeliveries."""
    key_cols = ["feed", "source_record_id"]
    metadata_cols = ("ingest_seq", "batch_id", "landed_at", ROW_INDEX)
    events = feeds.stacked(EVENT_FEEDS, "source_record_id", *metadata_cols)
    # Duplicates are rare, so find them first and run the expensive distinct counts only on those.
    duplicate_keys = (
        events.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
    return (
        salted_join(events, duplicate_keys, key_cols, "left_semi", spread_by=ROW_INDEX)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct("ingest_seq").alias("delivery_count"),
            count_distinct("batch_id").alias("batch_count"),
            count_distinct("event_ts").alias("event_time_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def estimate_uniqueness(feeds: Feeds) -> DataFrame:
    """Count rows and estimate distinct ids per feed and landing month, without shuffling ids."""
    record_id = col("source_record_id")
    # Hash the ids first: the sketch ignores empty strings, which count as ids here.
    sketch = hll_sketch_agg(
        when(record_id.isNotNull(), xxhash64(record_id)), _LOG2_REGISTERS
    )
    return (
        feeds.stacked(EVENT_FEEDS, "landed_at", "source_record_id")
        .groupBy("feed", month_start("landed_at").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count(record_id).alias("id_rows"),
            least(hll_sketch_estimate(sketch), count(record_id)).alias("distinct_ids"),
        )
    )


def find_orphan_references(feeds: Feeds) -> DataFrame:
    """Count rows whose id is null or missing from its dimension, per fact feed and id column."""
    references, id_dfs = [], []
    for feed in FACT_FEEDS:
        df = feeds.read(feed)
        id_cols = [column for column in SURROGATE_KEY_BY_ID if column in df.columns]
        references += [(feed, column) for column in id_cols]
        stack_args = ", ".join(f"'{column}', {column}" for column in id_cols)
        unpivot_expr = f"stack({len(id_cols)}, {stack_args}) AS (column_name, id)"
        id_dfs.append(df.selectExpr(f"'{feed}' AS feed", unpivot_expr))
    # Aggregate before the join so each id is looked up once, regardless of its row count.
    id_counts = union_all(id_dfs).groupBy("feed", "column_name", "id").count()
    joined = id_counts.join(_known_ids(feeds), ["column_name", "id"], "left")
    references_df = create_literal_df(
        feeds.spark, references, "feed string, column_name string"
    )
    is_orphan = "id IS NOT NULL AND is_known IS NULL"
    return (
        joined.unionByName(
            references_df.selectExpr("*", "0L AS count"), allowMissingColumns=True
        )
        .groupBy("feed", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(id IS NULL, count, 0)) AS null_rows"),
            expr(f"sum(IF({is_orphan}, count, 0)) AS orphan_rows"),
            expr(f"count_if({is_orphan}) AS orphan_values"),
        )
    )


def _known_ids(feeds: Feeds) -> DataFrame:
    department_rows = [("department_id", department) for department in DEPARTMENT_IDS]
    id_dfs = [
        create_literal_df(feeds.spark, department_rows, "column_name string, id string")
    ]
    for dimension in (HOSPITALS, PATIENTS, DIAGNOSES):
        column = dimension.natural_id
        id_dfs.append(
            feeds.read(dimension.feed).selectExpr(
                f"'{column}' AS column_name", f"{column} AS id"
            )
        )
    return union_all(id_dfs).distinct().withColumn("is_known", lit(True))
