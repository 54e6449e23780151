"""Freshness checks for raw feeds and fact tables. Lag between them indicates a stalled load."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, when, zeroifnull

from wardcast.functions.clock import hour_ceiling, hours_between, timestamp_lit
from wardcast.operators.series import ordered_window
from wardcast.plans import dimensions
from wardcast.plans.facts import FACTS
from wardcast.plans.loading import LOAD_LEDGER
from wardcast.session import create_literal_df, union_all
from wardcast.sources.feeds import EVENT_TIME, FACT_FEEDS, SCHEMAS, Feeds
from wardcast.sources.warehouse import TableReader

WARN_AFTER_HOURS, ERROR_AFTER_HOURS = 2, 6
PASS, WARN, ERROR = STATUSES = ["pass", "warn", "error"]


def check_feed_freshness(feeds: Feeds, as_of: datetime) -> DataFrame:
    """Return the age of each fact feed's latest event, with a pass, warn or error status."""
    return _grade_freshness({feed: feeds.read(feed) for feed in FACT_FEEDS}, as_of)


def check_fact_freshness(reader: TableReader, as_of: datetime) -> DataFrame:
    """Return the freshness of each fact table. A table that was never loaded is treated as empty."""
    fact_dfs = {
        fact.feed: reader.read(fact.table) for fact in FACTS if reader.has(fact.table)
    }
    empty_dfs = {
        feed: create_literal_df(reader.spark, [], SCHEMAS[feed]) for feed in FACT_FEEDS
    }
    return _grade_freshness(empty_dfs | fact_dfs, as_of)


def history(
    feeds: Feeds, reader: TableReader, start: datetime, end: datetime
) -> DataFrame:
    """Return hourly raw and fact freshness per feed from ``start`` to ``end``, inclusive.

    Fact freshness comes from the ledger of gated loads, which records when facts were first inserted.
    """
    raw_batches = feeds.stacked(FACT_FEEDS, "landed_at").groupBy("feed", "landed_at")
    batch_stats = raw_batches.agg(F.max("event_ts").alias("newest_raw")).unionByName(
        reader.read(LOAD_LEDGER), allowMissingColumns=True
    )
    first_seen = greatest(hour_ceiling("landed_at"), timestamp_lit(start)).alias(
        "checked_at"
    )
    hourly_stats = (
        batch_stats.filter(col("landed_at") <= timestamp_lit(end))
        .groupBy("feed", first_seen)
        .agg(
            F.sum("inserted").alias("inserted"),
            *[F.max(name).alias(name) for name in ("newest_inserted", "newest_raw")],
        )
    )
    time_spine = dimensions.hours(feeds.spark, start, end + timedelta(hours=1)).select(
        explode(lit(list(FACT_FEEDS))).alias("feed"), col("ts").alias("checked_at")
    )
    window = ordered_window(["feed"], "checked_at")
    latest_fact, latest_raw = (
        F.max(name).over(window) for name in ("newest_inserted", "newest_raw")
    )
    fact_age, raw_age = (
        hours_between(ts, col("checked_at")) for ts in (latest_fact, latest_raw)
    )
    return time_spine.join(hourly_stats, time_spine.columns, "left").select(
        *time_spine.columns,
        zeroifnull(F.sum("inserted").over(window)).alias("fact_count"),
        latest_fact.alias("newest_ts"),
        fact_age.alias("age_hours"),
        _status(fact_age).alias("status"),
        _status(raw_age).alias("raw_status"),
        (_severity(fact_age) > _severity(raw_age)).alias("load_behind"),
    )


def _grade_freshness(
    dfs_by_feed: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    feed_stats = union_all(
        df.selectExpr(
            f"'{feed}' AS feed",
            "count(*) AS row_count",
            f"max({EVENT_TIME[feed]}) AS newest_ts",
        )
        for feed, df in dfs_by_feed.items()
    )
    age = hours_between(col("newest_ts"), timestamp_lit(as_of))
    return feed_stats.withColumns({"age_hours": age, "status": _status(age)})


def _severity(age: Column) -> Column:
    return (
        when(age <= WARN_AFTER_HOURS, 0).when(age <= ERROR_AFTER_HOURS, 1).otherwise(2)
    )


def _status(age: Column) -> Column:
    return lit(STATUSES)[_severity(age)]
