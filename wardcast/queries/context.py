"""Shared reporting times and scratch warehouse helpers for the standalone queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.marts import LiveMarts
from wardcast.plans.staging import FeedStaging
from wardcast.session import new_scratch_path
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Transaction, Table, Warehouse

# Default as-of time for queries.
REPORTING_TIME = datetime(2026, 2, 1)
# Start time for hourly reports.
FEEDS_START = datetime(2025, 1, 1)

# Initial run times for jobs that run twice: the end of the previous year for dimensions, and a
# week before the reporting time for facts.
FIRST_DIMENSION_RUN = datetime(2026, 1, 1) - timedelta.resolution
FIRST_FACT_RUN = datetime(2026, 1, 25) - timedelta.resolution


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_live_marts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> LiveMarts:
    """Create marts that are computed on demand from the feeds in ``data_dir``."""
    return LiveMarts(FeedStaging(Feeds(spark, data_dir), as_of))


def write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    """Write the rows to a table in a new warehouse and read them back."""
    with create_warehouse(rows.sparkSession).change() as txn:
        return txn.replace(table, rows)


def run_initial_and_incremental(
    feeds: Feeds,
    feed: str,
    initial_run_time: datetime,
    step: Callable[[Transaction, Feeds], object],
) -> Warehouse:
    """Run ``step`` on a feed as of ``initial_run_time``, then in full; return the new warehouse."""
    warehouse = create_warehouse(feeds.spark)
    for run_feeds in (feeds.landed_by(initial_run_time, feed), feeds):
        with warehouse.change() as txn:
            step(txn, run_feeds)
    return warehouse
