"""Queries for quality gates, row quarantine, and feed and mart health reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans import dead_letters, feed_health, freshness, gate, mart_build
from wardcast.plans.dimensions import HOSPITALS, PATIENTS, STAFF, Dimension
from wardcast.plans.facts import FACTS, Fact
from wardcast.queries.context import REPORTING_TIME, create_live_marts, create_warehouse
from wardcast.sources.feeds import Feeds


def _run_quality_gate(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    report = gate.validate_feed(Feeds(spark, data_dir), create_warehouse(spark), feed)
    return report.results.drop("feed", "row_count")


def gate_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate admissions and return one result per batch and rule."""
    return _run_quality_gate(spark, data_dir, "admissions")


def gate_er_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ER visits and return one result per batch and rule."""
    return _run_quality_gate(spark, data_dir, "er_visits")


def gate_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bed snapshots and return one result per batch and rule."""
    return _run_quality_gate(spark, data_dir, "utilization")


def gate_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ambulance dispatches and return one result per batch and rule."""
    return _run_quality_gate(spark, data_dir, "dispatches")


def _quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, *targets: Fact | Dimension
) -> DataFrame:
    warehouse = create_warehouse(spark)
    with warehouse.change() as txn:
        dead_letters.quarantine_invalid_rows(txn, Feeds(spark, data_dir), targets)
    feed_by_source_table = {
        dead_letters.failed_write_source(target.table): target.feed
        for target in targets
    }
    return (
        warehouse.read(dead_letters.QUEUE)
        .withColumnsRenamed({"source_table": "feed", "dlq_id": "ingest_seq"})
        .replace(feed_by_source_table, subset=["feed"])
        .select(
            "feed", "ingest_seq", "batch_id", "error_reason", "replay_status", "payload"
        )
    )


def quarantine_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead-letter entries for fact rows that violate a column constraint."""
    return _quarantine_invalid_rows(spark, data_dir, *FACTS)


def quarantine_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead-letter entries for hospital, staff and patient rows that violate a constraint."""
    return _quarantine_invalid_rows(spark, data_dir, HOSPITALS, STAFF, PATIENTS).drop(
        "replay_status"
    )


def dead_letter_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest pending dead-letter entries for each source table."""
    return dead_letters.get_next_page(Feeds(spark, data_dir).read("dead_letter_queue"))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unresolved dead-letter entries for manual triage."""
    return dead_letters.summarise_backlog(
        Feeds(spark, data_dir).read("dead_letter_queue")
    )


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate record IDs within each feed."""
    return feed_health.find_duplicate_records(Feeds(spark, data_dir))


def approx_uniqueness_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of record IDs per feed and landing month."""
    return feed_health.estimate_uniqueness(Feeds(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with no matching dimension row, per feed and foreign key column."""
    return feed_health.find_orphan_references(Feeds(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Report the freshness of each fact feed."""
    return freshness.check_feed_freshness(Feeds(spark, data_dir), as_of)


def mart_data_tests(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Run data tests on the staged facts and marts and return the failure count per test."""
    marts = create_live_marts(spark, data_dir, as_of)
    return mart_build.run_data_tests(marts.staging, marts)
