"""Queries for landing raw feeds and for loading and repairing the fact tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans import (
    conform,
    dead_letters,
    freshness,
    high_water,
    landing,
    marts,
    repairs,
    staging,
)
from wardcast.plans.backfill import backfill
from wardcast.plans.dimensions import refresh_diagnoses
from wardcast.plans.facts import (
    ADMISSIONS,
    DISPATCHES,
    ER_VISITS,
    EVENT_FACTS,
    FACTS,
    SURROGATE_KEY_BY_ID,
    UTILIZATION,
    Fact,
)
from wardcast.plans.loading import read_batch_ledger, load_new_batches
from wardcast.plans.mart_build import store_event_marts
from wardcast.plans.mart_refresh import VISITS
from wardcast.queries.context import (
    FEEDS_START,
    FIRST_FACT_RUN,
    REPORTING_TIME,
    create_warehouse,
)
from wardcast.session import new_scratch_path, union_all
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Table, Warehouse

# Dead-letter queue (DLQ) from a legacy system, stored separately because it has its own ID scheme.
INHERITED_QUEUE = Table(
    "ops", "inherited_dead_letters", dead_letters.QUEUE.key, "failed_at"
)

REPLAY_TIME = REPORTING_TIME + timedelta(hours=4)

_REPLAY_OUTCOME_COLUMNS = [
    "dlq_id",
    "source_table",
    "replay_status",
    "inserted",
    "replayed_at",
]


def land_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest seven feeds into raw tables via CSV and profile every landed column."""
    landing_dir = new_scratch_path(spark, "landing")
    raw_feeds = landing.land_feeds(
        Feeds(spark, data_dir), f"{landing_dir}/csv", f"{landing_dir}/raw", gzip=True
    )

    def profile_table(table_name: str) -> DataFrame:
        column_stats = landing.column_profile(landing.shareable(raw_feeds, table_name))
        return column_stats.selectExpr(f"'{table_name}' AS table_name", "*")

    return union_all(map(profile_table, landing.LANDED_FEEDS))


def conform_recent_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the last two hours of the fact feeds with their surrogate keys resolved."""
    feeds = Feeds(spark, data_dir)
    lookup = conform.KeyLookup(
        feeds, conform.build_hospital_keys(feeds.read("hospitals"))
    )

    def conform_fact(fact: Fact) -> DataFrame:
        df = conform.conform_recent(fact, lookup, as_of)
        key_exprs = [
            key if key in df.columns else f"bigint(NULL) AS {key}"
            for key in SURROGATE_KEY_BY_ID.values()
        ]
        return df.selectExpr(
            f"'{fact.feed}' AS feed",
            "ingest_seq",
            f"{fact.event_time} AS event_ts",
            "time_key",
            "hospital_id",
            *key_exprs,
        )

    return union_all(map(conform_fact, FACTS))


def hourly_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality-gated load of all four feeds and return per-batch row counts by outcome."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark)
    load_new_batches(feeds, warehouse, FIRST_FACT_RUN)
    load_new_batches(feeds, warehouse)
    return read_batch_ledger(warehouse).drop("newest_inserted")


def stored_fact_freshness(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = FEEDS_START,
    end_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Run the quality-gated load and compare fact table and raw feed freshness for every hour."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark)
    load_new_batches(feeds, warehouse)
    return freshness.history(feeds, warehouse, start_time, end_time)


def _load_and_read_fact(
    spark: SparkSession, data_dir: str, fact: Fact, *columns: str
) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark)
    load_new_batches(feeds, warehouse, FIRST_FACT_RUN, facts=[fact], gated=False)
    load_new_batches(feeds, warehouse, facts=[fact], gated=False)
    return warehouse.read(fact.table).select(
        *fact.table.key, "batch_id", "time_key", *columns
    )


def load_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load admission facts, keeping the first matched, on-time and valid record per stay."""
    columns = (*ADMISSIONS.required_ids, "discharge_ts", "los_hours", "is_readmission")
    return _load_and_read_fact(spark, data_dir, ADMISSIONS, *columns)


def load_er_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ER visit facts, keeping the first matched, on-time and valid record per visit."""
    columns = (
        *ER_VISITS.required_ids,
        "triage_level",
        "wait_minutes",
        "left_without_seen",
    )
    return _load_and_read_fact(spark, data_dir, ER_VISITS, *columns)


def load_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ambulance call facts, including calls whose hospital is unknown."""
    columns = (
        "hospital_id",
        "zone",
        "priority",
        "response_minutes",
        "temp_c",
        "precip_mm",
    )
    return _load_and_read_fact(spark, data_dir, DISPATCHES, *columns)


def load_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bed snapshot facts, keeping the latest matched and valid record per snapshot."""
    columns = ("beds_total", "beds_occupied", "staff_on_shift", "ventilators_in_use")
    return _load_and_read_fact(spark, data_dir, UTILIZATION, *columns)


def high_water_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event feed watermarks before and after each batch, with row counts by lateness."""
    with create_warehouse(spark).change() as txn:
        return high_water.record_high_water_history(txn, Feeds(spark, data_dir))


def backfill_from_raw(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Backfill an empty warehouse and return a row count and control total per fact and mart."""
    warehouse = create_warehouse(spark)
    backfill(Feeds(spark, data_dir), warehouse, as_of)
    control_total_specs = [
        ("load_admissions", ADMISSIONS.table, "los_hours"),
        ("load_er_visits", ER_VISITS.table, "wait_minutes"),
        ("load_dispatches", DISPATCHES.table, "response_minutes"),
        ("load_utilization", UTILIZATION.table, "beds_occupied"),
        (marts.OCCUPANCY.name, marts.OCCUPANCY, "occupancy_rate"),
        (marts.ER_WAITS.name, marts.ER_WAITS, "wait_7d_rolling_avg"),
        (marts.ZONE_HOURS.name, marts.ZONE_HOURS, "p90_response_minutes"),
        (
            marts.ADMISSIONS_BY_DIAGNOSIS.name,
            marts.ADMISSIONS_BY_DIAGNOSIS,
            "admission_count",
        ),
    ]
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"double(sum({measure})) AS measure_sum",
        )
        for name, table, measure in control_total_specs
    )


def _create_warehouse_with_inherited_queue(feeds: Feeds) -> Warehouse:
    warehouse = create_warehouse(feeds.spark)
    load_new_batches(feeds, warehouse, facts=EVENT_FACTS, gated=False)
    with warehouse.change() as txn:
        txn.append(INHERITED_QUEUE, feeds.read("dead_letter_queue"))
    return warehouse


def dead_letter_replay(
    spark: SparkSession, data_dir: str, run_time: datetime = REPLAY_TIME
) -> DataFrame:
    """Load the event feeds, replay failed writes from the legacy DLQ, and return the outcomes."""
    feeds = Feeds(spark, data_dir)
    warehouse = _create_warehouse_with_inherited_queue(feeds)
    return repairs.replay_dead_letters(
        feeds, warehouse, run_time, INHERITED_QUEUE
    ).select(_REPLAY_OUTCOME_COLUMNS)


def late_letters_replay(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = REPLAY_TIME,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Replay late rows from the legacy DLQ into existing marts and return each row's impact."""
    feeds = Feeds(spark, data_dir)
    warehouse = _create_warehouse_with_inherited_queue(feeds)
    with warehouse.change() as txn:
        refresh_diagnoses(txn, feeds)
        store_event_marts(txn, staging.FactStaging(txn, as_of))

    def select_late_entries(dlq_entries: DataFrame, table: Table) -> DataFrame:
        """Select pending entries; the legacy system held only late rows, whatever reason it logged."""
        return dead_letters.pending(dlq_entries, table.name)

    snapshot_before = warehouse.snapshot()
    outcomes = repairs.replay(
        feeds, warehouse, run_time, select_late_entries, INHERITED_QUEUE, as_of
    )
    impact = repairs.measure_replay_impact(
        outcomes, snapshot_before, warehouse, INHERITED_QUEUE
    )
    return impact.select(
        *_REPLAY_OUTCOME_COLUMNS, "count_before", "count_after", "measure_after"
    )


def late_rows_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = REPLAY_TIME
) -> DataFrame:
    """Publish zone-hours without late calls, merge those calls, and compare before and after."""
    warehouse = create_warehouse(spark)
    repairs.publish_on_time_calls(Feeds(spark, data_dir).read("dispatches"), warehouse)
    return repairs.replay_late_calls(warehouse, run_time)


def batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ER visits, roll back batches that leaked identifiers, and report the monthly impact."""
    raw_visits = Feeds(spark, data_dir).read("er_visits")
    warehouse = create_warehouse(spark)
    with warehouse.change() as txn:
        visits = staging.visits(raw_visits).select(
            *VISITS.key, "batch_id", "hospital_id", "wait_minutes"
        )
        txn.append(VISITS, visits)
    removed = repairs.roll_back_batches(
        warehouse, VISITS, repairs.find_batches_leaking_identifiers(raw_visits)
    )
    return repairs.rollback_report(warehouse.read(VISITS), removed)
