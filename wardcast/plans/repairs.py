"""Warehouse repair jobs: replay failed writes, merge late calls and roll back bad batches."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wardcast.domain import PSEUDONYM_PATTERN
from wardcast.functions.clock import hour_floor, timestamp_lit, month_start
from wardcast.operators.constraints import violates
from wardcast.operators.dedupe import first_per_key
from wardcast.operators.joins import salted_join
from wardcast.operators.merge import delete_matching, insert_new, get_affected_months
from wardcast.plans import dead_letters, high_water, mart_refresh, staging
from wardcast.plans.conform import KeyLookup
from wardcast.plans.dead_letters import FAILED_AGAIN, LATE_REASON, QUEUE, SUCCEEDED
from wardcast.plans.facts import ADMISSIONS, DISPATCHES, ER_VISITS, EVENT_FACTS, Fact
from wardcast.plans.mart_refresh import CALLS, LIVE_ZONE_HOURS
from wardcast.plans.marts import ADMISSIONS_BY_DIAGNOSIS, ER_WAITS, ZONE_HOURS
from wardcast.session import cached, run_in_parallel, union_all
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Transaction, Table, TableReader, Warehouse

REPLAY_LOG = Table("ops", "replay_log", (*QUEUE.key, "replayed_at"))


def _hour_bucket(time: str) -> Column:
    return hour_floor(time).alias("hour_bucket")


def _month_bucket(time: str) -> Column:
    return month_start(time).alias("month_start")


# Maps each event fact to (mart, time bucket function, count column, measure column).
_MART_SPEC_BY_FACT = {
    ADMISSIONS: (
        ADMISSIONS_BY_DIAGNOSIS,
        _month_bucket,
        "admission_count",
        "avg_los_hours",
    ),
    ER_VISITS: (ER_WAITS, _hour_bucket, "visit_count", "wait_7d_rolling_avg"),
    DISPATCHES: (ZONE_HOURS, _hour_bucket, "dispatch_count", "p90_response_minutes"),
}


def replay_dead_letters(
    feeds: Feeds,
    warehouse: Warehouse,
    run_time: datetime,
    queue: Table = QUEUE,
    include_late: bool = False,
) -> DataFrame:
    """Run the daily replay: retry each pending failed write once and return the outcomes.

    Late rows are retried only if ``include_late`` is set. Blocked batches are never retried.
    """

    def select_pending(dlq_entries: DataFrame, table: Table) -> DataFrame:
        failed = dead_letters.pending(
            dlq_entries, dead_letters.failed_write_source(table)
        )
        return (
            failed.union(dead_letters.get_pending_late_entries(dlq_entries, table))
            if include_late
            else failed
        )

    return replay(feeds, warehouse, run_time, select_pending, queue)


def replay(
    feeds: Feeds,
    warehouse: Warehouse,
    run_time: datetime,
    select_entries: Callable[[DataFrame, Table], DataFrame],
    queue: Table = QUEUE,
    marts_as_of: datetime | None = None,
) -> DataFrame:
    """Retry the selected dead-letter entries for each fact table once and return the outcomes.

    An entry succeeds if its row now passes validation, and is ``inserted`` if it also added a fact.
    Entries that fail again stay in the queue for manual review and are not re-enqueued. Mart rows
    affected by the new facts are recomputed in the same transaction, regardless of their age.
    """
    with warehouse.change() as txn, ExitStack() as caches:
        base_lookup = KeyLookup.maintained(txn, feeds, EVENT_FACTS)
        dlq_entries = txn.read(queue)
        rows_by_fact = {
            fact: dead_letters.decode(
                select_entries(dlq_entries, fact.table), fact.feed
            )
            for fact in EVENT_FACTS
        }
        lookup = caches.enter_context(base_lookup.prepared_for(rows_by_fact.values()))

        def replay_fact(fact: Fact) -> tuple[DataFrame, DataFrame]:
            revalidated = cached(_revalidate(rows_by_fact[fact], fact, lookup))
            return _insert(txn, fact, caches.enter_context(revalidated))

        replay_tasks = [partial(replay_fact, fact) for fact in EVENT_FACTS]
        inserted, outcomes = zip(*run_in_parallel(feeds.spark, replay_tasks))
        outcomes = union_all(outcomes).withColumn(
            "replayed_at", timestamp_lit(run_time)
        )
        logged_outcomes = txn.append(REPLAY_LOG, outcomes)
        dead_letters.update_replay_status(txn, logged_outcomes, run_time, queue)
        mart_refresh.recompute_marts(
            txn, dict(zip(EVENT_FACTS, inserted)), marts_as_of or run_time
        )
    return logged_outcomes


def measure_replay_impact(
    outcomes: DataFrame, before: TableReader, after: TableReader, queue: Table
) -> DataFrame:
    """Join late-row replay outcomes to the metrics of the mart row each inserted row affected."""
    impacts = []
    for fact, (mart, bucket_fn, count_col, measure_col) in _MART_SPEC_BY_FACT.items():
        inserted = outcomes.filter(
            col("inserted") & (col("source_table") == fact.table.name)
        )
        dlq_entries = before.read(queue).join(inserted, list(queue.key), "left_semi")
        rows = dead_letters.decode(dlq_entries, fact.feed).select(
            "*", bucket_fn(fact.event_time)
        )
        mart_before = before.read(mart).selectExpr(
            *mart.key, f"{count_col} AS count_before"
        )
        mart_after = after.read(mart).selectExpr(
            *mart.key, f"{count_col} AS count_after", f"{measure_col} AS measure_after"
        )
        join_keys = list(mart.key)
        metrics = (
            rows.select(join_keys)
            .distinct()
            .join(mart_before, join_keys, "left")
            .join(mart_after, join_keys, "left")
        )
        metrics = metrics.fillna({"count_before": 0, "count_after": 0})
        joined = salted_join(rows, metrics, join_keys, "inner", spread_by="dlq_id")
        impacts.append(
            joined.select(*queue.key, "count_before", "count_after", "measure_after")
        )
    return outcomes.join(union_all(impacts), list(queue.key), "left")


def _revalidate(decoded: DataFrame, fact: Fact, lookup: KeyLookup) -> DataFrame:
    rows = lookup.resolve(decoded)
    is_invalid = (
        ~col("is_readable") | violates(fact.references) | violates(fact.constraints)
    )
    status = when(is_invalid, FAILED_AGAIN).otherwise(SUCCEEDED)
    return rows.withColumn("replay_status", status).drop("is_readable")


def _insert(
    txn: Transaction, fact: Fact, revalidated: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and insert the valid rows. Return the new facts and each entry's outcome."""
    valid = revalidated.filter(col("replay_status") == SUCCEEDED).drop(
        *QUEUE.key, "replay_status"
    )
    deduplicated = first_per_key(valid, fact.table.key, "ingest_seq", packed=True)
    inserted = insert_new(txn, fact.table, fact.to_stored(deduplicated), scattered=True)
    return inserted, (
        revalidated.select(*QUEUE.key, "replay_status")
        .join(
            inserted.selectExpr("ingest_seq AS dlq_id", "true AS inserted"),
            "dlq_id",
            "left",
        )
        .fillna({"inserted": False})
    )


def publish_on_time_calls(dispatches: DataFrame, warehouse: Warehouse) -> None:
    """Publish zone-hour metrics for a feed's on-time calls and quarantine the late ones."""
    high_water_marks = high_water.batch_marks(dispatches, col("dispatch_ts"))
    is_late = col("dispatch_ts") < high_water.cutoff()
    calls_with_marks = high_water.with_high_water_marks(
        staging.calls(dispatches), high_water_marks
    )
    with warehouse.change() as txn, cached(calls_with_marks) as calls:
        late_calls = calls.filter(is_late)
        on_time_calls = calls.filter(~is_late).select(*dispatches.columns)
        publish = partial(mart_refresh.add_live_calls, txn, on_time_calls)
        dlq_entries = dead_letters.as_letters(
            late_calls, dispatches.columns, CALLS.name, LATE_REASON
        )
        run_in_parallel(
            txn.spark, [publish, partial(insert_new, txn, QUEUE, dlq_entries)]
        )


def replay_late_calls(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Merge the quarantined late calls on demand and return the zone-hours that changed."""
    late_entries = dead_letters.get_pending_late_entries(warehouse.read(QUEUE), CALLS)
    calls = dead_letters.decode(late_entries, "dispatches").drop(
        *QUEUE.key, "is_readable"
    )
    months = get_affected_months(CALLS, calls)
    mart_before = warehouse.read(LIVE_ZONE_HOURS, months)
    with warehouse.change() as txn:
        outcomes = late_entries.withColumn("replay_status", lit(SUCCEEDED))
        run_in_parallel(
            txn.spark,
            [
                lambda: mart_refresh.add_live_calls(txn, calls),
                lambda: dead_letters.update_replay_status(txn, outcomes, run_time),
            ],
        )

    def select_metrics(mart: DataFrame, suffix: str) -> DataFrame:
        return mart.selectExpr(
            *ZONE_HOURS.key,
            f"dispatch_count AS count_{suffix}",
            f"p90_response_minutes AS p90_{suffix}",
        )

    return (
        select_metrics(warehouse.read(LIVE_ZONE_HOURS, months), "after")
        .join(select_metrics(mart_before, "before"), list(ZONE_HOURS.key), "left")
        .fillna({"count_before": 0})
        .filter("count_after != count_before")
        .select(
            *ZONE_HOURS.key, "count_before", "count_after", "p90_before", "p90_after"
        )
    )


def find_batches_leaking_identifiers(rows: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of each row whose patient ID is not a well-formed pseudonym."""
    return rows.filter(~col("patient_pseudo_id").rlike(PSEUDONYM_PATTERN)).select(
        "batch_id"
    )


def roll_back_batches(
    warehouse: Warehouse, table: Table, batches: DataFrame
) -> DataFrame:
    """Delete and return the facts loaded by the given ``batch_id`` values.

    Duplicates previously dropped in favour of a deleted fact are not restored.
    """
    with warehouse.change() as txn:
        return delete_matching(txn, table, batches.select("batch_id").distinct())


def rollback_report(remaining: DataFrame, removed: DataFrame) -> DataFrame:
    """Summarise removed and remaining emergency visits by month after a rollback."""
    facts = union_all(
        [
            remaining.withColumn("is_removed", lit(False)),
            removed.withColumn("is_removed", lit(True)),
        ]
    )
    return facts.groupBy(month_start("arrival_ts").alias("month_start")).agg(
        expr("count(*) AS facts_before"),
        expr("count_if(is_removed) AS facts_removed"),
        expr("count_if(NOT is_removed) AS facts_after"),
        expr("count(DISTINCT IF(is_removed, batch_id, NULL)) AS batches_removed"),
        expr("sum(IF(is_removed, 0D, double(wait_minutes))) AS wait_sum_after"),
    )
