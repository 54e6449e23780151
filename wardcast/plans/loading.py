"""Hourly incremental load of raw feeds into the fact tables, with row count reconciliation.

A run may cover any number of batches and produces the same tables as one run per batch would. It
doesn't loop over them: each batch's high-water mark is a running maximum, so all rows are
classified in one pass. Facts, dead letters, counts and marks are committed in one transaction, so
a restart neither loses nor duplicates data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from wardcast.functions.clock import timestamp_lit, utc_now
from wardcast.operators.constraints import failing_columns, satisfies, violates
from wardcast.operators.joins import broadcast_if_small, salted_join
from wardcast.operators.key_filter import split_repeats
from wardcast.operators.merge import (
    insert_first_per_key,
    filter_new_rows,
    unread,
    upsert_last_per_key,
)
from wardcast.plans import dead_letters, gate, high_water, staging
from wardcast.plans.conform import KeyLookup
from wardcast.plans.facts import FACTS, Fact
from wardcast.session import cached, run_in_parallel, union_all
from wardcast.sources.feeds import (
    FACT_FEEDS,
    ROW_INDEX,
    Feeds,
    get_salt_column,
    with_row_index,
)
from wardcast.sources.warehouse import Transaction, Table, TableReader, Warehouse

# One entry per batch for each run that processed its rows; ``read_batch_ledger`` sums them.
LOAD_LEDGER = Table("ops", "load_ledger", ("feed", "landed_at"))

# Possible load outcomes, in order of precedence. A row counts under the first that applies.
OUTCOMES = ("blocked", "unmatched", "late", "invalid", "inserted", "repeated")


def load_new_batches(
    feeds: Feeds,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    *,
    facts: Sequence[Fact] = FACTS,
    gated: bool = True,
) -> None:
    """Run the hourly load of batches landed since the last run, up to ``run_time`` if given."""
    feeds = feeds.landed_by(run_time, *FACT_FEEDS)
    with warehouse.change() as txn:
        load_batches(txn, read_new_rows(txn, feeds, facts), feeds, gated=gated)
    staging.register_views(warehouse, run_time or utc_now())


def read_batch_ledger(reader: TableReader) -> DataFrame:
    """Return each batch's row counts by outcome, summed over all runs that loaded part of it."""
    counts = [F.sum(name).alias(name) for name in ("received", *OUTCOMES)]
    by_batch = reader.read(LOAD_LEDGER).groupBy(*LOAD_LEDGER.key)
    return by_batch.agg(*counts, F.max("newest_inserted").alias("newest_inserted"))


def read_new_rows(
    txn: Transaction, feeds: Feeds, facts: Sequence[Fact]
) -> dict[Fact, DataFrame]:
    """Return the unprocessed rows for each fact, omitting facts that have none."""
    read_tasks = [
        partial(unread, txn, fact.table.name, with_row_index(feeds.read(fact.feed)))
        for fact in facts
    ]
    results = zip(facts, run_in_parallel(feeds.spark, read_tasks), strict=True)
    return {fact: df for fact, df in results if df is not None}


def load_batches(
    txn: Transaction,
    rows_by_fact: Mapping[Fact, DataFrame],
    dimensions: Feeds,
    *,
    gated: bool,
    one_batch_at: datetime | None = None,
) -> dict[Fact, DataFrame]:
    """Load unprocessed rows and return the keys inserted into each fact table.

    A gated load validates the batches first and records row counts by outcome in the ledger.
    The remainder of a partially loaded batch is validated separately, and is also blocked if an
    earlier part was. With ``one_batch_at``, all rows are treated as a single batch landed at that
    time but keep their own ``landed_at``.
    """
    if not rows_by_fact:
        return {}
    rows_by_feed = {fact.feed: df for fact, df in rows_by_fact.items()}
    with ExitStack() as cache_stack:

        def prepare_lookup() -> KeyLookup:
            stored_lookup = KeyLookup.maintained(txn, dimensions, rows_by_fact)
            return cache_stack.enter_context(
                stored_lookup.prepared_for(rows_by_fact.values())
            )

        gate_results_df, lookup, start_marks = run_in_parallel(
            txn.spark,
            [
                lambda: (
                    broadcast_if_small(
                        gate.validate_and_gate_batches(txn, rows_by_feed)
                    )
                    if gated
                    else None
                ),
                prepare_lookup,
                lambda: high_water.read_high_water_marks(txn),
            ],
        )

        def load_fact(fact: Fact) -> tuple[DataFrame, DataFrame | None]:
            feed_load = _FeedLoad(txn, fact, start_marks[fact.feed], one_batch_at)
            return feed_load.run(rows_by_fact[fact], lookup, gate_results_df)

        inserted_dfs, mark_dfs = zip(
            *run_in_parallel(
                txn.spark, [partial(load_fact, fact) for fact in rows_by_fact]
            )
        )
    if event_mark_dfs := [marks_df for marks_df in mark_dfs if marks_df is not None]:
        high_water.advance_marks(txn, union_all(event_mark_dfs))
    return dict(zip(rows_by_fact, inserted_dfs, strict=True))


@dataclass(frozen=True)
class _FeedLoad:
    """The load of a single feed. ``start`` is the feed's high-water mark before the load."""

    change: Transaction
    fact: Fact
    start: datetime
    one_batch_at: datetime | None

    def run(
        self, raw_df: DataFrame, lookup: KeyLookup, gate_results_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Write the facts and dead letters. Return the new facts and the batch marks, if any."""
        with cached(
            _with_may_load(lookup.resolve(raw_df), gate_results_df)
        ) as resolved_df:
            marks_df = self._record_marks(resolved_df) if self.fact.is_event else None
            classified_df = self._with_outcome(resolved_df, marks_df)

            def write_facts() -> DataFrame:
                accepted_df = classified_df.filter("outcome = 'accepted'").drop(
                    "outcome"
                )
                inserted_df = (
                    self._insert(accepted_df)
                    if self.fact.is_event
                    else self._upsert(accepted_df)
                )
                if gate_results_df is not None:
                    self._account(classified_df, inserted_df)
                return inserted_df

            quarantine = partial(
                self._quarantine, classified_df, raw_df.drop(ROW_INDEX).columns
            )
            return (
                run_in_parallel(self.change.spark, [write_facts, quarantine])[0],
                marks_df,
            )

    def _record_marks(self, df: DataFrame) -> DataFrame:
        if self.one_batch_at is not None:
            df = df.withColumn("landed_at", timestamp_lit(self.one_batch_at))
        can_advance_mark = col("may_load") & satisfies(self.fact.references)
        eligible_event_time = when(can_advance_mark, col(self.fact.event_time))
        marks_df = high_water.batch_marks(df, eligible_event_time, self.start)
        return high_water.record(self.change, self.fact.feed, marks_df)

    def _with_outcome(self, df: DataFrame, marks_df: DataFrame | None) -> DataFrame:
        is_late = lit(False)
        if marks_df is not None:
            if self.one_batch_at is None:
                df = high_water.with_high_water_marks(
                    df, broadcast_if_small(marks_df.drop("feed"))
                )
            else:
                df = df.withColumn("mark_before", timestamp_lit(self.start))
            is_late = col(self.fact.event_time) < high_water.cutoff()
        outcome = (
            when(~col("may_load"), "blocked")
            .when(violates(self.fact.references), "unmatched")
            .when(is_late, "late")
            .when(violates(self.fact.constraints), "invalid")
            .otherwise("accepted")
        )
        helper_columns = ("may_load", "mark_before", "mark_after", ROW_INDEX)
        return df.withColumn("outcome", outcome).drop(*helper_columns)

    def _insert(self, accepted_df: DataFrame) -> DataFrame:
        """Insert the first record received for each new key and return the inserted rows."""
        table = self.fact.table
        facts_df = self.fact.to_stored(accepted_df)
        batch_order = ["landed_at"] if self.one_batch_at is None else []
        # Older rows were rejected as late, so deduplication can skip facts before this time.
        earliest = self.start - high_water.GRACE_PERIOD
        return insert_first_per_key(
            self.change,
            table,
            facts_df,
            *batch_order,
            "ingest_seq",
            earliest=earliest,
            sort=False,
        )

    def _upsert(self, accepted_df: DataFrame) -> DataFrame:
        """Upsert the latest record per key and return new keys with their first ``landed_at``."""
        table = self.fact.table
        incoming_keys_df = accepted_df.groupBy(*table.key).agg(
            F.min("landed_at").alias("landed_at")
        )
        new_keys_df = filter_new_rows(self.change, table, incoming_keys_df)
        upsert_last_per_key(
            self.change,
            table,
            self.fact.to_stored(accepted_df),
            "ingest_seq",
            sort=False,
        )
        return new_keys_df

    def _quarantine(self, classified_df: DataFrame, columns: Sequence[str]) -> None:
        outcome, table = col("outcome"), self.fact.table
        unknown_id_reason = concat(
            lit("unknown_id: "), failing_columns(self.fact.references)
        )
        reason = (
            when(
                outcome == "blocked", "blocked_batch: the batch failed the quality gate"
            )
            .when(outcome == "late", dead_letters.LATE_REASON)
            .when(outcome == "unmatched", unknown_id_reason)
            .otherwise(
                concat(lit("bad_value: "), failing_columns(self.fact.constraints))
            )
        )
        is_blocked_or_late = outcome.isin("blocked", "late")
        source_table = when(is_blocked_or_late, table.name).otherwise(
            dead_letters.failed_write_source(table)
        )
        rejected_df = classified_df.filter(outcome != "accepted")
        to_dead_letters = partial(
            dead_letters.as_letters,
            columns=columns,
            source_table=source_table,
            reason=reason,
        )
        with split_repeats(rejected_df, ["ingest_seq"]) as (unique_df, duplicates_df):
            dead_letters_df = to_dead_letters(duplicates_df).union(
                to_dead_letters(unique_df, has_copies=False)
            )
            self.change.append(
                dead_letters.QUEUE, dead_letters_df, rebalance=False, sort=False
            )

    def _account(self, classified_df: DataFrame, inserted_df: DataFrame) -> None:
        outcomes_df = classified_df.selectExpr(
            "landed_at", "outcome", "NULL AS event_ts"
        ).union(inserted_df.selectExpr("landed_at", "'inserted'", self.fact.event_time))
        count_exprs = {
            outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES
        }
        count_exprs["repeated"] = (
            f"count_if(outcome = 'accepted') - {count_exprs['inserted']}"
        )
        ledger_df = outcomes_df.groupBy(
            lit(self.fact.feed).alias("feed"), "landed_at"
        ).agg(
            expr("count_if(outcome != 'inserted') AS received"),
            *[
                expr(f"{count_expr} AS {outcome}")
                for outcome, count_expr in count_exprs.items()
            ],
            F.max("event_ts").alias("newest_inserted"),
        )
        self.change.append(LOAD_LEDGER, ledger_df)


def _with_may_load(df: DataFrame, gate_results_df: DataFrame | None) -> DataFrame:
    if gate_results_df is None:
        return df.withColumn("may_load", lit(True))
    joined_df = salted_join(
        df, gate_results_df, ["landed_at"], "inner", spread_by=get_salt_column(df)
    )
    return joined_df.select(*df.columns, "may_load")
