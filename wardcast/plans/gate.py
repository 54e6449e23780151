"""Data quality gate. A batch is loaded only if it passes every rule in its feed's suite."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from wardcast.domain import DEPARTMENT_IDS, PSEUDONYM_PATTERN
from wardcast.operators.expectations import (
    at_least,
    between,
    in_set,
    matches,
    not_null,
    unique,
    validate,
)
from wardcast.session import union_all
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Transaction, Table, Warehouse

log = logging.getLogger(__name__)

VALIDATION_RESULTS = Table(
    "ops", "validation_results", ("feed", "landed_at", "column_name", "rule_name")
)

# Validation rules that each feed's batches must pass.
SUITES = {
    "admissions": (
        not_null("source_record_id"),
        unique("source_record_id"),
        not_null("admit_ts"),
        not_null("hospital_id"),
        in_set("department_id", DEPARTMENT_IDS),
        matches("icd10_code", r"^[A-Z][0-9]{2}"),
        matches("patient_pseudo_id", PSEUDONYM_PATTERN),
        between("los_hours", 0, 8760, may_fail=0.001),
    ),
    "er_visits": (
        not_null("source_record_id"),
        unique("source_record_id"),
        not_null("arrival_ts"),
        in_set("triage_level", (1, 2, 3, 4, 5)),
        between("wait_minutes", 0, 2880, may_fail=0.001),
        matches("patient_pseudo_id", PSEUDONYM_PATTERN),
    ),
    "utilization": (
        not_null("snapshot_ts"),
        not_null("hospital_id"),
        in_set("department_id", DEPARTMENT_IDS),
        between("beds_total", 1, 500),
        between("beds_occupied", 0, 500),
        at_least("beds_total", "beds_occupied", may_fail=0.01),
        between("staff_on_shift", 0, 200),
    ),
    "dispatches": (
        not_null("source_record_id"),
        unique("source_record_id"),
        not_null("dispatch_ts"),
        matches("zone", r"^Z[0-9]+\z"),
        in_set("priority", (1, 2, 3)),
        between("response_minutes", 0, 360, may_fail=0.001),
        between("temp_c", -40, 50),
        between("precip_mm", 0, 200),
    ),
}


@dataclass(frozen=True)
class ValidationReport:
    """A feed's validation results per batch and rule, and the pass/fail verdict per batch."""

    results: DataFrame
    verdicts: DataFrame
    batch_count: int
    blocked_count: int

    @property
    def passed(self) -> bool:
        """Whether all batches passed. An empty feed fails because it indicates a source outage."""
        return self.batch_count > 0 and self.blocked_count == 0


def validate_batches(
    txn: Transaction, dfs_by_feed: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate each batch of the given feeds, then write and return the results."""
    results = union_all(
        validate(df, SUITES[feed], by=["landed_at"]).withColumn("feed", lit(feed))
        for feed, df in dfs_by_feed.items()
    )
    return txn.append(VALIDATION_RESULTS, results)


def get_batch_verdicts(results: DataFrame) -> DataFrame:
    """Compute ``may_load`` per batch. A failed rule in one feed blocks the batch in all feeds."""
    return results.groupBy("landed_at").agg(bool_and("success").alias("may_load"))


def validate_and_gate_batches(
    txn: Transaction, dfs_by_feed: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate incoming rows and return batch verdicts based on both new and previous results."""
    if not txn.has(VALIDATION_RESULTS):
        return get_batch_verdicts(validate_batches(txn, dfs_by_feed))
    previous_failures = txn.read(VALIDATION_RESULTS).filter("NOT success")
    return get_batch_verdicts(
        validate_batches(txn, dfs_by_feed).unionByName(previous_failures)
    )


def validate_feed(feeds: Feeds, warehouse: Warehouse, feed: str) -> ValidationReport:
    """Run the quality gate on every batch of a feed without loading the data."""
    with warehouse.change() as txn:
        results = validate_batches(txn, {feed: feeds.read(feed)})
    verdicts = get_batch_verdicts(results)
    counts = verdicts.selectExpr("count(*)", "count_if(NOT may_load)").first()
    report = ValidationReport(results, verdicts, *counts)
    log.info(
        "%s %s the gate: %d of %d batches blocked",
        feed,
        "passed" if report.passed else "failed",
        report.blocked_count,
        report.batch_count,
    )
    return report
