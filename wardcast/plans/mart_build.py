"""The daily mart job: build and write the five marts, then run data quality tests."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardcast.functions.clock import timestamp_lit
from wardcast.operators.expectations import between, not_null, unique_key, validate
from wardcast.plans import mart_refresh, marts
from wardcast.plans.marts import Marts, StoredMarts
from wardcast.plans.staging import Staging
from wardcast.session import run_in_parallel, union_all
from wardcast.sources.warehouse import Transaction, Table, Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS = Table("ops", "data_test_results", ("tested_at", "model", "test_name"))


def build_marts(
    staging: Staging,
    predictions_df: DataFrame | None,
    warehouse: Warehouse,
    run_time: datetime,
    full_refresh: bool = False,
) -> list[str]:
    """Run the daily build and return one message per failed test. Failures don't roll it back.

    A full refresh also picks up changes older than the lookback, e.g. after a replay or a rollback.
    """
    with warehouse.change() as txn:
        if full_refresh:
            for mart in marts.MARTS:
                txn.drop(mart)
        store_marts(txn, staging, predictions_df)
    stored_marts = StoredMarts(warehouse)
    with warehouse.change() as txn:
        test_run_df = run_data_tests(staging, stored_marts).withColumn(
            "tested_at", timestamp_lit(run_time)
        )
        results_df = txn.append(TEST_RESULTS, test_run_df)
    failures = [
        f"{test.model}: {test.test_name} failed for {test.failures} of {test.row_count} rows"
        for test in results_df.filter("NOT passed").collect()
    ]
    if stored_marts.occupancy().isEmpty():
        failures.append(f"{marts.OCCUPANCY.name}: the mart is empty")
    for failure in failures:
        log.warning(failure)
    return failures


def store_marts(
    txn: Transaction, staging: Staging, predictions_df: DataFrame | None = None
) -> None:
    """Upsert the hourly marts and overwrite the others.

    The forecast mart depends on the occupancy mart, and is skipped if no predictions are given.
    """

    def refresh_occupancy_and_forecasts() -> None:
        mart_refresh.refresh_occupancy(txn, staging)
        if predictions_df is not None:
            comparison_df = marts.forecast_vs_actual(
                txn.read(marts.OCCUPANCY), predictions_df
            )
            txn.replace(marts.FORECAST_VS_ACTUAL, comparison_df)

    run_in_parallel(
        txn.spark,
        [refresh_occupancy_and_forecasts, lambda: store_event_marts(txn, staging)],
    )


def store_hourly_marts(txn: Transaction, staging: Staging) -> None:
    """Refresh the three hourly marts used for model training."""
    refresh_fns = (
        mart_refresh.refresh_occupancy,
        mart_refresh.refresh_er_waits,
        mart_refresh.refresh_zone_hours,
    )
    run_in_parallel(
        txn.spark, [partial(refresh_fn, txn, staging) for refresh_fn in refresh_fns]
    )


def store_event_marts(txn: Transaction, staging: Staging) -> None:
    """Refresh the ER visit, ambulance call and admission marts."""

    def rebuild_admissions() -> None:
        monthly_df = marts.admissions_by_diagnosis(staging.stays(), staging.diagnoses())
        txn.replace(marts.ADMISSIONS_BY_DIAGNOSIS, monthly_df)

    run_in_parallel(
        txn.spark,
        [
            lambda: mart_refresh.refresh_er_waits(txn, staging),
            lambda: mart_refresh.refresh_zone_hours(txn, staging),
            rebuild_admissions,
        ],
    )


def run_data_tests(staging: Staging, built_marts: Marts) -> DataFrame:
    """Return one row per model and test, with the number of failing rows."""
    suites = {
        "stage_admissions": (
            staging.stays(),
            [not_null("source_record_id"), between("los_hours", 0, 8760)],
        ),
        "visits": (
            staging.visits(),
            [
                not_null("triage_level"),
                between("triage_level", 1, 5),
                not_null("wait_minutes"),
            ],
        ),
        marts.OCCUPANCY.name: (
            built_marts.occupancy(),
            [
                not_null("beds_occupied"),
                not_null("occupancy_rate"),
                between("occupancy_rate", 0, 1),
                unique_key(*marts.OCCUPANCY.key),
            ],
        ),
        marts.ER_WAITS.name: (built_marts.er_waits(), [not_null("avg_wait_minutes")]),
        marts.ZONE_HOURS.name: (built_marts.zone_hours(), [not_null("dispatch_count")]),
    }
    return union_all(
        validate(df, rules).selectExpr(
            f"'{model}' AS model",
            "concat(column_name, '_', rule_name) AS test_name",
            "row_count",
            "unexpected AS failures",
            "success AS passed",
        )
        for model, (df, rules) in suites.items()
    )
