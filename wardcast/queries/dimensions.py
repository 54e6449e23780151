"""Queries for the dimension tables, their history and their audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardcast.operators.history import build_change_log
from wardcast.plans import dashboards, dimensions
from wardcast.plans.audit import AUDIT_LOG
from wardcast.plans.dimensions import DIAGNOSES, HOSPITALS, PATIENTS, STAFF
from wardcast.queries.context import (
    FIRST_DIMENSION_RUN,
    create_warehouse,
    run_initial_and_incremental,
)
from wardcast.session import create_literal_df, union_all
from wardcast.sources.feeds import Feeds
from wardcast.sources.warehouse import Transaction, TableReader


def daily_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension row counts after an initial run, a full run and a rerun of the daily job."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_counts = []
    for run_number, run_time in enumerate((FIRST_DIMENSION_RUN, None, None), start=1):
        dimensions.refresh_dimensions(feeds, warehouse, run_time)
        run_counts.append(
            _build_dimension_count_rows(warehouse).withColumn(
                "run_number", lit(run_number)
            )
        )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("row_count", "current_count", "audit_count")
    ]
    return union_all(run_counts).groupBy("run_number", "dimension_name").agg(*agg_exprs)


def _build_dimension_count_rows(tables: TableReader) -> DataFrame:
    """Build rows that sum to each dimension's counts, with zero rows so empty dimensions appear."""
    dim_tables = [
        dimensions.DIM_DEPARTMENT,
        *(dim.table for dim in dimensions.FED_DIMENSIONS),
    ]
    schema = "dimension_name string, row_count int, current_count int, audit_count int"
    count_rows = create_literal_df(
        tables.spark, [(table.name, 0, 0, 0) for table in dim_tables], schema
    )
    for table in filter(tables.has, dim_tables):
        rows = tables.read(table)
        current_expr = "int(is_current)" if "is_current" in rows.columns else "1"
        count_rows = count_rows.union(
            rows.selectExpr(f"'{table.name}'", "1", current_expr, "0")
        )
    return count_rows.union(
        tables.read(AUDIT_LOG).selectExpr("table_name", "0", "0", "1")
    )


def hour_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with emergency arrivals per hour."""
    with create_warehouse(spark).change() as txn:
        calendar = dimensions.refresh_calendar(txn)
    return dashboards.arrivals_by_calendar_hour(
        calendar, Feeds(spark, data_dir).read("er_visits")
    )


def reference_lists_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the department and diagnosis reference tables and return the diagnoses."""

    def refresh(txn: Transaction, feeds: Feeds) -> None:
        dimensions.refresh_departments(txn)
        dimensions.refresh_diagnoses(txn, feeds)

    warehouse = run_initial_and_incremental(
        Feeds(spark, data_dir), DIAGNOSES.feed, FIRST_DIMENSION_RUN, refresh
    )
    return warehouse.read(DIAGNOSES.table)


def patient_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient dimension, which holds each patient's first valid registration."""
    feeds = Feeds(spark, data_dir)
    refresh = dimensions.refresh_patients
    return run_initial_and_incremental(
        feeds, PATIENTS.feed, FIRST_DIMENSION_RUN, refresh
    ).read(PATIENTS.table)


def patient_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient dimension's audit log, with each write's actor and inserted row."""
    feeds = Feeds(spark, data_dir)
    refresh = dimensions.refresh_patients
    return run_initial_and_incremental(
        feeds, PATIENTS.feed, FIRST_DIMENSION_RUN, refresh
    ).read(AUDIT_LOG)


def hospital_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 hospital history, with each version's validity period."""
    feeds = Feeds(spark, data_dir)
    refresh = dimensions.refresh_hospitals
    return run_initial_and_incremental(
        feeds, HOSPITALS.feed, FIRST_DIMENSION_RUN, refresh
    ).read(HOSPITALS.table)


def staff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 staff history, with each version's validity period."""
    feeds = Feeds(spark, data_dir)
    refresh = dimensions.refresh_staff
    return run_initial_and_incremental(
        feeds, STAFF.feed, FIRST_DIMENSION_RUN, refresh
    ).read(STAFF.table)


def staff_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff dimension's audit log, with each write's actor and before/after values."""
    feeds = Feeds(spark, data_dir)
    refresh = dimensions.refresh_staff
    return run_initial_and_incremental(
        feeds, STAFF.feed, FIRST_DIMENSION_RUN, refresh
    ).read(AUDIT_LOG)


def roster_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff added, updated or removed between consecutive roster snapshots."""
    rosters = Feeds(spark, data_dir).read(STAFF.feed).filter("staff_id IS NOT NULL")
    return build_change_log(rosters, STAFF.natural_id, STAFF.attributes)
