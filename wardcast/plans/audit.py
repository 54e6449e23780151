"""Append-only audit log of writes to the sensitive dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from wardcast.functions.payloads import to_payload
from wardcast.sources.warehouse import Transaction, Table

AUDIT_LOG = Table(
    "ops", "audit_log", ("table_name", "row_pk", "occurred_at", "operation")
)


def audit_inserts(dimension: DataFrame, natural_key: str) -> DataFrame:
    """Build one audit entry per row of an insert-only dimension."""
    entry = _build_entry(
        "INSERT", "first_landed_at", None, to_payload(*dimension.columns)
    )
    return _explode_entries(dimension, natural_key, "first_landed_at", entry)


def audit_version_changes(versions: DataFrame, natural_key: str) -> DataFrame:
    """Build an INSERT entry for each SCD Type 2 version, and an UPDATE entry if it is closed."""
    immutable_cols = [
        column
        for column in versions.columns
        if column not in ("valid_to", "is_current")
    ]
    open_payload = to_payload(
        *immutable_cols, lit(None).alias("valid_to"), lit(True).alias("is_current")
    )
    closed_payload = to_payload(*immutable_cols, "valid_to", "is_current")
    return _explode_entries(
        versions,
        natural_key,
        "valid_from",
        _build_entry("INSERT", "valid_from", None, open_payload),
        _build_entry("UPDATE", "valid_to", open_payload, closed_payload),
    ).filter("occurred_at IS NOT NULL")


def record(
    transaction: Transaction, table: Table, entries: DataFrame, actor: str
) -> None:
    """Append a table's audit entries in the same transaction as the writes they describe."""
    audit_rows = entries.select(
        "row_pk",
        "occurred_at",
        "operation",
        "version_from",
        lit(table.name).alias("table_name"),
        lit(actor).alias("app_user"),
        "old_row",
        "new_row",
    )
    transaction.append(AUDIT_LOG, audit_rows)


def _build_entry(
    operation: str, time_col: str, old_row: Column | None, new_row: Column
) -> Column:
    return struct(
        col(time_col).alias("occurred_at"),
        lit(operation).alias("operation"),
        lit(old_row).cast("string").alias("old_row"),
        new_row.alias("new_row"),
    )


def _explode_entries(
    df: DataFrame, natural_key: str, valid_from_col: str, *entries: Column
) -> DataFrame:
    return df.select(
        col(natural_key).alias("row_pk"),
        col(valid_from_col).alias("version_from"),
        inline(array(*entries)),
    )
