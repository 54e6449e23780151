"""Keyed inserts, upserts and deletes. Only the affected month partitions are read or rewritten."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.functions.clock import timestamp_lit, month_start, since
from wardcast.operators.dedupe import first_per_key, last_per_key
from wardcast.operators.joins import salted_join
from wardcast.operators.key_filter import split_by_keys, split_repeats
from wardcast.session import cached, union_all
from wardcast.sources.feeds import get_salt_column
from wardcast.sources.warehouse import Transaction, Table, TableReader

# Lookback window before a consumer's bookmark, to catch rows that were still being written.
OVERLAP = timedelta(hours=2)


def unread(change: Transaction, consumer: str, feed: DataFrame) -> DataFrame | None:
    """Return the rows that the consumer has not processed, or None if it is up to date.

    This includes the rest of a batch that was read while still landing: any row beyond the highest
    ``ingest_seq`` seen, and any unprocessed row that landed within the lookback window. Bookmarks
    are committed with the transaction, so a failed job reads the same rows again.
    """
    offset_key = f"{consumer}/ingest_seq"
    seen_table = Table("ops", f"{consumer}_seen", ("ingest_seq",))
    bookmark = change.bookmark(consumer)
    new_rows = feed
    seen_dfs = []
    watermark = None if bookmark is None else datetime.fromisoformat(bookmark)
    if watermark is not None:
        new_rows = after_watermark = feed.filter(
            col("landed_at") > timestamp_lit(watermark)
        )
    if change.has(seen_table):
        seen_dfs = [change.read(seen_table)]
        is_after_offset = col("ingest_seq") > change.bookmark(offset_key)
        recent = feed.filter(
            since("landed_at", _overlap_start(watermark)) | is_after_offset
        )
        new_rows = salted_join(
            recent,
            *seen_dfs,
            seen_table.key,
            "left_anti",
            spread_by=get_salt_column(feed),
        )

    bounds = new_rows.agg(F.min("landed_at"), F.max("landed_at"), F.max("ingest_seq"))
    min_ts, max_ts, max_seq = bounds.first()
    if max_ts is None:
        # Let the first run proceed on empty input, so that it still creates its tables.
        return feed if watermark is None else None
    if seen_dfs:
        new_rows = (
            after_watermark if min_ts > watermark else new_rows.select(*feed.columns)
        )
        max_ts = max(max_ts, watermark)
        max_seq = max(max_seq, change.bookmark(offset_key))
    change.set_bookmark(consumer, max_ts.isoformat())
    change.set_bookmark(offset_key, max_seq)
    all_seen = union_all([new_rows.select("ingest_seq", "landed_at"), *seen_dfs])
    change.replace(
        seen_table,
        all_seen.filter(since("landed_at", _overlap_start(max_ts))).distinct(),
    )
    return new_rows


def _overlap_start(watermark: datetime) -> datetime:
    return watermark - min(OVERLAP, watermark - datetime.min)


def get_affected_months(table: Table, rows: DataFrame) -> list[str] | None:
    """Return the month partitions the rows belong to, or None if the table is unpartitioned."""
    if table.month_of is None:
        return None
    months = rows.select(month_start(table.month_of).alias("month")).distinct()
    return [month for (month,) in months.selectExpr("CAST(month AS STRING)").collect()]


def filter_new_rows(
    reader: TableReader,
    table: Table,
    rows: DataFrame,
    earliest: datetime | None = None,
    *,
    scattered: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in the table, reading only keys in the same time range.

    Pass ``earliest``, a lower bound on the rows' timestamps, to skip the scan for that range.
    Set ``scattered`` for a few rows spanning a long range: an extra pass prunes nearly all existing
    keys before the shuffle. This requires the key types to match the table's.
    """
    if not reader.has(table):
        return rows
    existing = _read_candidate_rows(reader, table, rows, earliest)
    if scattered:
        _, existing = split_by_keys(existing, rows, table.key)
    return rows.join(existing, list(table.key), "left_anti").select(*rows.columns)


def _read_candidate_rows(
    reader: TableReader, table: Table, rows: DataFrame, earliest: datetime | None
) -> DataFrame:
    if earliest is None and table.month_of in table.key:
        return _read_matching_time_range(reader, table, rows)
    return reader.read_since(table, earliest)


def _read_matching_time_range(
    reader: TableReader, table: Table, rows: DataFrame
) -> DataFrame:
    month_bounds = (
        rows.groupBy(month_start(table.month_of).alias("month"))
        .agg(F.min(table.month_of).alias("first"), F.max(table.month_of).alias("last"))
        .collect()
    )
    existing = reader.read(table, [row.month.isoformat() for row in month_bounds])
    if not month_bounds:
        return existing
    start = min(row.first for row in month_bounds)
    end = max(row.last for row in month_bounds)
    return existing.filter(
        col(table.month_of).between(timestamp_lit(start), timestamp_lit(end))
    )


def insert_new(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    earliest: datetime | None = None,
    *,
    scattered: bool = False,
) -> DataFrame:
    """Append and return the rows whose key is not in the table. Expects one row per key."""
    return change.append(
        table, filter_new_rows(change, table, rows, earliest, scattered=scattered)
    )


def insert_first_per_key(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    *order_by: str,
    earliest: datetime | None = None,
    keep_order: bool = True,
    sort: bool = True,
) -> DataFrame:
    """Append and return the first row by ``order_by`` for each key that is not in the table.

    Only possible duplicates are shuffled. Other rows are written from their current partitions.
    If ``keep_order`` is false, the ``order_by`` columns are dropped before writing. ``sort``
    controls whether the output files are sorted by time.
    """
    existing_dfs = (
        [_read_candidate_rows(change, table, rows, earliest)]
        if change.has(table)
        else []
    )
    with split_repeats(rows, table.key, *existing_dfs) as (
        unique_rows,
        possible_duplicates,
    ):
        deduplicated = first_per_key(
            possible_duplicates, table.key, *order_by, packed=True
        )
        if existing_dfs:
            deduplicated = deduplicated.join(
                *existing_dfs, list(table.key), "left_anti"
            )
        new_rows = deduplicated.unionByName(unique_rows)
        new_rows = new_rows if keep_order else new_rows.drop(*order_by)
        return change.append(table, new_rows, rebalance=False, sort=sort)


def upsert_last_per_key(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    *order_by: str,
    sort: bool = True,
) -> None:
    """Keep each key's last existing or new row by ``order_by``, shuffling only likely duplicates."""
    months = None
    if change.has(table):
        months = get_affected_months(table, rows)
        rows = rows.unionByName(change.read(table, months))
    with split_repeats(rows, table.key) as (unique_rows, possible_duplicates):
        deduplicated = last_per_key(
            possible_duplicates, table.key, *order_by, packed=True
        )
        change.replace(
            table,
            deduplicated.unionByName(unique_rows),
            months,
            rebalance=False,
            sort=sort,
        )


def upsert(change: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Upsert by key and return all rows of the affected partitions. Expects one row per key."""
    if not change.has(table):
        return change.append(table, rows)
    with cached(rows):
        months = get_affected_months(table, rows)
        unchanged = change.read(table, months).join(rows, list(table.key), "left_anti")
        return change.replace(table, rows.unionByName(unchanged), months)


def merge(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge rows into the table. ``combine`` reduces existing and new rows to at most one per key."""
    months = None
    if change.has(table):
        months = get_affected_months(table, rows)
        rows = rows.unionByName(change.read(table, months))
    change.replace(table, combine(rows), months)


def delete_matching(
    change: Transaction, table: Table, to_delete: DataFrame
) -> DataFrame:
    """Delete and return the rows that match a row of ``to_delete`` on all of its columns."""

    def join_deletes(existing: DataFrame, how: str) -> DataFrame:
        joined = salted_join(
            existing, to_delete, to_delete.columns, how, spread_by=table.key[-1]
        )
        return joined.select(*existing.columns)

    months = get_affected_months(table, join_deletes(change.read(table), "left_semi"))
    affected = change.read(table, months)
    if months is None or months:
        change.replace(table, join_deletes(affected, "left_anti"), months)
    return join_deletes(affected, "left_semi")
