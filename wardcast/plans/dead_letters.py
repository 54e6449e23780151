"""Dead-letter queue (DLQ) of quarantined rows, with their payload and error reason.

``source_table`` determines how an entry is replayed. ``warehouse.<table>`` marks a failed write,
which the daily replay retries once. An unqualified table name marks a row that was deliberately
quarantined as late or blocked, which is replayed only on request.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    row_number,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from wardcast.domain import GRACE_HOURS
from wardcast.functions.clock import timestamp_lit
from wardcast.functions.payloads import (
    has_field,
    parse_object,
    get_text_field,
    to_payload,
    get_typed_field,
)
from wardcast.operators.constraints import failing_columns, satisfies, violates
from wardcast.operators.merge import insert_new, get_affected_months
from wardcast.plans.dimensions import Dimension
from wardcast.plans.facts import Fact
from wardcast.plans.privacy import SENSITIVE_COLUMNS
from wardcast.session import union_all
from wardcast.sources.feeds import EVENT_FEEDS, EVENT_TIME, SCHEMAS, Feeds
from wardcast.sources.warehouse import Transaction, Table

QUEUE = Table(
    "ops", "dead_letter_queue", ("source_table", "dlq_id", "failed_at"), "failed_at"
)

PENDING = "pending"
SUCCEEDED = "succeeded"
FAILED_AGAIN = "failed_again"
LATE_ARRIVAL = "late_arrival"
LATE_REASON = f"{LATE_ARRIVAL}: over {GRACE_HOURS} hours behind the high-water mark"
NIL_BATCH_ID = "00000000-0000-0000-0000-000000000000"
MAX_REASON_CHARACTERS = 2000
PAGE_SIZE = 1000


def failed_write_source(table: Table) -> str:
    """Return the ``source_table`` value for failed writes, which the daily replay retries."""
    return f"{table.layer}.{table.name}"


def as_letters(
    rows: DataFrame,
    columns: Sequence[str],
    source_table: Column | str,
    reason: Column | str,
    *,
    has_copies: bool = True,
) -> DataFrame:
    """Convert feed rows to deduplicated, pending DLQ entries.

    The entry id is the row's ``ingest_seq``. The payload contains the given columns, excluding any
    that could identify a patient. Pass ``has_copies=False`` to skip the deduplication shuffle when
    the rows are known to be unique.
    """
    payload_cols = [column for column in columns if column not in SENSITIVE_COLUMNS]
    entries = rows.select(
        *payload_cols, lit(source_table).alias("_source"), lit(reason).alias("_reason")
    )
    deduplicated = entries.distinct() if has_copies else entries
    batch_id = col("batch_id") if "batch_id" in columns else lit(None)
    return deduplicated.select(
        col("ingest_seq").alias("dlq_id"),
        col("_source").alias("source_table"),
        coalesce(batch_id, lit(NIL_BATCH_ID)).alias("batch_id"),
        to_payload(*payload_cols).alias("payload"),
        substring("_reason", 1, MAX_REASON_CHARACTERS).alias("error_reason"),
        col("landed_at").alias("failed_at"),
        lit(None).cast("timestamp_ntz").alias("replayed_at"),
        lit(PENDING).alias("replay_status"),
    )


def quarantine_invalid_rows(
    txn: Transaction, feeds: Feeds, targets: Sequence[Fact | Dimension]
) -> dict[str, DataFrame]:
    """Quarantine rows that violate their table's constraints and return the valid rows by feed."""
    entry_dfs, valid_by_feed = [], {}
    for target in targets:
        rows = feeds.read(target.feed)
        constraints = target.constraints
        invalid = rows.filter(violates(constraints))
        reason = failing_columns(constraints)
        entry_dfs.append(
            as_letters(invalid, rows.columns, failed_write_source(target.table), reason)
        )
        valid_by_feed[target.feed] = rows.filter(satisfies(constraints))
    insert_new(txn, QUEUE, union_all(entry_dfs))
    return valid_by_feed


def pending(entries: DataFrame, source_table: str) -> DataFrame:
    """Return a source table's entries that have not been replayed yet."""
    is_pending = col("replay_status") == PENDING
    return entries.filter(is_pending & (col("source_table") == source_table))


def get_pending_late_entries(entries: DataFrame, table: Table) -> DataFrame:
    """Return a table's pending entries that were quarantined only for arriving late."""
    return pending(entries, table.name).filter(
        col("error_reason").startswith(LATE_ARRIVAL)
    )


def decode(entries: DataFrame, feed: str) -> DataFrame:
    """Parse entries into feed rows, prefixed with the DLQ key columns and an ``is_readable`` flag.

    Ingestion metadata and the batch id come from the entry rather than its payload. Missing fields
    are null and extra fields are ignored. An entry is unreadable if any field fails type conversion.
    """
    metadata_cols = {
        "ingest_seq": "dlq_id",
        "landed_at": "failed_at",
        "batch_id": "batch_id",
    }
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[feed])
        if field.name not in metadata_cols
    ]
    document = col("_document")
    parsed = parse_object("payload", [field.name for field in fields])
    rows = entries.withColumn("_document", parsed).select(
        *QUEUE.key,
        document,
        *[col(source).alias(name) for name, source in metadata_cols.items()],
        *[
            get_typed_field(document, field.name, field.dataType).alias(field.name)
            for field in fields
        ],
    )
    is_readable = document.isNotNull()
    for field in fields:
        is_readable &= col(field.name).isNotNull() | ~has_field(document, field.name)
    return rows.withColumn("_document", is_readable).withColumnRenamed(
        "_document", "is_readable"
    )


def update_replay_status(
    txn: Transaction, outcomes: DataFrame, replayed_at: datetime, queue: Table = QUEUE
) -> None:
    """Update the replay status and time of only the entries matching ``outcomes`` on the DLQ key."""
    months = get_affected_months(queue, outcomes)
    if not months:
        return
    existing = txn.read(queue, months)
    updates = outcomes.select(*queue.key, col("replay_status").alias("_outcome"))
    has_update = col("_outcome").isNotNull()
    merged = existing.join(updates, list(queue.key), "left").withColumns(
        {
            "replay_status": coalesce("_outcome", "replay_status"),
            "replayed_at": when(has_update, timestamp_lit(replayed_at)).otherwise(
                col("replayed_at")
            ),
        }
    )
    txn.replace(queue, merged.select(*existing.columns), months)


def get_next_page(entries: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the oldest pending entries per source table, with their identifying fields.

    Each task keeps only its local top N before the shuffle, and only the returned page is decoded.
    """
    oldest_first = Window.partitionBy("source_table").orderBy("failed_at", "dlq_id")
    event_times = [get_text_field("payload", EVENT_TIME[feed]) for feed in EVENT_FEEDS]
    return (
        entries.filter(col("replay_status") == PENDING)
        .withColumn("queue_position", row_number().over(oldest_first))
        .filter(col("queue_position") <= page_size)
        .select(
            "dlq_id",
            "source_table",
            "queue_position",
            "failed_at",
            get_text_field("payload", "source_record_id").alias("source_record_id"),
            get_text_field("payload", "hospital_id").alias("hospital_id"),
            coalesce(*event_times).alias("event_time_text"),
        )
    )


def summarise_backlog(entries: DataFrame) -> DataFrame:
    """Aggregate unresolved entries by table, replay status, error type and source hospital."""
    return (
        entries.filter(~col("replay_status").eqNullSafe(SUCCEEDED))
        .groupBy(
            regexp_replace("source_table", r"^warehouse\.", "").alias("fact_table"),
            "replay_status",
            substring_index("error_reason", ":", 1).alias("error_kind"),
            get_text_field("payload", "hospital_id").alias("hospital_id"),
        )
        .agg(
            count("*").alias("entry_count"),
            count_distinct("batch_id").alias("batch_count"),
            F.min("failed_at").alias("oldest_failed_at"),
            F.max("failed_at").alias("newest_failed_at"),
        )
    )
