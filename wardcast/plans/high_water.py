"""High-water marks: the latest event time received from each feed.

A row that trails the mark by more than the grace period is late. Merging it silently would change
metrics that are already published, so it is quarantined until it is explicitly replayed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from wardcast.domain import CALENDAR_START, GRACE_HOURS
from wardcast.functions.clock import add_hours, timestamp_lit
from wardcast.operators.joins import salted_join
from wardcast.operators.running import running_max
from wardcast.session import cached
from wardcast.sources.feeds import EVENT_FEEDS, ROW_INDEX, Feeds, get_salt_column
from wardcast.sources.warehouse import Transaction, Table, TableReader

HIGH_WATER_MARKS = Table("ops", "high_water_marks", ("feed",))
BATCH_HIGH_WATER_MARKS = Table("ops", "batch_marks", ("feed", "landed_at"))
HIGH_WATER_HISTORY = Table("ops", "high_water_history", ("feed", "landed_at"))

INITIAL_HIGH_WATER_MARK = CALENDAR_START
GRACE_PERIOD = timedelta(hours=GRACE_HOURS)


def read_high_water_marks(reader: TableReader) -> Mapping[str, datetime]:
    """Return each feed's high-water mark, defaulting to the initial mark if it has never loaded."""
    marks = (
        reader.read(HIGH_WATER_MARKS).select("feed", "high_water").collect()
        if reader.has(HIGH_WATER_MARKS)
        else []
    )
    return defaultdict(lambda: INITIAL_HIGH_WATER_MARK, marks)


def advance_marks(txn: Transaction, batch_marks_df: DataFrame) -> None:
    """Advance the stored marks to the maximum ``mark_after`` per ``feed``. Marks never decrease."""
    marks_df = batch_marks_df.selectExpr("feed", "mark_after AS high_water")
    if txn.has(HIGH_WATER_MARKS):
        marks_df = marks_df.unionByName(txn.read(HIGH_WATER_MARKS))
    txn.replace(
        HIGH_WATER_MARKS,
        marks_df.groupBy("feed").agg(F.max("high_water").alias("high_water")),
    )


def batch_marks(
    df: DataFrame,
    event_time: Column,
    start: datetime = INITIAL_HIGH_WATER_MARK,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``mark_before`` and ``mark_after`` per batch, as if batches loaded sequentially."""
    batch_keys = [*keys, "landed_at"]
    batch_max_df = df.groupBy(*batch_keys).agg(F.max(event_time).alias("newest"))
    running_max_df = running_max(
        batch_max_df, {"earlier": col("newest")}, "landed_at", keys=keys
    )
    mark_before = greatest("earlier", timestamp_lit(start))
    return running_max_df.select(
        *batch_keys,
        mark_before.alias("mark_before"),
        greatest(mark_before, "newest").alias("mark_after"),
    )


def record(txn: Transaction, feed: str, marks_df: DataFrame) -> DataFrame:
    """Append and return a feed's per-batch high-water marks, used to detect late rows."""
    return txn.append(BATCH_HIGH_WATER_MARKS, marks_df.withColumn("feed", lit(feed)))


def with_high_water_marks(df: DataFrame, marks_df: DataFrame) -> DataFrame:
    """Join each row to the high-water marks of its batch."""
    join_keys = [
        column
        for column in marks_df.columns
        if column not in ("mark_before", "mark_after")
    ]
    return salted_join(df, marks_df, join_keys, "inner", spread_by=get_salt_column(df))


def cutoff() -> Column:
    """Return the earliest event time that is not late for a row's batch."""
    return add_hours("mark_before", -GRACE_HOURS)


def record_high_water_history(txn: Transaction, feeds: Feeds) -> DataFrame:
    """Write and return each event feed's mark history, with per-batch row counts by lateness."""
    events_df = feeds.stacked(EVENT_FEEDS, "landed_at", ROW_INDEX)
    event_time = col("event_ts")
    mark = col("mark_before")
    with cached(batch_marks(events_df, event_time, keys=["feed"])) as marks_df:
        advance_marks(txn, marks_df)
        history_df = (
            with_high_water_marks(events_df, marks_df)
            .groupBy("feed", "landed_at", "mark_before", "mark_after")
            .agg(
                count_if(event_time >= mark).alias("fresh_rows"),
                count_if((event_time < mark) & (event_time >= cutoff())).alias(
                    "grace_rows"
                ),
                count_if(event_time < cutoff()).alias("late_rows"),
                count_if(event_time.isNull()).alias("undated_rows"),
            )
        )
        return txn.replace(HIGH_WATER_HISTORY, history_df)
