"""Run streaming jobs over a Parquet file source with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardcast.session import new_scratch_path
from wardcast.sources.feeds import COMBINED_FEED, SCHEMAS, build_combined_schema
from wardcast.sources.files import PARQUET_CODEC
from wardcast.sources.warehouse import Transaction, ConcurrentWriteError, Warehouse

# Maximum attempts per micro-batch when its commit conflicts with concurrent writes.
_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over a single feed or the combined fact feed.

    ``transform`` applies any stateful operations, and ``store`` writes each micro-batch. Files
    must arrive ordered by the ``arrives_by`` column, and rows with equal values must arrive together.
    """

    name: str
    feed: str
    arrives_by: str
    store: Callable[[Transaction, DataFrame], object]
    transform: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def schema(self) -> StructType:
        return (
            build_combined_schema()
            if self.feed == COMBINED_FEED
            else StructType.fromDDL(SCHEMAS[self.feed])
        )


def start(
    job: StreamJob,
    inbox: str,
    warehouse: Warehouse,
    batch_bytes: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Start or resume a job. Extra keyword arguments are passed to ``writeStream.trigger``.

    ``batch_bytes`` splits a backlog into micro-batches of roughly that size. Splits fall on file
    boundaries, so use it only when the input files were written sequentially.

    The batch ID is committed atomically with the batch's writes. On restart, Spark replays the
    in-flight batch, and the stored ID shows whether it was already committed.
    """
    bookmark_name = f"stream_{job.name}"

    def commit_batch(
        batch_df: DataFrame, batch_id: int, attempts_left: int = _MAX_ATTEMPTS
    ) -> None:
        try:
            with warehouse.change() as txn:
                if txn.bookmark(bookmark_name) == batch_id:
                    # Stateful operators commit their state only after the whole batch is consumed.
                    batch_df.write.format("noop").mode("append").save()
                else:
                    job.store(txn, batch_df)
                    txn.set_bookmark(bookmark_name, batch_id)
        except ConcurrentWriteError:
            if attempts_left == 1:
                raise
            commit_batch(batch_df, batch_id, attempts_left - 1)

    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    stream_df = (
        warehouse.spark.readStream.schema(job.schema).options(**options).parquet(inbox)
    )
    writer = (
        job.transform(stream_df)
        .writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", warehouse.folder.path(f"_streams/{job.name}"))
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def run_available_now(job: StreamJob, inbox: str, warehouse: Warehouse) -> None:
    """Process the files that have arrived since the job last ran, then stop."""
    start(job, inbox, warehouse, availableNow=True).awaitTermination()


def replay(
    job: StreamJob, df: DataFrame, warehouse: Warehouse, num_batches: int = 3
) -> None:
    """Replay historical data through a job in ordered batches, restarting the job for each one."""
    inbox = new_scratch_path(warehouse.spark, f"{job.name}-inbox")
    order_col = col(job.arrives_by)
    data_type = df.schema[job.arrives_by].dataType
    quantiles = [n / num_batches for n in range(num_batches)]
    bounds = df.agg(
        percentile_approx(order_col, quantiles, 1000).cast("array<string>")
    ).first()[0]
    for lower, upper in pairwise([None, *(bounds or [])[1:], None]):
        batch_df = df
        if lower is not None:
            batch_df = batch_df.filter(order_col >= lit(lower).cast(data_type))
        if upper is not None:
            batch_df = batch_df.filter(order_col < lit(upper).cast(data_type))
        batch_df.write.mode("append").parquet(inbox, compression=PARQUET_CODEC)
        run_available_now(job, inbox, warehouse)
