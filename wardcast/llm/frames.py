"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_SALTED_KEYS = 1_000
ROWS_PER_SALT = 1_000
STRIPE_LENGTH = 8_192
ROW_KEY = ["id_hash", "text_hash"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(4 << 20))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def row_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated.

    Including the id keeps duplicate texts from forming a hot key.
    """
    hashes = xxhash64("doc_id"), xxhash64(text_or_empty("text"))
    return struct(*(value.alias(name) for name, value in zip(ROW_KEY, hashes)))


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + name in existing for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name.

    The struct is wrapped in ``explode`` to block predicate pushdown, so a downstream filter on one
    field reads the computed value instead of evaluating the struct again.
    """
    (name,) = unique_column_names(df, "record")
    struct_df = df.withColumn(name, explode(array(struct_col)))
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def skew_safe_join(
    df: DataFrame,
    key: Column,
    table: DataFrame,
    how: str = "left",
    spread: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table whose first column is a unique key, handling key skew.

    The table's other columns are added, replacing any of the same name. A table under the session's
    broadcast threshold is broadcast. Otherwise up to ``MAX_SALTED_KEYS`` of the most frequent keys
    are salted by ``spread`` (by default, the source partition id), and only those keys' table rows
    are replicated. ``counts`` optionally supplies precomputed (key, row count) pairs.
    """
    join_key, salt = unique_column_names(df, "key", "salt")
    value_cols = table.columns[1:]
    df = df.withColumn(join_key, key).drop(*value_cols)
    table = table.toDF(join_key, *value_cols)
    if _fits_broadcast(table):
        return df.join(broadcast(table), join_key, how).drop(join_key)

    counts = (
        df.groupBy(join_key).count()
        if counts is None
        else counts.toDF(join_key, "count")
    )
    num_salts = _salt_count_by_key(counts, join_key)
    salt_source = spark_partition_id() if spread is None else xxhash64(spread)
    df = df.withColumn(salt, pmod(salt_source, num_salts).cast("int"))
    table = table.withColumn(salt, explode(sequence(lit(0), num_salts - 1)))
    return df.join(table, [join_key, salt], how).drop(join_key, salt)


def _salt_count_by_key(counts: DataFrame, key: str) -> Column:
    """Return each key's salt count: a power of four that grows with its row count."""
    max_salts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = counts.filter(col("count") > ROWS_PER_SALT).select(
        xxhash64(key), "count"
    )
    tiers = defaultdict(list)
    for key_hash, count in hot_keys_df.orderBy(desc("count")).take(MAX_SALTED_KEYS):
        tiers[
            min(4 ** math.ceil(math.log(count / ROWS_PER_SALT, 4)), max_salts)
        ].append(f"{key_hash}L")
    num_salts = lit(1)
    for tier, hashes in tiers.items():
        num_salts = when(
            expr(f"xxhash64({key}) IN ({', '.join(hashes)})"), tier
        ).otherwise(num_salts)
    return num_salts


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting fixed-shape arrays.

    The arrays are shuffled in stripes, so no process ever holds more than one whole array.
    """

    def emit_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).astype(np.float32).ravel()
        for start in range(0, len(values), STRIPE_LENGTH):
            if (stripe := values[start : start + STRIPE_LENGTH]).any():
                yield pa.record_batch({"start": [start], "values": [stripe.tobytes()]})

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripe_sum = np.zeros(1)
        for batch in batches:
            for values in batch["values"].to_pylist():
                stripe_sum = stripe_sum + np.frombuffer(values, np.float32)
        yield pa.record_batch(
            {"start": batch["start"][:1], "values": [stripe_sum.tobytes()]}
        )

    schema = "start long, values binary"
    total = np.zeros(shape)
    sums_df = (
        df.mapInArrow(emit_stripes, schema)
        .groupBy("start")
        .applyInArrow(sum_stripes, schema)
    )
    for start, values in sums_df.collect():
        total.reshape(-1)[start : start + STRIPE_LENGTH] = np.frombuffer(values)
    return total
