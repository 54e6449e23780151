"""Input tables, and intermediate ones in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, and tells the planner its true size.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardcast.session import new_scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, on any filesystem Spark supports."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def materialise_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table and read it back. The files are kept, as results depend on them."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materialises DataFrames in a temporary directory, deleted on exit."""
    temp_dir = new_scratch_path(spark, label)
    table_ids = itertools.count()
    try:
        yield lambda df: _write_and_read(df, f"{temp_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the option is already set."""
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)
