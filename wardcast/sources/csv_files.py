"""Read and write RFC 4180 CSV files, with lossless round trips for strings and timestamps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV is not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Write CSV to a new directory. Nulls become empty fields, and empty strings are quoted."""
    df.write.options(
        **_CSV_OPTIONS,
        **(_FAST_GZIP_OPTIONS if gzip else {}),
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or a malformed value."""
    # Unquoted empty fields are null regardless of nullValue. A sentinel that never occurs in the
    # data prevents quoted empty strings from also being parsed as null.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel)
        .options(enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
