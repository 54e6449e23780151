"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails midway, and breaks concurrent readers.
Instead, every write goes to a new directory, and a job commits by adding a small numbered manifest
to ``_versions`` that lists each table's current directories. Until that manifest exists, readers
and restarted jobs see the previous version. This module never deletes table data.
"""

from __future__ import annotations

import json
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.functions.clock import month_start, since
from wardcast.sources.files import PARQUET_CODEC, Folder

# A task that writes more month partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 24

_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITION_COLUMN = "event_month"
_UNPARTITIONED = ""
_BOOKMARK_PREFIX = "bookmarks/"


@dataclass(frozen=True)
class Table:
    """A table's layer, name, primary key and optional time column for monthly partitioning."""

    layer: str
    name: str
    key: tuple[str, ...]
    month_of: str | None = None

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same table first. This transaction was not committed; retry it."""


class TableReader(ABC):
    """Read access to a warehouse. Month partitions are keyed by first day, e.g. ``2026-01-01``."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _listing(self) -> dict:
        """Return the manifest: table definitions, schemas, partition directories and bookmarks."""

    def tables(self) -> list[Table]:
        manifest = self._listing()
        definitions = [
            manifest[path]["table"]
            for path in manifest
            if not path.startswith(_BOOKMARK_PREFIX)
        ]
        return [
            Table(layer, name, tuple(key), ts_col)
            for layer, name, key, ts_col in definitions
        ]

    def has(self, table: Table) -> bool:
        return table.path in self._listing()

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the table's directories by month partition; empty before the first write."""
        return self._listing().get(table.path, {}).get("folders", {})

    def read(self, table: Table, months: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given month partitions, unaffected by later writes."""
        entry = self._listing().get(table.path)
        if entry is None:
            raise LookupError(f"{self.folder.location} has no table {table.path}")
        partitions = {
            month: dirs
            for month, dirs in entry["folders"].items()
            if months is None or month in months
        }
        return self._scan(StructType.fromJson(entry["schema"]), partitions)

    def read_since(self, table: Table, start: datetime | None) -> DataFrame:
        """Read rows at or after ``start``, if given. Earlier partitions are pruned up front."""
        if start is None:
            return self.read(table)
        first_month = start.date().replace(day=1).isoformat()
        months = [month for month in self.folders(table) if month >= first_month]
        return self.read(table, months).filter(since(table.month_of, start))

    def bookmark(self, name: str) -> str | int | None:
        """Return the input position that the named consumer recorded in its last transaction."""
        return self._listing().get(_BOOKMARK_PREFIX + name)

    def _scan(self, schema: StructType, partitions: dict[str, list[str]]) -> DataFrame:
        paths = [
            self.folder.path(name) for dirs in partitions.values() for name in dirs
        ]
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(TableReader):
    """Staged writes that are visible only to this transaction until committed atomically.

    Multiple threads may write to the same transaction concurrently.
    """

    def __init__(self, spark: SparkSession, folder: Folder, base: dict):
        super().__init__(spark, folder)
        self.base = base
        self.updates: dict = {}
        self._lock = threading.Lock()

    def _listing(self) -> dict:
        return self.applied_to(self.base)

    def applied_to(self, manifest: dict) -> dict:
        """Return a copy of the manifest with this transaction's updates applied."""
        merged = manifest | self.updates
        return {name: entry for name, entry in merged.items() if entry is not None}

    def append(
        self, table: Table, df: DataFrame, *, rebalance: bool = True, sort: bool = True
    ) -> DataFrame:
        """Append rows to a table and return a DataFrame that reads the written files."""
        return self.replace(table, df, months=(), rebalance=rebalance, sort=sort)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        months: Collection[str] | None = None,
        *,
        rebalance: bool = True,
        sort: bool = True,
    ) -> DataFrame:
        """Overwrite the table or the given month partitions, and read back the written rows.

        ``rebalance=False`` skips the shuffle, so each task writes one file per month it contains.
        Use it for data that retains its partitioning from a feed or table scan. ``sort=False``
        also preserves row order, which avoids spilling on large partitions.
        """
        if months is not None:
            self._require_same_columns(table, df)
        new_partitions = self._write(table, df, rebalance, sort)
        with self._lock:
            partitions = {
                month: dirs
                for month, dirs in self.folders(table).items()
                if months is not None and month not in months
            }
            for month, dirs in new_partitions.items():
                partitions[month] = partitions.get(month, []) + dirs
            self.updates[table.path] = {
                "table": astuple(table),
                "schema": df.schema.jsonValue(),
                "folders": partitions,
            }
        return self._scan(df.schema, new_partitions)

    def drop(self, table: Table) -> None:
        """Remove a table from the manifest, keeping its data files. The next write recreates it."""
        self.updates[table.path] = None

    def set_bookmark(self, name: str, value: str | int) -> None:
        self.updates[_BOOKMARK_PREFIX + name] = value

    def _require_same_columns(self, table: Table, df: DataFrame) -> None:
        if self.has(table):
            table_schema = StructType.fromJson(self._listing()[table.path]["schema"])
            diff = {(f.name, f.dataType.simpleString()) for f in table_schema} ^ set(
                df.dtypes
            )
            if diff:
                raise ValueError(f"rows for {table.path} differ in {sorted(diff)}")

    def _write(
        self, table: Table, df: DataFrame, rebalance: bool, sort: bool
    ) -> dict[str, list[str]]:
        output_dir = f"{table.path}/{uuid.uuid4().hex}"
        if table.month_of is None:
            df.write.parquet(self.folder.path(output_dir), compression=PARQUET_CODEC)
            return {_UNPARTITIONED: [output_dir]}
        # Rebalancing coalesces small partitions and splits large ones to even out file sizes.
        # Sorting lets time-range queries skip most of a partition using Parquet statistics.
        output_df = df.withColumn(_PARTITION_COLUMN, month_start(table.month_of))
        if rebalance:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if sort:
            output_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, table.month_of
            )
        else:
            _enable_concurrent_writers(df.sparkSession)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self.folder.path(output_dir), compression=PARQUET_CODEC
        )
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): [f"{output_dir}/{child}"]
            for child in self.folder.children(output_dir)
            if child.startswith(_PARTITION_COLUMN)
        }


class Warehouse(TableReader):
    """The committed tables under a warehouse directory."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, Folder(spark, location))
        self._last_seen: tuple[int, dict] = (0, {})

    def snapshot(self) -> TableReader:
        """Return a snapshot of the current tables, isolated from later commits."""
        return Transaction(self.spark, self.folder, self._listing())

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and is discarded if it raises."""
        txn = Transaction(self.spark, self.folder, self._listing())
        yield txn
        if txn.updates:
            self._publish(txn)

    def _publish(self, txn: Transaction) -> None:
        """Commit the next version, retrying on top of concurrent commits that don't conflict."""
        while True:
            version, manifest = self._latest()
            conflicts = [
                name for name in txn.updates if manifest.get(name) != txn.base.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(", ".join(conflicts))
            with suppress(FileExistsError):
                manifest_json = json.dumps(txn.applied_to(manifest))
                self.folder.create_text(_get_version_path(version + 1), manifest_json)
                return

    def _listing(self) -> dict:
        return self._latest()[1]

    def _latest(self) -> tuple[int, dict]:
        cached = self._last_seen
        version = self._newest_version(cached[0])
        if version != cached[0]:
            cached = version, json.loads(
                self.folder.read_text(_get_version_path(version))
            )
            self._last_seen = cached
        return cached

    def _newest_version(self, version: int) -> int:
        """Probe forward for the latest version. List the directory only if ``version`` is missing."""
        if not self.folder.exists(_get_version_path(version)):
            latest_file = self.folder.last("_versions/*.json")
            return int(latest_file.removesuffix(".json")) if latest_file else 0
        while self.folder.exists(_get_version_path(version + 1)):
            version += 1
        return version


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures a limit.

    With a single writer, Spark first sorts each task's rows by month, and large partitions spill.
    """
    if spark.conf.get(_MAX_OPEN_FILES_CONF, None) is None:
        spark.conf.set(_MAX_OPEN_FILES_CONF, MAX_OPEN_FILES)


def _get_version_path(version: int) -> str:
    return f"_versions/{version:010d}.json"
