"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Rows consist mostly of hexadecimal IDs, which Spark's default codec fails to compress.
PARQUET_CODEC = "zstd"


class Folder:
    """A local, HDFS or object-store directory. File names are relative to its location."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, non-recursively."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(name))
        ]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob, or None if none match."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._claim(temp_path, name)
        finally:
            self._system.delete(temp_path, False)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a temporary path in this directory and delete it recursively on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield self.path(name)
        finally:
            self._system.delete(self._path(name), True)

    def _claim(self, temp_path, name: str) -> None:
        """Atomically link or rename a temporary file to ``name``, failing if the target exists."""
        uri = self._system.resolvePath(temp_path).toUri()
        if uri.getScheme() == "file":
            # A local rename would overwrite a concurrent writer's file; a hard link fails instead.
            local_path = Path(uri.getPath())
            local_path.with_name(self._path(name).getName()).hardlink_to(local_path)
        elif self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(self.path(name))

    def _path(self, name: str):
        return self._hadoop_path(self.path(name))
