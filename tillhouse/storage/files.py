"""File operations not provided by Spark's readers and writers.

These use the session's Hadoop file system, so they work on any store Spark can write to, with the
same credentials. They handle only paths and small control files.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as Parquet to a new directory.

    No `_SUCCESS` marker is needed because readers only get the path after the write completes.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.partitionBy(*partition_by).parquet(path, compression="zstd")


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern))
        return [
            path.toString()
            for path in self._hadoop.fs.FileUtil.stat2Paths(statuses) or ()
        ]

    def matches_any(self, pattern: str) -> bool:
        """Return whether any path matches the glob, without fetching the matches from the JVM."""
        return bool(self._system.globStatus(self._path(pattern)))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if `path` exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )
        if not created:
            self._system.delete(temp_path, False)
        return created


class ManagedDirectories(FileSystem):
    """Generates unique directory names and deletes only those directories and their contents.

    All data deletion in the library goes through this class, so an incorrect path, setting or
    value cannot delete data written by another run.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._names: set[str] = set()

    def new_name(self, prefix: str) -> str:
        name = prefix + uuid4().hex
        self._names.add(name)
        return name

    def owns(self, path: str) -> bool:
        parts = path.split("/")
        return ".." not in parts and not self._names.isdisjoint(parts)

    def move(self, path: str, target: str) -> None:
        if not self._system.rename(self._own(path), self._own(target)):
            raise OSError(f"could not move {path} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._own(path), True)

    def _own(self, path: str) -> object:
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")
        return self._path(path)
