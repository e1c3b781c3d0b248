"""Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial writes to readers, loses data if the job fails and
cannot truncate a partition. Instead, Spark writes each change to its own directory,

    TABLE/write=ID/ingest_date=2026-03-31/part-*.parquet

and a small snapshot file in `TABLE/_releases` then lists the table's partition directories.
Unaffected partitions keep their files. Concurrency control is optimistic: if two changes are
prepared from the same snapshot, the second commit fails.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillhouse.errors import PublishConflictError, SchemaChangeError
from tillhouse.operators.frames import empty_frame
from tillhouse.storage.files import ManagedDirectories, write_parquet

WRITE_COLUMN = "write"

# Type widenings (from, to) supported by Spark's Parquet reader.
TYPE_PROMOTIONS = (("int", "bigint"), ("int", "double"))


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Number 0 is an uncommitted snapshot that cannot be published."""

    number: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    def partitions(self) -> list[str]:
        return sorted(set(map(partition_of, self.folders)))

    def folders_in(self, partitions: Iterable | None) -> Sequence[str]:
        """Return the directories of the given partitions, or of all partitions if None."""
        if partitions is None:
            return self.folders
        requested = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if requested and partition_of(folder) in requested
        ]

    def followed_by(
        self, staged: Snapshot, replacing: Iterable | None, **properties: Any
    ) -> Snapshot:
        """Return the next snapshot, with `staged` replacing the given partitions (all if None)."""
        retained = sorted(set(self.folders) - set(self.folders_in(replacing)))
        schema = (
            _evolve_schema(self.schema, staged.schema) if retained else staged.schema
        )
        folders = [*retained, *staged.folders]
        return Snapshot(
            self.number + 1, schema, folders, {**self.properties, **properties}
        )


def partition_of(folder: str) -> str:
    """Parse the value of the first partition column from a relative directory path."""
    return unquote(folder.split("/")[1].partition("=")[2])


class PublishedTable:
    """A versioned table at `root`. Partitions are identified by the first `partition_by` column.

    If `schema` is given, the table reads as empty before its first commit. `summary` tables have
    few rows per partition, so writes are parallelized by partition count instead of data size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        schema: StructType | str | None = None,
        summary: bool = False,
    ) -> None:
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._summary = summary
        self._files = ManagedDirectories(spark, root)
        self.root = self._files.qualified(root)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._known = Snapshot(schema=declared_schema)
        self._publishing = Lock()

    def current(self) -> Snapshot:
        """Return the latest snapshot committed by any writer.

        Snapshot numbers are contiguous, so an exponential search avoids listing them all.
        """
        cached = self._known

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._release_path(number))

        offset = 1
        while not is_missing(cached.number + offset):
            offset *= 2
        if offset == 1:
            return cached
        number = (
            bisect_left(
                range(cached.number + offset), True, cached.number + 1, key=is_missing
            )
            - 1
        )
        metadata = json.loads(self._files.read_text(self._release_path(number)))
        schema = StructType.fromJson(metadata["schema"])
        self._known = latest = Snapshot(
            number, schema, metadata["folders"], metadata["properties"]
        )
        return latest

    def is_empty(self) -> bool:
        """Return whether the table has no data directories, using metadata only."""
        return not self.current().folders

    def partitions(self) -> list[str]:
        return self.current().partitions()

    def read(
        self, partitions: Iterable | None = None, release: Snapshot | None = None
    ) -> DataFrame:
        """Read some or all partitions of a snapshot. Later commits don't affect the result."""
        release = release or self.current()
        if release.schema is None:
            raise FileNotFoundError(f"nothing is published at {self.root}")
        return self._scan(release.folders_in(partitions), release.schema)

    def files(self, partitions: Iterable | None = None) -> DataFrame:
        """List each data file's partition values and `length` without reading its contents."""
        release = self.current()
        partition_fields = [release.schema[column] for column in self.partition_by]
        schema = StructType([*partition_fields, StructField("length", LongType())])
        if not (folders := release.folders_in(partitions)):
            return empty_frame(self.spark, schema)
        reader = self.spark.read.format("binaryFile").option("basePath", self.root)
        files_df = reader.load([f"{self.root}/{folder}" for folder in folders])
        return files_df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )

    def draft(self, df: DataFrame, rebalance: bool = True) -> Snapshot:
        """Stage `df` in a new directory that is not visible to readers of the table.

        Adaptive query execution sizes the files and splits skewed partitions. Callers that have
        already repartitioned the data can disable this with `rebalance=False`.
        """
        write_dir = self._files.new_name(f"{WRITE_COLUMN}=")
        if self._summary:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        elif self.partition_by and rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        write_parquet(df, f"{self.root}/{write_dir}", self.partition_by)
        return Snapshot(schema=df.schema, folders=self._folders_of(write_dir))

    def draft_with(
        self, other: PublishedTable, df: DataFrame, route_to_other: Column
    ) -> list[Sequence[str]]:
        """Stage writes to this table and another with the same partitioning in a single pass.

        The caller must repartition `df` first. Returns the staged directories of each table.
        """
        write_dirs = {
            table: table._files.new_name(f"{WRITE_COLUMN}=") for table in (self, other)
        }
        own_id, other_id = (
            name.removeprefix(f"{WRITE_COLUMN}=") for name in write_dirs.values()
        )
        partition_by = WRITE_COLUMN, *self.partition_by
        df = df.withColumn(
            WRITE_COLUMN, F.when(route_to_other, other_id).otherwise(own_id)
        )
        temp_dir = f"{self.root}/{self._files.new_name('_both-')}"
        try:
            write_parquet(
                df.sortWithinPartitions(*partition_by, *self.sort_by),
                temp_dir,
                partition_by,
            )
            for table, name in write_dirs.items():
                if self._files.exists(f"{temp_dir}/{name}"):
                    table._files.make_folder(table.root)
                    table._files.move(f"{temp_dir}/{name}", f"{table.root}/{name}")
        finally:
            self._files.remove(temp_dir)
        return [table._folders_of(name) for table, name in write_dirs.items()]

    def prepare(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        rebalance: bool = True,
        **properties: Any,
    ) -> Snapshot:
        """Stage an overwrite of the given partitions, or of the whole table if None.

        A listed partition with no rows in `df` is truncated.
        """
        base = self.current()
        skip_write = partitions is not None and not partitions
        staged = Snapshot(schema=df.schema) if skip_write else self.draft(df, rebalance)
        return base.followed_by(staged, partitions, **properties)

    def publish(self, release: Snapshot) -> None:
        metadata = {
            "schema": release.schema.jsonValue(),
            "folders": release.folders,
            "properties": release.properties,
        }
        if not self._files.create_text(
            self._release_path(release.number), json.dumps(metadata)
        ):
            raise PublishConflictError(
                f"{self.root} changed meanwhile; run the step again"
            )
        self._known = release

    def replace(
        self, df: DataFrame, partitions: Collection | None = None
    ) -> PublishedTable:
        """Stage and commit an overwrite in one step."""
        self.publish(self.prepare(df, partitions))
        return self

    def append(self, df: DataFrame, epoch: int | None = None) -> DataFrame:
        """Append `df` and return the appended rows, read back from storage.

        Streaming callers pass the micro-batch id as `epoch` to make replays idempotent.
        """
        if epoch is not None and epoch <= self.current().properties.get("epoch", -1):
            return empty_frame(self.spark, df.schema)
        staged = self.draft(df)
        properties = {} if epoch is None else {"epoch": epoch}
        with self._publishing:
            self.publish(self.current().followed_by(staged, (), **properties))
        return self.read(release=staged)

    def drop(self, partitions: Collection) -> None:
        """Commit a snapshot that drops the given partitions."""
        base = self.current()
        if base.folders_in(partitions):
            self.publish(base.followed_by(Snapshot(schema=base.schema), partitions))

    def unused(self) -> list[str]:
        """List directories not referenced by the latest snapshot, including in-flight writes."""
        written = set(self._folders_of(f"{WRITE_COLUMN}=*"))
        return [
            f"{self.root}/{name}"
            for name in sorted(written - set(self.current().folders))
        ]

    def vacuum(self) -> None:
        """Delete `unused` directories written by this run. DataFrames that read them will fail."""
        for path in filter(self._files.owns, self.unused()):
            self._files.remove(path)

    def _folders_of(self, write_dir: str) -> list[str]:
        pattern = "/".join(
            [self.root, write_dir, *(f"{column}=*" for column in self.partition_by)]
        )
        return [
            path.removeprefix(f"{self.root}/") for path in self._files.matching(pattern)
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        read_schema = StructType([*schema, StructField(WRITE_COLUMN, StringType())])
        reader = self.spark.read.schema(read_schema).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).drop(
            WRITE_COLUMN
        )

    def _release_path(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"


def _evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Merge new and widened columns into the schema. New columns read as null in older files."""
    merged = {column.name: column for column in existing}
    for column in incoming:
        old_type = merged.get(column.name, column).dataType.simpleString()
        new_type = column.dataType.simpleString()
        if old_type != new_type and (old_type, new_type) not in TYPE_PROMOTIONS:
            raise SchemaChangeError(
                f"{column.name} is stored as {old_type} and cannot become {new_type}"
            )
        merged[column.name] = column
    return StructType(list(merged.values()))
