"""The data lake: a root directory with a fixed path for each layer."""

from __future__ import annotations

from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.session import configure_session
from tillhouse.storage.files import FileSystem
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.registry import STATUS_SCHEMA, BatchRegistry
from tillhouse.storage.scratch import get_shared_dir


class Lake:
    """Provides access to the tables and the batch registry under `root`.

    `earlier_marks` is a registry log from an external store. It is read together with the
    lake's own status log and is never modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, earlier_marks: DataFrame | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._tables: dict[tuple, PublishedTable] = {}
        self._opening = Lock()
        self.registry = BatchRegistry(
            self.table("registry/marks", schema=STATUS_SCHEMA), earlier_marks
        )

    @classmethod
    def create(
        cls, spark: SparkSession, earlier_marks: DataFrame | None = None
    ) -> Lake:
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, f"{get_shared_dir(spark)}/lake-{uuid4().hex}", earlier_marks)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, **options: Any) -> PublishedTable:
        """Return a cached handle to the named table; `options` are passed to `PublishedTable`."""
        cache_key = (
            name,
            tuple(options.get("partition_by", ())),
            tuple(options.get("sort_by", ())),
        )
        with self._opening:
            if cache_key not in self._tables:
                self._tables[cache_key] = PublishedTable(
                    self.spark, self.path(name), **options
                )
            return self._tables[cache_key]

    def store(self, name: str, df: DataFrame, **options: Any) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        return self.table(name, **options).replace(df).read()

    def silver(self, entity: Entity) -> PublishedTable:
        """Return the table of cleaned rows. `deliveries` counts the valid raw rows behind each."""
        schema = entity.schema.add("deliveries", "long")
        return self.table(
            f"silver/{entity.name}",
            partition_by=["ingest_date"],
            sort_by=entity.key,
            schema=schema,
        )

    def rejects(self, entity: Entity) -> PublishedTable:
        """Return the table of typed, masked rows rejected from silver, by ingest date."""
        schema = entity.schema.add("reject_reason", "string")
        return self.table(
            f"rejects/{entity.name}", partition_by=["ingest_date"], schema=schema
        )
