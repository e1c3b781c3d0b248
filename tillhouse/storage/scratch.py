"""Intermediate results, materialized in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.storage.files import ManagedDirectories, write_parquet

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    context = spark.sparkContext
    if (
        shared_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or context.getCheckpointDir()
    ):
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


class ScratchDirectory:
    """A new directory for one job's intermediate tables, deleted on exit from a `with` block."""

    def __init__(self, spark: SparkSession) -> None:
        shared_dir = get_shared_dir(spark)
        self._spark = spark
        self._folders = ManagedDirectories(spark, shared_dir)
        self.root = f"{shared_dir}/{self._folders.new_name('scratch-')}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back.

        This truncates the lineage and gives the planner accurate size statistics, so it
        broadcasts the result only if it is small.
        """
        path = f"{self.root}/{uuid4().hex}"
        write_parquet(df, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folders.remove(self.root)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` without cleanup, like a checkpoint, so a returned plan can still read it."""
    return ScratchDirectory(df.sparkSession).keep(df)
