"""Read whole files as (object_key, modified_at, body), with `byte_count` from the file listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import empty_frame
from tillhouse.storage.files import FileSystem

OBJECT_SCHEMA = (
    "object_key string, modified_at timestamp, body binary, byte_count bigint"
)


def relative_path(
    qualified_root: str, file_path: str = "_metadata.file_path"
) -> Column:
    """Convert a scanned file's URI to a decoded path relative to `qualified_root`."""
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(qualified_root) + 2))


def read_objects(spark: SparkSession, root: str, patterns: Sequence[str]) -> DataFrame:
    """Recursively read files from directories matching the glob patterns relative to `root`.

    Spark skips files that are empty or whose name starts with '_' or '.'.
    """
    fs = FileSystem(spark, root)
    paths = list(filter(fs.matches_any, (f"{root}/{pattern}" for pattern in patterns)))
    if not paths:
        return empty_frame(spark, OBJECT_SCHEMA)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select(
        relative_path(fs.qualified(root)).alias("object_key"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("body"),
        F.col("length").alias("byte_count"),
    )
