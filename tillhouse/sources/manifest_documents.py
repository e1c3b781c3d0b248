"""Read and write JSON batch manifests, as uploaded by partners or written during landing."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.documents import parse_json_object
from tillhouse.operators.frames import empty_frame
from tillhouse.storage.files import FileSystem

MANIFEST_SUFFIX = "_MANIFEST.json"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Schema of the JSON document.
DOCUMENT_SCHEMA = """struct<
    batch_id: string, entity: string, source: string, ingest_date: date, s3_prefix: string,
    row_count: bigint, file_count: int,
    files: array<struct<key: string, bytes: bigint, checksum: string, rows: bigint>>,
    bytes_extra: bigint, watermark_used: string, ceiling_used: string, load_type: string,
    arrived_at: timestamp, schema: array<struct<name: string, type: string>>
>"""

# The same fields, in the same order, as columns of a manifest table.
TABLE_SCHEMA = """
    batch_id string, entity string, source_name string, ingest_date date, s3_prefix string,
    row_count bigint, file_count int,
    files array<struct<object_key string, byte_count bigint, checksum string, row_count bigint>>,
    bytes_extra bigint, watermark_used string, ceiling_used string, load_type string,
    arrived_at timestamp, schema_fields array<struct<field_name string, field_type string>>
"""
ROW_SCHEMA = f"struct<{TABLE_SCHEMA}>"


def is_manifest() -> Column:
    return F.col("object_key").endswith(MANIFEST_SUFFIX)


def parse_manifests(documents: DataFrame) -> DataFrame:
    """Parse `body` into manifest table columns, which are all null if `readable` is false."""
    manifest = parse_json_object(F.col("body").cast("string"), DOCUMENT_SCHEMA).cast(
        ROW_SCHEMA
    )
    # `explode` blocks predicate pushdown, which would parse the JSON again for downstream filters.
    parsed_df = documents.withColumn("manifest", F.explode(F.array(manifest))).drop(
        "body"
    )
    is_readable = F.col("manifest").isNotNull().alias("readable")
    return parsed_df.select("*", is_readable, "manifest.*").drop("manifest")


def has_batch_id() -> Column:
    """Return a predicate for parsed manifests with a non-null `batch_id` and `entity`."""
    return F.isnotnull("batch_id") & F.isnotnull("entity")


def get_first_manifest_per_batch(df: DataFrame) -> DataFrame:
    """Return the earliest parsed manifest per batch, so later uploads cannot override it."""
    fields = F.struct(*(name for name in df.columns if name != "batch_id"))
    earliest = F.min_by(fields, F.struct("modified_at", "object_key")).alias("claims")
    return (
        df.filter(has_batch_id())
        .groupBy("batch_id")
        .agg(earliest)
        .select("batch_id", "claims.*")
    )


def get_invalid_manifests(df: DataFrame) -> DataFrame:
    """Return (object_key, modified_at, reason) for parsed manifests that identify no batch."""
    reason = (
        F.when(F.col("readable"), "no_batch_named")
        .otherwise("malformed")
        .alias("reason")
    )
    return (
        df.filter(~has_batch_id())
        .select("object_key", "modified_at", reason)
        .distinct()
    )


def write_manifests(manifests: DataFrame, root: str) -> None:
    """Write the manifests as JSON Lines under ROOT/date=DATE/landing=TIME.

    They use a separate directory because Spark cannot read a file named `_MANIFEST.json`.
    """
    row = F.struct(*StructType.fromDDL(TABLE_SCHEMA).names)
    documents = manifests.select(row.cast(DOCUMENT_SCHEMA).alias("document"))
    (
        documents.select("document.*")
        .withColumns(
            {"date": F.col("ingest_date"), "landing": F.unix_micros("arrived_at")}
        )
        .write.partitionBy("date", "landing")
        .json(root, mode="append", timestampFormat=TIME_FORMAT, ignoreNullFields=False)
    )


def read_manifests(spark: SparkSession, root: str, dates: Iterable[date]) -> DataFrame:
    """Read each batch's latest manifest written by `write_manifests` for the given ingest dates."""
    paths = list(
        filter(FileSystem(spark, root).exists, (f"{root}/date={day}" for day in dates))
    )
    if not paths:
        return empty_frame(spark, ROW_SCHEMA)
    schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    documents = spark.read.option("basePath", root).json(paths, schema=schema)
    latest = F.max_by(F.struct(*schema.names).cast(ROW_SCHEMA), "landing")
    return documents.groupBy("batch_id").agg(latest.alias("row")).select("row.*")


def listed_files(objects: DataFrame) -> DataFrame:
    """Explode the manifests in `objects` into one row per listed file.

    A manifest with no files produces a single row with `file_no` 0.
    """
    manifests = parse_manifests(objects.filter(is_manifest()))
    entries = manifests.select(
        "*", F.posexplode_outer("files").alias("position", "file")
    )
    return entries.select(
        F.col("object_key").alias("manifest_key"),
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("file_no"),
        "readable",
        "batch_id",
        "entity",
        "source_name",
        "ingest_date",
        "row_count",
        "arrived_at",
        F.col("file.object_key").alias("file_key"),
        F.col("file.byte_count").alias("file_bytes"),
        F.col("file.checksum").alias("file_checksum"),
        F.col("file.row_count").alias("file_rows"),
    )
