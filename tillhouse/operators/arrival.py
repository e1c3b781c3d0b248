"""Validate landed batches against their manifests. Objects are (object_key, body) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import object_keys
from tillhouse.functions.logic import holds
from tillhouse.operators.joins import KeyFilter, lookup_join

VALIDATION_BATCH_COLUMNS = ["batch_id", "entity", "s3_prefix", "row_count"]


def compute_digests(objects: DataFrame) -> DataFrame:
    """Replace each object's body with its size and MD5 at read time, before any shuffle."""
    if "byte_count" not in objects.columns:
        objects = objects.withColumn(
            "byte_count", F.octet_length("body").cast("bigint")
        )
    return objects.withColumn("checksum", F.md5("body")).drop("body")


def prefilter_listed_objects(manifests: DataFrame, objects: DataFrame) -> DataFrame:
    """Filter the scan to objects listed in the manifests. May include false positives."""
    listed_keys = manifests.select(F.explode("files.object_key").alias("object_key"))
    return objects.filter(
        KeyFilter.of(listed_keys, F.col("object_key")).admits(F.col("object_key"))
    )


def verdicts(
    manifests: DataFrame, digests: DataFrame, verify_checksums: bool = True
) -> DataFrame:
    """Validate each batch, returning `ok` and the first error in manifest order as `reason`.

    `digests` is the output of `compute_digests` for the landed objects. Unlisted objects are
    ignored. If `verify_checksums` is false, only the store's listing is used and no object is read.
    """
    if verify_checksums:
        digests = prefilter_listed_objects(manifests, digests)
    checksum_mismatch = F.lit(verify_checksums) & ~holds(
        F.col("checksum") == F.col("claim.checksum")
    )
    has_rows = holds(F.col("row_count") > 0)
    entries = F.posexplode_outer(F.when(has_rows, F.col("files"))).alias(
        "position", "claim"
    )
    expected_files = manifests.select(*VALIDATION_BATCH_COLUMNS, entries).select(
        "*", "claim.object_key"
    )
    error = (
        F.when(F.col("byte_count").isNull(), "missing file ")
        .when(
            ~holds(F.col("byte_count") == F.col("claim.byte_count")),
            "size mismatch on ",
        )
        .when(checksum_mismatch, "checksum mismatch on ")
    )
    message = F.concat(error, F.coalesce("object_key", F.lit("")))
    first_error = F.min_by(message, F.when(error.isNotNull(), F.col("position")))
    reason = F.when(~has_rows, "row_count is zero").otherwise(
        F.coalesce(first_error, F.lit("ok"))
    )
    return (
        lookup_join(
            expected_files,
            digests.select("object_key", "byte_count", "checksum"),
            "object_key",
        )
        .groupBy(VALIDATION_BATCH_COLUMNS)
        .agg(reason.alias("reason"))
        .withColumn("ok", F.col("reason") == "ok")
    )


def find_objects_to_quarantine(
    failed_batches: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return the objects directly under each failed batch's prefix, with their quarantine keys.

    Objects that are not listed in the manifest are included.
    """
    key = F.col("object_key")
    folder = object_keys.without_bucket(F.col("s3_prefix")).alias("folder")
    failed_folders = failed_batches.select("batch_id", "entity", "reason", folder)
    objects_with_folder = objects.withColumn("folder", object_keys.folder_of(key))
    return objects_with_folder.join(failed_folders, "folder").select(
        "entity",
        "batch_id",
        "object_key",
        object_keys.quarantine_key(F.col("entity"), F.col("batch_id"), key).alias(
            "quarantine_key"
        ),
        "reason",
        "modified_at",
        "body",
    )
