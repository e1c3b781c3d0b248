"""Raw store inventory and retention. `objects` has the schema (object_key, modified_at, body)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import object_keys
from tillhouse.functions.delimited import split_lines
from tillhouse.operators.arrival import compute_digests
from tillhouse.operators.joins import KeyFilter, lookup_join, salted_lookup_join
from tillhouse.policy import RAW_ARCHIVE_DAYS, RAW_EXPIRY_DAYS

BATCH_FOLDER_KEY = ["source_name", "entity", "ingest_date", "batch_id"]


def get_data_files(objects: DataFrame) -> DataFrame:
    """Filter objects to batch data files and add the columns parsed from the object key."""
    key = F.col("object_key")
    files = objects.filter(object_keys.is_data_file(key))
    return files.withColumns(object_keys.data_file_parts(key))


def summarize_batch_folders(
    files: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Aggregate `get_data_files` output by folder, optionally limited to the folders in `only`.

    `fingerprint` changes whenever a file is added, removed or rewritten. Selecting it alone
    avoids reading file contents.
    """
    record_count = F.size(split_lines(F.col("body")))
    files = files.withColumns(
        {"bytes": F.octet_length("body"), "records": record_count}
    )
    if only is not None:
        batch_prefilter = KeyFilter.of(only, F.col("batch_id")).admits(
            F.col("batch_id")
        )
        files = files.filter(batch_prefilter).join(only, BATCH_FOLDER_KEY, "left_semi")
    return files.groupBy(*BATCH_FOLDER_KEY).agg(
        F.count("*").alias("file_count"),
        F.sum("bytes").alias("byte_count"),
        F.sum("records").alias("record_count"),
        F.max("modified_at").alias("last_modified"),
        F.bit_xor(F.xxhash64("object_key", "modified_at")).alias("fingerprint"),
    )


def get_folders_from_manifests(manifests: DataFrame) -> DataFrame:
    """Derive `summarize_batch_folders` output from trusted manifests without reading any files."""
    files = manifests.select("arrived_at", F.inline("files"))
    return (
        get_data_files(files)
        .groupBy(*BATCH_FOLDER_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("byte_count").alias("byte_count"),
            F.sum("row_count").alias("record_count"),
            F.max("arrived_at").alias("last_modified"),
            F.bit_xor(F.xxhash64("object_key", "arrived_at")).alias("fingerprint"),
        )
    )


def hash_received_files(objects: DataFrame) -> DataFrame:
    """Return each source's non-empty CSV files, with a `content` hash in place of the body.

    Uses SHA-256 because a sender could craft an MD5 collision.
    """
    source = F.regexp_extract("object_key", r"(?s)\Araw/([^/]+)/.*\.csv\z", 1)
    files = objects.withColumns({"source_name": source, "content": F.sha2("body", 256)})
    return compute_digests(files).filter(
        (F.col("source_name") != "") & (F.col("byte_count") > 0)
    )


def build_ledger_entries(new_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build ledger entries for new files from `hash_received_files`, flagging duplicates.

    An existing ledger entry always takes precedence as the first occurrence.
    """
    dedup_keys = ["content", "source_name"]
    existing = ledger.filter(~F.col("is_repeat")).withColumn("is_new", F.lit(False))
    first_key = F.min_by("object_key", F.struct("is_new", "modified_at", "object_key"))
    first_occurrences = (
        new_files.withColumn("is_new", F.lit(True))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*dedup_keys)
        .agg(first_key.alias("first_key"))
    )
    entries = salted_lookup_join(
        new_files, first_occurrences, dedup_keys, "object_key", "inner"
    )
    return entries.withColumn("is_repeat", F.col("object_key") != F.col("first_key"))


def find_unlisted_objects(objects: DataFrame, manifests: DataFrame) -> DataFrame:
    """Find objects not listed in any manifest. No job reads them, so they may signal data loss."""
    listed_keys = manifests.select(
        F.explode("files.object_key").alias("object_key")
    ).distinct()
    listed_batches = manifests.select(
        "batch_id", F.lit(True).alias("announced")
    ).distinct()
    metadata = objects.select(
        "object_key",
        object_keys.batch_id_in(F.col("object_key")).alias("batch_id"),
        F.octet_length("body").cast("bigint").alias("byte_count"),
        "modified_at",
    )
    finding = (
        F.when(F.isnull("batch_id"), "outside_any_batch")
        .when(F.isnull("announced"), "batch_not_announced")
        .otherwise("not_in_manifest")
    )
    return lookup_join(
        metadata.join(listed_keys, "object_key", "left_anti"),
        listed_batches,
        "batch_id",
    ).select(
        "object_key", "batch_id", finding.alias("finding"), "byte_count", "modified_at"
    )


def plan_retention_actions(objects: DataFrame, as_of: date) -> DataFrame:
    """Classify each raw object by age as keep, archive or expire, with its next transition date."""
    modified_on = F.to_date("modified_at")
    age_days = F.datediff(F.lit(as_of), modified_on)
    is_fresh = age_days < RAW_ARCHIVE_DAYS
    is_unexpired = age_days < RAW_EXPIRY_DAYS
    next_transition_age = F.when(is_fresh, RAW_ARCHIVE_DAYS).when(
        is_unexpired, RAW_EXPIRY_DAYS
    )
    return objects.filter(F.col("object_key").startswith("raw/")).select(
        "object_key",
        age_days.alias("age_days"),
        F.when(is_fresh, "keep")
        .when(is_unexpired, "archive")
        .otherwise("expire")
        .alias("action"),
        F.date_add(modified_on, next_transition_age).alias("next_action_on"),
        F.octet_length("body").cast("bigint").alias("byte_count"),
    )
