"""Queries over `registry_log`, alone or joined with `batch_manifests`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.watermarks import advance_watermarks
from tillhouse.operators import marks, watermarks
from tillhouse.plans.inputs import InputTables
from tillhouse.storage.lake import Lake


def registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each batch's current state, sorted by batch key for efficient point lookups."""
    state = marks.get_batch_state(InputTables(spark, data_dir).table("registry_log"))
    return Lake.create(spark).store("registry/state", state, sort_by=marks.BATCH_KEY)


def registry_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete batch to resume and its remaining stages per source and entity."""
    inputs = InputTables(spark, data_dir)
    return marks.build_resume_plan(
        inputs.manifests(), marks.get_batch_state(inputs.table("registry_log"))
    )


def registry_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's effective, stale and unrecognized checkpoints, and list skipped stages."""
    return marks.audit_checkpoints(InputTables(spark, data_dir).table("registry_log"))


def registry_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report typical and worst-case batch durations between checkpoints."""
    return marks.compute_stage_durations(
        InputTables(spark, data_dir).table("registry_log")
    )


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance and store incremental extraction watermarks using only batches loaded into gold."""
    inputs = InputTables(spark, data_dir)
    return advance_watermarks(
        Lake.create(spark, inputs.table("registry_log")), inputs.manifests()
    )


def watermark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps between loaded extraction windows, which require a backfill."""
    inputs = InputTables(spark, data_dir)
    incremental_manifests = inputs.manifests().filter(
        F.col("load_type") == "incremental"
    )
    return watermarks.find_coverage_gaps(
        watermarks.get_extraction_windows(
            incremental_manifests, inputs.table("registry_log")
        )
    )
