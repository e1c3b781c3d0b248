"""Extraction watermarks for each source, based only on batches loaded into gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.logic import holds
from tillhouse.functions.values import parse
from tillhouse.operators import marks
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import max_before
from tillhouse.policy import LOOKBACK_DAYS, RECOVERY_POINT_HOURS

FEED_KEY = ["source_name", "entity"]
MIN_TIME_SENTINEL = -(2**62)


def get_extraction_windows(manifests: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Return each batch's window (`start`, `ceiling`] as timestamps, and whether it is in gold."""
    return manifests.join(marks.loaded(registry_log), marks.BATCH_KEY, "left").select(
        *FEED_KEY,
        "batch_id",
        parse(F.col("watermark_used"), "timestamp").alias("start"),
        parse(F.col("ceiling_used"), "timestamp").alias("ceiling"),
        F.col("loaded_at").isNotNull().alias("loaded"),
    )


def compute_watermarks(windows: DataFrame) -> DataFrame:
    """Return the maximum loaded `ceiling` and its batch id per source and entity."""
    is_eligible = F.col("loaded") & F.col("ceiling").isNotNull()
    high_watermark = F.max(
        F.when(is_eligible, F.struct(F.col("ceiling").alias("watermark"), "batch_id"))
    )
    return (
        windows.groupBy(*FEED_KEY)
        .agg(high_watermark.alias("furthest"))
        .select(*FEED_KEY, "furthest.*")
    )


def build_control_table(
    windows: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each watermark, the next extraction start and the unloaded batch count beyond it."""
    watermarks = compute_watermarks(windows)
    is_unloaded = ~F.col("loaded") & F.col("ceiling").isNotNull()
    is_past_watermark = is_unloaded & ~holds(F.col("ceiling") <= F.col("watermark"))
    return (
        lookup_join(windows.drop("batch_id"), watermarks, FEED_KEY, "inner")
        .withColumn("extract_from", times.add_days("watermark", -lookback_days))
        .groupBy(*watermarks.columns, "extract_from")
        .agg(F.count_if(is_past_watermark).alias("batches_ahead"))
    )


def find_coverage_gaps(windows: DataFrame) -> DataFrame:
    """Find uncovered ranges of source time between loaded extraction windows."""
    loaded_windows = (
        windows.filter("loaded")
        .withColumn(
            "begin", F.coalesce(F.unix_micros("start"), F.lit(MIN_TIME_SENTINEL))
        )
        .filter(F.unix_micros("ceiling") > F.col("begin"))
        .groupBy(*FEED_KEY, "begin", "start")
        .agg(F.max("ceiling").alias("ceiling"))
    )
    with_running_max = max_before(
        loaded_windows, FEED_KEY, "begin", "ceiling", block_width=times.MICROS_PER_HOUR
    )
    gap_hours = times.hours_between("max_before", "start")
    return with_running_max.filter(F.col("start") > F.col("max_before")).select(
        *FEED_KEY,
        F.col("max_before").alias("gap_start"),
        F.col("start").alias("gap_end"),
        gap_hours.alias("gap_hours"),
        (gap_hours > RECOVERY_POINT_HOURS).alias("over_rpo"),
    )
