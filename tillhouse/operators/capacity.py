"""Plan cluster sizes and file counts from the data volumes reported in manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import sizing
from tillhouse.functions.times import trunc_to_month
from tillhouse.policy import CAPACITY_TIERS, DAILY_HEADROOM_GB, GB


def aggregate_daily_volumes(manifests: DataFrame) -> DataFrame:
    """Aggregate the batch count and data volume per source and ingest date."""
    daily_volumes = manifests.groupBy("source_name", "ingest_date").agg(
        F.count("*").alias("batches"), F.sum("volume").alias("total_bytes")
    )
    return daily_volumes.withColumn("gb", F.col("total_bytes") / GB)


def plan_cluster_sizes(manifests: DataFrame) -> DataFrame:
    """Size the cluster for each run's silver job so that high-volume days still finish on time."""
    tiered_volumes = aggregate_daily_volumes(manifests).withColumn(
        "tier", sizing.capacity_tier(F.col("gb"))
    )
    return tiered_volumes.select(
        "source_name",
        "ingest_date",
        "batches",
        "total_bytes",
        F.bround("gb", 2).alias("input_gb"),
        "tier.worker_type",
        "tier.number_of_workers",
        "tier.estimated_minutes",
        (F.col("tier.max_gb") == CAPACITY_TIERS[-1].max_gb).alias("beyond_tiers"),
    )


def compute_tier_accuracy(job_runs: DataFrame) -> DataFrame:
    """Compare actual and estimated runtimes and sum worker hours, per month and capacity tier.

    `job_runs` must have `data_date`, `input_gb` and `actual_minutes` columns.
    """
    tier = sizing.capacity_tier(F.col("input_gb"))
    minutes = F.col("actual_minutes")
    tiered_runs = job_runs.withColumn("tier", tier).select("*", "tier.*")
    month = trunc_to_month("data_date").alias("report_month")
    return tiered_runs.groupBy(
        month, "worker_type", "number_of_workers", "estimated_minutes"
    ).agg(
        F.count("*").alias("jobs"),
        F.sum("input_gb").alias("input_gb"),
        F.avg(minutes).alias("mean_minutes"),
        F.max(minutes).alias("max_minutes"),
        F.count_if(minutes > F.col("estimated_minutes")).alias("over_estimate"),
        F.sum(minutes * F.col("number_of_workers") / 60).alias("worker_hours"),
    )


def plan_file_counts(manifests: DataFrame) -> DataFrame:
    """Compare the target silver file count with the landed file count per entity and date."""
    return (
        manifests.groupBy("entity", "ingest_date")
        .agg(
            F.sum("volume").alias("total_bytes"),
            F.sum("listed_files").alias("listed_files"),
        )
        .withColumn("target_files", sizing.estimate_silver_files(F.col("total_bytes")))
        .withColumn("too_many_files", F.col("listed_files") > F.col("target_files"))
    )


def compute_monthly_growth(manifests: DataFrame) -> DataFrame:
    """Compute each source's monthly volume, days over headroom and month-over-month growth."""
    peak_sort_key = F.struct(-F.col("total_bytes"), "ingest_date")
    monthly_volumes = (
        aggregate_daily_volumes(manifests)
        .groupBy("source_name", trunc_to_month("ingest_date").alias("ingest_month"))
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.sum("gb").alias("total_gb"),
            F.avg("gb").alias("mean_day_gb"),
            F.max("gb").alias("peak_day_gb"),
            F.min_by("ingest_date", peak_sort_key).alias("peak_date"),
            F.count_if(F.col("gb") > DAILY_HEADROOM_GB)
            .cast("int")
            .alias("days_over_headroom"),
        )
    )
    month_window = Window.partitionBy("source_name").orderBy("ingest_month")
    is_consecutive = F.lag("ingest_month").over(month_window) == F.add_months(
        "ingest_month", -1
    )
    growth = F.try_divide("mean_day_gb", F.lag("mean_day_gb").over(month_window))
    return monthly_volumes.withColumn("growth_factor", F.when(is_consecutive, growth))
