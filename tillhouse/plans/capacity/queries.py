"""Capacity planning from the volumes in `batch_manifests`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import runtime
from tillhouse.operators import capacity
from tillhouse.plans.calendar import MONTH_START
from tillhouse.plans.inputs import InputTables
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize


def capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cluster size for each source's daily silver job based on landed volume."""
    return capacity.plan_cluster_sizes(InputTables(spark, data_dir).manifests())


def silver_file_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare target and landed file counts for each entity and date."""
    return capacity.plan_file_counts(InputTables(spark, data_dir).manifests())


def volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each source's monthly volume growth for early warning of exhausted headroom."""
    return capacity.compute_monthly_growth(InputTables(spark, data_dir).manifests())


def capacity_tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each capacity tier's estimate with measured runs to find incorrectly sized tiers."""
    inputs = InputTables(spark, data_dir)
    return capacity.compute_tier_accuracy(
        runtime.examples(inputs.table("task_runs"), inputs.manifests())
    )


def silver_runtime_model(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_START
) -> DataFrame:
    """Fit runtime against input volume on runs before the cutoff, and predict the remaining runs."""
    inputs = InputTables(spark, data_dir)
    examples = materialize(
        runtime.examples(inputs.table("task_runs"), inputs.manifests())
    )
    model = runtime.RuntimeModel.fit(examples.filter(F.col("data_date") < cutoff))
    test_examples = examples.filter(F.col("data_date") >= cutoff).drop("data_date")
    model.save(Lake.create(spark), held_out=test_examples)
    return test_examples.withColumn(
        "predicted_minutes", model.predict(F.col("input_gb"))
    )
