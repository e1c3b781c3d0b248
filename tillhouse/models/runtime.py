"""Predict the silver job's runtime from its input volume.

A few runs hang for hours regardless of input size, so the model uses the median runtime of
narrow volume bins. Isotonic regression makes the medians non-decreasing, and predictions
interpolate linearly between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import minutes_between
from tillhouse.operators.capacity import aggregate_daily_volumes
from tillhouse.operators.joins import lookup_join
from tillhouse.policy import SILVER_TASK
from tillhouse.storage.lake import Lake

MODEL_TABLE = "models/silver_runtime"

# Bin widths grow geometrically, so fewer than a hundred bins cover any volume.
BINS_PER_DOUBLING = 2


def examples(task_attempts: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each successful silver task attempt with its `input_gb` and `actual_minutes`."""
    successful_attempts = task_attempts.filter(
        (F.col("task_id") == SILVER_TASK) & (F.col("task_state") == "success")
    )
    durations = successful_attempts.withColumns(
        {
            "ingest_date": F.date_add("data_date", 1),
            "actual_minutes": minutes_between("started_at", "ended_at"),
        }
    ).dropna(subset="actual_minutes")
    return lookup_join(
        durations,
        aggregate_daily_volumes(manifests),
        ["source_name", "ingest_date"],
        "inner",
    ).select(
        "run_id",
        "try_number",
        "data_date",
        F.col("gb").alias("input_gb"),
        "actual_minutes",
    )


@dataclass(frozen=True)
class RuntimeModel:
    """Breakpoints of a piecewise linear runtime curve, with the overall median as a baseline."""

    gb: list[float]
    minutes: list[float]
    median_minutes: float | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> RuntimeModel:
        median_expr = F.percentile_approx("actual_minutes", 0.5)
        overall_median = training_df.agg(median_expr).first()[0]
        if overall_median is None:
            return cls([], [], None)
        volume_bin = F.floor(
            F.log2(1 + F.greatest("input_gb", F.lit(0.0))) * BINS_PER_DOUBLING
        )
        bins = training_df.groupBy(volume_bin).agg(
            F.percentile_approx("input_gb", 0.5).alias("features"),
            F.greatest(median_expr, F.lit(0.0)).alias("label"),
            F.count("*").cast("double").alias("runs"),
        )
        model = IsotonicRegression(weightCol="runs").fit(bins)
        gb = model.boundaries.toArray()
        minutes = model.predictions.toArray()
        return cls(gb.tolist(), minutes.tolist(), overall_median)

    @classmethod
    def load(cls, lake: Lake) -> RuntimeModel:
        row = lake.table(MODEL_TABLE).read().first()
        return cls(row.gb, row.minutes, row.median_minutes)

    def save(self, lake: Lake, held_out: DataFrame) -> None:
        """Save the model, with model and baseline median absolute errors on held-out runs."""
        lake.table(MODEL_TABLE).replace(self._scorecard(held_out))

    def predict(self, gb: Column) -> Column:
        """Predict the runtime in minutes, clamping the volume to the training range.

        Return null if the model had no training data.
        """
        if not self.gb:
            return F.lit(None).cast("double")
        increments = (
            F.least(F.greatest((gb - x0) / (x1 - x0), F.lit(0.0)), F.lit(1.0))
            * (y1 - y0)
            for (x0, y0), (x1, y1) in pairwise(zip(self.gb, self.minutes))
        )
        return sum(increments, F.lit(self.minutes[0]))

    def _scorecard(self, held_out: DataFrame) -> DataFrame:
        def median_absolute_error(prediction: Column) -> Column:
            return F.percentile_approx(F.abs(F.col("actual_minutes") - prediction), 0.5)

        return held_out.agg(
            F.lit(self.gb).cast("array<double>").alias("gb"),
            F.lit(self.minutes).cast("array<double>").alias("minutes"),
            F.lit(self.median_minutes).cast("double").alias("median_minutes"),
            F.count("*").alias("test_runs"),
            median_absolute_error(self.predict(F.col("input_gb"))).alias("model_error"),
            median_absolute_error(F.lit(self.median_minutes)).alias("baseline_error"),
        )
