"""Predict the probability that a customer orders again within 30 days.

The model is a logistic regression trained on customer snapshots taken one and two horizons
before the cutoff. The label is whether the customer ordered in the horizon after the snapshot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sales import select_order_headers
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import ScratchDirectory

MODEL_TABLE = "models/repeat_purchase/model"
SCORE_TABLE = "models/repeat_purchase/scores"

HORIZON_DAYS = 30
TRAINING_HORIZONS = 2
SCORE_BINS = 1_000


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count orders per customer and day. These counts are the model's only input."""
    by_day = select_order_headers(orders).groupBy("customer_id", "order_day")
    return by_day.agg(F.count("*").alias("orders"))


def build_customer_histories(
    daily_orders: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Summarize each customer's orders before each cutoff and label the next horizon (`bought`)."""
    days_ago = F.datediff("cutoff", "order_day")

    def count_orders_within(lookback_days: int) -> Column:
        return F.sum(
            F.when(days_ago.between(1, lookback_days), F.col("orders")).otherwise(0)
        )

    return (
        daily_orders.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.sum(F.when(days_ago > 0, F.col("orders"))).alias("prior_orders"),
            F.min(F.when(days_ago > 0, days_ago)).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            count_orders_within(HORIZON_DAYS).alias("recent_orders"),
            count_orders_within(3 * HORIZON_DAYS).alias("season_orders"),
            F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("bought"),
        )
        .filter(F.col("prior_orders") > 0)
    )


def _feature_columns() -> list[Column]:
    order_rate = F.col("prior_orders") / (F.col("tenure_days") + HORIZON_DAYS)
    missed_orders = order_rate * F.col("recency_days")
    return [
        F.log("recency_days"),
        F.log("prior_orders"),
        F.log(order_rate),
        F.log1p(missed_orders),
        F.log1p("recent_orders"),
        F.log1p("season_orders"),
    ]


@dataclass(frozen=True)
class RepeatPurchaseModel:
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, daily_orders: DataFrame, cutoff: date) -> RepeatPurchaseModel:
        """Train on the `count_daily_orders` rows before the cutoff.

        If there is only one label class, return a model that predicts the smoothed base rate.
        """
        training_cutoffs = [
            cutoff - timedelta(HORIZON_DAYS * n)
            for n in range(1, TRAINING_HORIZONS + 1)
        ]
        histories = build_customer_histories(
            daily_orders.filter(F.col("order_day") < cutoff), training_cutoffs
        )
        with ScratchDirectory(daily_orders.sparkSession) as scratch:
            training_df = scratch.keep(histories)
            total, positives = training_df.agg(
                F.count("*"), F.count_if("bought")
            ).first()
            if positives in (0, total):
                return cls(math.log((positives + 1) / (total - positives + 1)), [])
            labeled_df = training_df.select(
                array_to_vector(F.array(*_feature_columns())).alias("features"),
                F.col("bought").cast("double").alias("label"),
            )
            model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-5).fit(
                labeled_df
            )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    @classmethod
    def load(cls, lake: Lake) -> RepeatPurchaseModel:
        row = lake.table(MODEL_TABLE).read().first()
        return cls(row.intercept, row.weights)

    def save(self, lake: Lake, predictions: DataFrame) -> None:
        """Save the model parameters and the `evaluate_predictions` metrics for `predictions`."""
        weights = F.lit(self.weights).cast("array<double>").alias("weights")
        intercept = F.lit(self.intercept).alias("intercept")
        model_df = lake.spark.range(1, numPartitions=1).select(intercept, weights)
        lake.table(MODEL_TABLE).replace(model_df)
        lake.table(SCORE_TABLE).replace(evaluate_predictions(predictions))

    def score(self, histories: DataFrame) -> DataFrame:
        """Add a `probability` column to the output of `build_customer_histories`."""
        terms = (
            feature * weight
            for feature, weight in zip(_feature_columns(), self.weights)
        )
        log_odds = sum(terms, F.lit(self.intercept))
        return histories.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, model MSE and the MSE of a constant baseline for each cutoff."""
    label = F.col("bought").cast("int")
    score_bin = F.floor(F.col("probability") * SCORE_BINS).alias("band")
    bins = predictions.groupBy("cutoff", score_bin).agg(
        F.sum(label).cast("double").alias("buyers"),
        F.sum(1 - label).cast("double").alias("others"),
        F.sum((F.col("probability") - label) ** 2).alias("squared_error"),
    )
    bin_window = Window.partitionBy("cutoff").orderBy("band")
    bins = bins.withColumn(
        "outranked", F.sum("others").over(bin_window) - F.col("others") / 2
    )
    positives = F.sum("buyers")
    negatives = F.sum("others")
    concordant_pairs = F.sum(F.col("buyers") * F.col("outranked"))
    return bins.groupBy("cutoff").agg(
        F.try_divide(concordant_pairs, positives * negatives).alias("roc_area"),
        (F.sum("squared_error") / (positives + negatives)).alias("model_error"),
        (positives * negatives / (positives + negatives) ** 2).alias("constant_error"),
    )
