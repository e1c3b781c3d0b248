"""Customer reports and models. Emails and passwords are always masked before use."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.models import repeat_purchase
from tillhouse.models.clusters import ClusterModel
from tillhouse.operators import customers
from tillhouse.operators.snapshots import diff_snapshots
from tillhouse.plans.calendar import MONTH_START, RUN_DATE
from tillhouse.plans.inputs import InputTables
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize


def customer_acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and subsequent spend for each monthly acquisition cohort."""
    return customers.acquisition_cohorts(InputTables(spark, data_dir).order_totals())


def customer_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's order frequency and regularity."""
    inputs = InputTables(spark, data_dir)
    current_customers = inputs.current(CUSTOMERS, ["customer_email"])
    return customers.repeat_purchases(inputs.order_totals(), current_customers)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for known customers with orders."""
    inputs = InputTables(spark, data_dir)
    profiles = customers.purchase_profiles(inputs.order_totals(), as_of)
    return customers.segments(
        profiles.join(inputs.current(CUSTOMERS), "customer_id", "left_semi")
    )


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inserts, updates and deletes between consecutive customer snapshots."""
    return diff_snapshots(InputTables(spark, data_dir).silver(CUSTOMERS), CUSTOMERS)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by identity so that one person is not counted as multiple acquisitions."""
    return customers.resolve_identities(InputTables(spark, data_dir).current(CUSTOMERS))


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fit and save a behavioural clustering model, and assign each buyer to a cluster."""
    profiles = customers.purchase_profiles(
        InputTables(spark, data_dir).order_totals(), as_of
    )
    profiles = materialize(profiles.drop("revenue_cents"))
    model = ClusterModel.fit(profiles)
    model.save(Lake.create(spark))
    return model.assign(profiles)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_START
) -> DataFrame:
    """Predict repeat purchases from orders before the cutoff and save the evaluation metrics."""
    orders = InputTables(spark, data_dir).current(ORDERS, ["order_customer_id"])
    daily_orders = materialize(repeat_purchase.count_daily_orders(orders))
    model = repeat_purchase.RepeatPurchaseModel.fit(daily_orders, cutoff)
    predictions = model.score(
        repeat_purchase.build_customer_histories(daily_orders, [cutoff])
    )
    model.save(Lake.create(spark), predictions)
    return predictions.select(
        "customer_id", "prior_orders", "recency_days", "bought", "probability"
    )
