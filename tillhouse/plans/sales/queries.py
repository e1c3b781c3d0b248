"""Sales marts and finance reports over the current orders and items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillhouse.jobs.sales_summary import SalesSummary
from tillhouse.operators import sales
from tillhouse.plans.calendar import HISTORY_END
from tillhouse.plans.inputs import InputTables
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize


def mart_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table with its reporting dimensions, partitioned by order day.

    Dimensions are materialized first so small ones can be broadcast, avoiding a fact shuffle.
    """
    inputs = InputTables(spark, data_dir)
    current = inputs.all_current()
    products = inputs.current(PRODUCTS, ["product_name"])
    hierarchy = sales.build_product_hierarchy(
        products, current[CATEGORIES], current[DEPARTMENTS]
    )
    hot_keys, customer_dim, product_dim = run_concurrently(
        spark,
        lambda: inputs.hot_keys(ORDERS, ORDER_ITEMS),
        lambda: materialize(current[CUSTOMERS].select("customer_id", "customer_state")),
        lambda: materialize(hierarchy),
    )
    fact_df = sales.sales_fact(
        inputs.sold_lines(hot_keys), customer_dim, product_dim, hot_keys
    )
    stored_df = Lake.create(spark).store(
        "marts/sales_fact", fact_df, partition_by=["order_day"]
    )
    return stored_df.select(fact_df.columns)


def mart_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sales mart with weekly and monthly comparisons."""
    daily_sales = sales.daily_sales(InputTables(spark, data_dir).order_totals())
    return Lake.create(spark).store("marts/daily_sales", daily_sales)


def mart_sales_refresh(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Build the sales summary from history, then apply the same incremental refresh twice."""
    inputs = InputTables(spark, data_dir)
    summary = SalesSummary(Lake.create(spark))
    is_history = F.col("ingest_date") <= history_end
    for cond in (is_history, ~is_history, ~is_history):
        summary.refresh(
            inputs.raw(ORDERS).filter(cond), inputs.raw(ORDER_ITEMS).filter(cond)
        )
    return summary.table.read().select(
        "order_day", "order_status", "orders", *sales.LINE_TOTALS
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that need a billing review by finance, with the reason for each."""
    inputs = InputTables(spark, data_dir)
    orders = inputs.current(ORDERS, ["order_date"])
    return sales.billing_findings(orders, inputs.current(ORDER_ITEMS))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days whose sales were restated by late-arriving or corrected rows."""
    inputs = InputTables(spark, data_dir)
    return sales.compute_restatements(
        inputs.silver(ORDERS, ["order_date"]), inputs.silver(ORDER_ITEMS)
    )


def lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue by source batch for auditing."""
    inputs = InputTables(spark, data_dir)
    registry_log = inputs.table("registry_log")
    return sales.trace_revenue_lineage(
        inputs.sold_lines(), inputs.manifests(), registry_log
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and status."""
    return sales.estimate_order_value_percentiles(
        InputTables(spark, data_dir).order_totals()
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and estimate daily, weekly and monthly active customers."""
    orders = InputTables(spark, data_dir).current(ORDERS, ["order_customer_id"])
    sketches = Lake.create(spark).store(
        "marts/daily_buyers", sales.build_daily_buyer_sketches(orders)
    )
    return sales.active_customers(sketches)
