"""Product and category reports for supply planning and pricing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CATEGORIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.models import demand
from tillhouse.operators import products, sales
from tillhouse.operators.joins import HotKeys
from tillhouse.plans.calendar import FORECAST_START, LAST_FULL_SALES_DAY
from tillhouse.plans.inputs import InputTables
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize


def _get_products_with_category(inputs: InputTables) -> DataFrame:
    return inputs.current(PRODUCTS, ["product_category_id"])


def _prepare_product_join(
    inputs: InputTables, product_details: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Materialize product details to give the planner size statistics, and find the hot keys."""
    materialized_details, hot_keys = run_concurrently(
        product_details.sparkSession,
        lambda: materialize(product_details),
        lambda: inputs.hot_keys(ORDER_ITEMS),
    )
    return materialized_details, hot_keys


def product_movement(
    spark: SparkSession, data_dir: str, last_day: date = LAST_FULL_SALES_DAY
) -> DataFrame:
    """Report each product's sales trend and its rank within its category."""
    inputs = InputTables(spark, data_dir)
    return products.product_movement(
        inputs.sold_lines(), _get_products_with_category(inputs), last_day
    )


def category_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly sales by category, by department and in total."""
    inputs = InputTables(spark, data_dir)
    hierarchy = sales.build_product_hierarchy(
        _get_products_with_category(inputs), inputs.current(CATEGORIES)
    )
    hierarchy, hot_keys = _prepare_product_join(inputs, hierarchy)
    items = inputs.current(ORDER_ITEMS, ["order_item_subtotal"])
    orders = inputs.current(ORDERS, ["order_date"])
    return products.category_movement(
        orders, items, hierarchy, hot_keys, inputs.raw(ORDER_ITEMS).count()
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's list price history, with sales for each price period."""
    inputs = InputTables(spark, data_dir)
    price_periods = products.build_price_periods(
        inputs.silver(PRODUCTS, ["product_price"])
    )
    price_periods, hot_keys = _prepare_product_join(inputs, price_periods)
    return products.aggregate_sales_by_price_period(
        inputs.sold_lines(hot_keys), price_periods, hot_keys
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Store a two-week unit forecast per category, with model and naive baseline errors."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.create(spark)
    daily_units = materialize(
        demand.aggregate_daily_units(
            inputs.sold_lines(), _get_products_with_category(inputs)
        )
    )
    forecast = lake.store(
        "models/demand/forecast", demand.backtest(daily_units, first_day)
    )
    lake.store("models/demand/errors", demand.sum_absolute_errors(forecast))
    return forecast
