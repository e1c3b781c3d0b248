"""Forecast daily units sold per category.

Daily sales for a single category are noisy, so only the recent level is estimated per category.
Weekly seasonality is estimated across all categories. Both estimates are robust to outliers, since
one bulk order can outweigh a month of sales and a missed load looks like zero sales. The model
uses only aggregations, so it scales to any number of categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import coalesce_to_zero
from tillhouse.operators.joins import lookup_join

HORIZON_DAYS = 14
SEASONALITY_WINDOW_DAYS = 56
LEVEL_WINDOW_DAYS = 28

# Fraction of days dropped from each tail when computing a category's level as a trimmed mean.
TRIM_FRACTION = 0.125


def aggregate_daily_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the units in `sales.sold_lines` per category and day, excluding unknown products."""
    product_units = lines.groupBy("product_id", "order_day").agg(
        F.sum("quantity").alias("units")
    )
    product_categories = products.select(
        "product_id", F.col("product_category_id").alias("category_id")
    )
    by_category = lookup_join(
        product_units, product_categories, "product_id", "inner"
    ).groupBy("category_id", "order_day")
    return by_category.agg(F.sum("units").alias("units"))


def forecast(
    daily_units: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return `forecast_units` per category and `forecast_day`.

    `daily_units` is the output of `aggregate_daily_units`. Only days before `start_date` are used.
    """
    age_days = F.datediff(F.lit(start_date), "order_day")
    history = daily_units.filter(age_days > 0).withColumn(
        "units", F.greatest("units", F.lit(0))
    )

    def median_total(weekday: int) -> Column:
        in_sample = (F.weekday("order_day") == weekday) & (
            age_days <= SEASONALITY_WINDOW_DAYS
        )
        return F.greatest(F.median(F.when(in_sample, F.col("total"))), F.lit(1.0))

    totals = history.groupBy("order_day").agg(F.sum("units").alias("total"))
    history_days, *seasonality = totals.agg(
        F.max(age_days), *map(median_total, range(7))
    ).first()

    def seasonal_factor(date_column: str) -> Column:
        return F.get(F.lit(seasonality), F.weekday(date_column))

    window_days = min(history_days or 1, LEVEL_WINDOW_DAYS)
    trim_days = int(window_days * TRIM_FRACTION)
    retained_days = window_days - 2 * trim_days
    # Days without sales have no row. They would sort last and add nothing to the sum.
    adjusted_units = F.collect_list(
        F.when(age_days <= window_days, F.col("units") / seasonal_factor("order_day"))
    )
    trimmed_units = F.slice(
        F.sort_array(adjusted_units, asc=False), trim_days + 1, retained_days
    )
    level = (
        F.aggregate(trimmed_units, F.lit(0.0), lambda acc, x: acc + x) / retained_days
    )

    forecast_days = F.explode(
        F.sequence(F.lit(start_date), F.date_add(F.lit(start_date), horizon_days - 1))
    )
    levels = history.groupBy("category_id").agg(level.alias("level"))
    forecast_units = (F.col("level") * seasonal_factor("forecast_day")).alias(
        "forecast_units"
    )
    return levels.withColumn("forecast_day", forecast_days).select(
        "category_id", "forecast_day", forecast_units
    )


def backtest(
    daily_units: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Join the `forecast` to actual sales and a seasonal naive baseline.

    The baseline is the units sold on the same weekday in the week before `start_date`.
    """

    def rename_columns(units_column: str, date_column: str) -> DataFrame:
        return daily_units.withColumnsRenamed(
            {"order_day": date_column, "units": units_column}
        )

    offset = F.datediff("forecast_day", F.lit(start_date)) % 7
    return (
        forecast(daily_units, start_date, horizon_days)
        .withColumn("baseline_day", F.date_add(F.lit(start_date), offset - 7))
        .join(
            rename_columns("actual_units", "forecast_day"),
            ["category_id", "forecast_day"],
            "left",
        )
        .join(
            rename_columns("baseline_units", "baseline_day"),
            ["category_id", "baseline_day"],
            "left",
        )
        .select(
            "category_id",
            "forecast_day",
            *coalesce_to_zero("actual_units", "baseline_units"),
            "forecast_units",
        )
    )


def sum_absolute_errors(backtest_results: DataFrame) -> DataFrame:
    """Sum the actual units and the absolute forecast and baseline errors of a `backtest`."""
    return backtest_results.agg(
        F.sum("actual_units").alias("actual_units"),
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(F.col("baseline_units") - F.col("actual_units"))).alias(
            "baseline_error"
        ),
    )
