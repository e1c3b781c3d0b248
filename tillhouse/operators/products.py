"""Product and category sales reports. `lines` is the output of `sales.sold_lines`."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.logic import holds, coalesce_to_zero
from tillhouse.functions.times import trunc_to_week
from tillhouse.operators import sales
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.operators.running import rank_values
from tillhouse.policy import MONEY_TOLERANCE
from tillhouse.storage.scratch import materialize

CATEGORY_KEY = ["department_id", "category_id"]
PERIOD_DAYS = 28
RANK_BLOCK_UNITS = 10_000
ROLLED_UP_LINES_PER_TASK = 500_000


def product_movement(
    lines: DataFrame, products: DataFrame, end_date: date
) -> DataFrame:
    """Compute each product's sales, category rank and two-period trend up to `end_date`."""
    period = F.floor(F.datediff(F.lit(end_date), "order_day") / PERIOD_DAYS)
    product_sales = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("subtotal").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(period == 0, F.col("quantity"))).alias("units_28d"),
        F.sum(F.when(period == 1, F.col("quantity"))).alias("units_prior_28d"),
        F.max("order_day").alias("last_sold_on"),
    )
    catalog = products.select(
        "product_id", F.col("product_category_id").alias("category_id")
    )
    metrics = materialize(catalog.join(product_sales, "product_id", "left").fillna(0))

    ranks = rank_values(metrics, ["category_id"], "units_28d", RANK_BLOCK_UNITS)
    higher_ranked_count = F.col("total") - F.col("below") - F.col("ties")
    current_units = F.col("units_28d")
    prior_units = F.col("units_prior_28d")
    movement = (
        F.when(F.col("last_sold_on").isNull(), "never_sold")
        .when(current_units == 0, "idle")
        .when(current_units > prior_units, "rising")
        .when(current_units < prior_units, "falling")
        .otherwise("steady")
    )
    ranked = lookup_join(
        metrics,
        ranks,
        ["units_28d", "category_id"],
        "inner",
        hot=[0],
        spread_by="product_id",
    )
    return ranked.select(
        *metrics.columns,
        (higher_ranked_count + 1).cast("int").alias("category_rank"),
        movement.alias("movement"),
    )


def category_movement(
    orders: DataFrame,
    items: DataFrame,
    hierarchy: DataFrame,
    hot_keys: HotKeys | None = None,
    item_count: int | None = None,
) -> DataFrame:
    """Compute weekly category, department and total sales, with unit shares and prior-week units.

    The join co-locates each order's few category subtotals in one partition. They are rolled up
    there, so distinct order counts at every level are plain counts and need no extra shuffle.

    The subtotals are small when shuffled but expand in the rollup, so the partition count is
    derived from the item count. Pass an upper bound as `item_count` to avoid counting the items.
    """
    item_count = items.count() if item_count is None else item_count
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(item_count / ROLLED_UP_LINES_PER_TASK), parallelism)
    categories = hierarchy.select("product_id", *CATEGORY_KEY)
    order_weeks = orders.select(
        "order_id", trunc_to_week("order_date").alias("week_start")
    )
    category_subtotals = (
        sales.join_dimension(
            sales.select_order_lines(items), categories, "product_id", hot_keys
        )
        .groupBy("order_id", *CATEGORY_KEY)
        .agg(*sales.line_totals())
        .repartition(num_partitions, "order_id")
        .join(order_weeks.repartition(num_partitions, "order_id"), "order_id")
    )

    def build_rollup_level(name: str, *keys: str) -> Column:
        ids = (
            F.when(F.lit(column in keys), F.col(column)).alias(column)
            for column in CATEGORY_KEY
        )
        return F.struct(F.lit(name).alias("level"), *ids)

    levels = F.array(
        build_rollup_level("category", *CATEGORY_KEY),
        build_rollup_level("department", "department_id"),
        build_rollup_level("total"),
    )
    group_keys = ["level", *CATEGORY_KEY]
    weekly_sales = (
        category_subtotals.select(
            "order_id", "week_start", "units", "revenue", F.inline(levels)
        )
        .groupBy("order_id", "week_start", *group_keys)
        .agg(*sales.sum_columns("units", "revenue"))
        .groupBy("week_start", *group_keys)
        .agg(*sales.sum_columns("units", "revenue"), F.count("*").alias("orders"))
    )
    total_units = F.max(F.when(F.col("level") == "total", F.col("units")))
    week_window = Window.partitionBy("week_start")
    prior_week_window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_sales.select(
        "*",
        F.try_divide("units", total_units.over(week_window)).alias("unit_share"),
        F.coalesce(F.sum("units").over(prior_week_window), F.lit(0)).alias(
            "units_week_before"
        ),
    )


def build_price_periods(silver_products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 intervals [valid_from, valid_to) for each product's list price."""
    history_window = Window.partitionBy("product_id").orderBy("ingest_date")
    is_first = F.lag("ingest_date").over(history_window).isNull()
    price_changed = ~F.col("product_price").eqNullSafe(
        F.lag("product_price").over(history_window)
    )
    period_starts = silver_products.withColumn(
        "starts", is_first | price_changed
    ).filter("starts")
    return period_starts.select(
        "product_id",
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(history_window).alias("valid_to"),
        "product_price",
    )


def aggregate_sales_by_price_period(
    lines: DataFrame, periods: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Sum sales and count lines sold below list price per period from `build_price_periods`."""
    order_day = F.col("order_day")
    is_discounted = F.col("product_price") - F.col("price") > MONEY_TOLERANCE
    period_sales = (
        sales.join_dimension(lines, periods, "product_id", hot_keys, "inner")
        .filter(
            (order_day >= F.col("valid_from")) & ~holds(order_day >= F.col("valid_to"))
        )
        .groupBy("product_id", "valid_from")
        .agg(*sales.line_totals(), F.count_if(is_discounted).alias("discounted_lines"))
    )
    return periods.join(period_sales, ["product_id", "valid_from"], "left").select(
        *periods.columns, *coalesce_to_zero("units", "revenue", "discounted_lines")
    )
