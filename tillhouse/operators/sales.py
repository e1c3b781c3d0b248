"""Sales and revenue reports.

Unless noted otherwise, inputs are current rows, one per key, as stored in the gold layer.
Orders of every status are included. A sold line is an item with a matching order, and it takes
that order's date. Where possible, items are pre-aggregated per order before joining to orders.
Line-level joins take `hot_keys`, the result of `find_frequent_values` on the foreign key columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import BATCH_COLUMNS, ORDER_ITEMS
from tillhouse.functions import sketches
from tillhouse.functions.logic import holds
from tillhouse.functions.times import trunc_to_month
from tillhouse.operators import marks
from tillhouse.operators.frames import explode_trailing_window
from tillhouse.operators.joins import HotKeys, lookup_join
from tillhouse.policy import MONEY_TOLERANCE

LINE_TOTALS = ["line_count", "units", "revenue"]
PERCENTILE_ACCURACY = 2_000


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Rename order columns for reporting, add `order_day` and drop the batch columns."""
    renamed = orders.withColumnRenamed("order_customer_id", "customer_id")
    return renamed.withColumn("order_day", F.to_date("order_date")).drop(*BATCH_COLUMNS)


def select_order_lines(items: DataFrame) -> DataFrame:
    """Rename order item columns for reporting."""
    return items.withColumnsRenamed(
        {
            "order_item_order_id": "order_id",
            "order_item_product_id": "product_id",
            "order_item_quantity": "quantity",
            "order_item_subtotal": "subtotal",
            "order_item_product_price": "price",
        }
    )


def line_totals() -> list[Column]:
    """Return the aggregate expressions for `LINE_TOTALS`."""
    return [
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("subtotal").alias("revenue"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return every order with its `LINE_TOTALS` and `revenue_cents`, or zeros if it has no items."""
    cents = F.round(F.round("subtotal", 2) * 100).try_cast("bigint")
    measures = [*line_totals(), F.sum(cents).alias("revenue_cents")]
    per_order = select_order_lines(items).groupBy("order_id").agg(*measures)
    joined = select_order_headers(orders).join(per_order, "order_id", "left")
    return joined.fillna(0, [*LINE_TOTALS, "revenue_cents"])


def join_dimension(
    lines: DataFrame,
    dimension: DataFrame,
    join_key: str,
    hot_keys: HotKeys | None,
    how: str = "left",
) -> DataFrame:
    """Join lines to their order, product or customer, salting hot keys by item ID."""
    source_columns = {
        "order_id": "order_item_order_id",
        "product_id": "order_item_product_id",
        "customer_id": "order_customer_id",
    }
    hot_values = (hot_keys or {}).get(source_columns[join_key], ())
    return lookup_join(
        lines, dimension, join_key, how, hot=hot_values, spread_by="order_item_id"
    )


def sold_lines(
    orders: DataFrame, items: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    return join_dimension(
        select_order_lines(items),
        select_order_headers(orders),
        "order_id",
        hot_keys,
        "inner",
    )


def build_product_hierarchy(
    products: DataFrame, categories: DataFrame, departments: DataFrame | None = None
) -> DataFrame:
    """Enrich products with their category and department, where available."""
    category_lookup = categories.select(
        "category_id",
        "category_name",
        F.col("category_department_id").alias("department_id"),
    )
    if departments is not None:
        category_lookup = category_lookup.join(
            departments.drop(*BATCH_COLUMNS), "department_id", "left"
        )
    catalog = products.drop(*BATCH_COLUMNS).withColumnRenamed(
        "product_category_id", "category_id"
    )
    return lookup_join(catalog, category_lookup, "category_id")


def sales_fact(
    lines: DataFrame,
    customers: DataFrame,
    hierarchy: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Enrich `sold_lines` with the customer's state and the product hierarchy, excluding PII."""
    customer_states = customers.select("customer_id", "customer_state")
    lines_with_state = join_dimension(lines, customer_states, "customer_id", hot_keys)
    return join_dimension(lines_with_state, hierarchy, "product_id", hot_keys).select(
        "order_item_id",
        "order_id",
        "order_day",
        "order_status",
        "customer_id",
        "customer_state",
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "department_id",
        "department_name",
        "quantity",
        "subtotal",
        "batch_id",
    )


def summarize_by_status(totals: DataFrame) -> DataFrame:
    """Aggregate `order_totals` by day and status. `sold_orders` excludes orders without items."""
    return totals.groupBy("order_day", "order_status").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("line_count") > 0).alias("sold_orders"),
        *sum_columns(*LINE_TOTALS),
    )


def daily_sales(totals: DataFrame) -> DataFrame:
    """Aggregate `order_totals` by day, with trailing 7-day, week-ago and month-to-date revenue."""
    daily_totals = totals.groupBy("order_day").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        *sum_columns(*LINE_TOTALS),
    )

    def sum_days(name: str, min_days_ago: int, max_days_ago: int) -> Column:
        return F.sum(
            F.when(F.col("days_ago").between(min_days_ago, max_days_ago), F.col(name))
        )

    daily_metrics = (
        explode_trailing_window(daily_totals, "order_day", 7)
        .groupBy("order_day")
        .agg(
            *(sum_days(name, 0, 0).alias(name) for name in daily_totals.columns[1:]),
            (sum_days("revenue", 0, 0) / sum_days("orders", 0, 0)).alias(
                "avg_order_value"
            ),
            sum_days("revenue", 0, 6).alias("revenue_7d"),
            sum_days("revenue", 7, 7).alias("revenue_week_before"),
        )
        .filter(F.col("orders").isNotNull())
    )
    mtd_window = Window.partitionBy(trunc_to_month("order_day")).orderBy("order_day")
    return daily_metrics.withColumn(
        "revenue_month_to_date", F.sum("revenue").over(mtd_window)
    )


def billing_findings(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders with no header, no lines, mismatched amounts or unpriced lines."""
    expected = F.col("quantity") * F.col("price")
    billing_totals = (
        select_order_lines(items)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
            F.count_if(F.abs(F.col("subtotal") - expected) > MONEY_TOLERANCE).alias(
                "mismatched_lines"
            ),
            F.sum("subtotal").alias("billed"),
            F.sum(F.coalesce(expected, "subtotal")).alias("expected"),
        )
    )
    measure_columns = billing_totals.columns[1:]
    finding = (
        F.when(F.col("order_day").isNull(), "no_order")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("mismatched_lines") > 0, "amount_mismatch")
        .when(F.col("unpriced_lines") > 0, "unpriced")
    )
    return (
        select_order_headers(orders)
        .join(billing_totals, "order_id", "full")
        .fillna(0, measure_columns)
        .select("order_id", "order_day", finding.alias("finding"), *measure_columns)
        .filter(F.col("finding").isNotNull())
    )


def _with_validity_interval(silver: DataFrame, key: str) -> DataFrame:
    """Add the ingest date interval [known_from, known_until) in which each version was current."""
    history_window = Window.partitionBy(key).orderBy("ingest_date")
    return silver.withColumns(
        {
            "known_from": F.col("ingest_date"),
            "known_until": F.lead("ingest_date").over(history_window),
        }
    )


def compute_restatements(
    silver_orders: DataFrame, silver_items: DataFrame
) -> DataFrame:
    """Compare each day's sales as first reported the next morning with their current values.

    Takes silver rows because it needs the full version history. Each version is valid until the
    next arrives, so one point-in-time join yields all initial reports without a rebuild per day.
    """
    report_date = F.date_add("order_day", 1)
    known_until = F.col("known_until")
    view_filters = {
        "first": (F.col("known_from") <= report_date)
        & ~holds(known_until <= report_date),
        "final": known_until.isNull(),
    }
    headers = (
        select_order_headers(_with_validity_interval(silver_orders, "order_id"))
        .select(
            "order_id",
            "order_day",
            *(is_valid.alias(view) for view, is_valid in view_filters.items()),
        )
        .filter(F.col("first") | F.col("final"))
    )
    item_totals = (
        select_order_lines(_with_validity_interval(silver_items, "order_item_id"))
        .groupBy("order_id", "known_from", "known_until")
        .agg(*line_totals())
    )

    def build_measures(view: str) -> list[Column]:
        is_in_view = F.col(view) & F.isnotnull("known_from") & view_filters[view]
        return [
            F.col(view).cast("bigint").alias(f"{view}_orders"),
            F.sum(F.when(is_in_view, F.col("units")).otherwise(0)).alias(
                f"{view}_units"
            ),
            F.sum(F.when(is_in_view, F.col("revenue")).otherwise(0)).alias(
                f"{view}_revenue"
            ),
        ]

    per_order = (
        headers.join(item_totals, "order_id", "left")
        .groupBy(*headers.columns)
        .agg(*build_measures("first"), *build_measures("final"))
    )
    daily_totals = per_order.groupBy("order_day").agg(
        *sum_columns(*per_order.columns[len(headers.columns) :])
    )

    def abs_diff(measure: str) -> Column:
        return F.abs(F.col(f"final_{measure}") - F.col(f"first_{measure}"))

    is_restated = (abs_diff("orders") + abs_diff("units") > 0) | (
        abs_diff("revenue") > MONEY_TOLERANCE
    )
    return daily_totals.withColumn("restated", is_restated)


def trace_revenue_lineage(
    lines: DataFrame, manifests: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Aggregate `sold_lines` by day and batch, with each batch's source and load time."""
    batch_totals = lines.groupBy("order_day", "batch_id").agg(*line_totals())
    batch_sources = manifests.select("batch_id", "source_name", "s3_prefix")
    lineage = batch_totals.join(batch_sources, "batch_id", "left").join(
        marks.get_loaded_batch_ids(load_log, ORDER_ITEMS.name), "batch_id", "left"
    )
    is_traceable = F.col("s3_prefix").isNotNull() & F.col("loaded_at").isNotNull()
    return lineage.select(
        *batch_totals.columns,
        "source_name",
        "s3_prefix",
        "loaded_at",
        is_traceable.alias("traceable"),
    )


def estimate_order_value_percentiles(totals: DataFrame) -> DataFrame:
    """Compute the min, max and approximate percentiles of order value by month and status."""
    percents = (50, 90, 99)
    estimates = F.percentile_approx(
        "revenue", [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    sold_orders = totals.filter(F.col("line_count") > 0)
    return sold_orders.groupBy(
        trunc_to_month("order_day").alias("order_month"), "order_status"
    ).agg(
        F.count("*").alias("orders"),
        F.min("revenue").alias("min_value"),
        F.max("revenue").alias("max_value"),
        *(
            estimates[index].alias(f"p{percent}_value")
            for index, percent in enumerate(percents)
        ),
    )


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build daily order counts and distinct-buyer sketches, mergeable over any date range."""
    buyer_sketch = sketches.distinct_sketch(F.col("customer_id"))
    by_day = select_order_headers(orders).groupBy("order_day")
    return by_day.agg(F.count("*").alias("orders"), buyer_sketch.alias("buyers"))


def active_customers(
    daily_sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows from `build_daily_buyer_sketches` alone."""

    def mask_outside_window(days: int, column: str) -> Column:
        return F.when(F.col("days_ago") < days, F.col(column))

    estimates = (
        sketches.distinct_estimate(mask_outside_window(days, "buyers")).alias(
            f"customers_{days}d"
        )
        for days in window_days
    )
    return (
        explode_trailing_window(daily_sketches, "order_day", max(window_days) - 1)
        .groupBy("order_day")
        .agg(F.sum(mask_outside_window(1, "orders")).alias("orders"), *estimates)
        .filter(F.col("orders").isNotNull())
    )
