"""Customer analytics on masked data. `order_totals` arguments come from `sales.order_totals`.

Orders can be heavily skewed towards one customer, so they are pre-aggregated per customer and
day (or month) before any window function runs over a customer's history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import trunc_to_month
from tillhouse.functions.values import mask
from tillhouse.operators import graphs, sales
from tillhouse.operators.joins import lookup_join, salted_lookup_join
from tillhouse.operators.running import exact_percentile, rank_values
from tillhouse.storage.scratch import materialize

QUINTILES = (20, 40, 60, 80)
RANK_BLOCK_WIDTH = 10_000


def build_period_report(
    order_totals: DataFrame, customers: DataFrame, start: date, end: date
) -> DataFrame:
    """Summarize each customer's orders in [start, end), adding `customer_state` where known."""
    order_date = F.col("order_date")
    period_totals = (
        order_totals.filter((order_date >= start) & (order_date < end))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            *sales.sum_columns(*sales.LINE_TOTALS),
            F.max(order_date).alias("last_order_at"),
        )
    )
    enriched_df = period_totals.join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    return enriched_df.select(
        "customer_id", "customer_state", *period_totals.columns[1:]
    )


def acquisition_cohorts(order_totals: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by the month of first order."""
    monthly_totals = order_totals.groupBy(
        "customer_id", trunc_to_month("order_day").alias("month")
    ).agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = (
        monthly_totals.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            *sales.sum_columns("orders", "revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "orders",
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_size).alias(
            "cumulative_revenue_per_customer"
        ),
    )


def repeat_purchases(order_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the order count, revenue and days between orders for each known customer."""
    daily_totals = order_totals.groupBy("customer_id", "order_day").agg(
        F.count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.min("order_date").alias("first_at"),
        F.max("order_date").alias("last_at"),
    )
    next_order_day = F.lead("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    daily_totals = daily_totals.withColumn(
        "to_next_day", F.datediff(next_order_day, "order_day")
    )
    same_day_gap = F.when(F.col("orders") > 1, 0)
    span_days = F.datediff(F.max("order_day"), F.min("order_day"))
    histories = daily_totals.groupBy("customer_id").agg(
        *sales.sum_columns("orders", "revenue"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
        F.min_by(F.coalesce(same_day_gap, "to_next_day"), "order_day").alias(
            "days_to_second"
        ),
        F.try_divide(span_days, F.sum("orders") - 1).alias("mean_gap_days"),
        F.max(F.coalesce("to_next_day", same_day_gap)).alias("max_gap_days"),
    )
    return (
        customers.select("customer_id", F.col("customer_email").alias("email_hash"))
        .join(histories, "customer_id", "left")
        .fillna(0, ["orders", "revenue"])
        .withColumn("is_repeat", F.col("orders") > 1)
    )


def purchase_profiles(order_totals: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer with an order."""
    return order_totals.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_day")).alias("recency_days"),
        F.count("*").alias("orders"),
        *sales.sum_columns("revenue", "revenue_cents"),
    )


def segments(profiles: DataFrame) -> DataFrame:
    """Score each RFM metric in `purchase_profiles` from 1 to 5 by its exact quintile.

    Ties get the same score. Only the twelve quintile boundaries are collected to the driver.
    """
    profiles = materialize(profiles.drop("revenue"))
    metrics = {
        "r_score": -F.col("recency_days").cast("bigint"),
        "f_score": F.col("orders"),
        "m_score": F.col("revenue_cents"),
    }
    unpivoted_df = profiles.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    boundaries = dict(
        rank_values(unpivoted_df, ["score"], "merit", RANK_BLOCK_WIDTH)
        .groupBy("score")
        .agg(F.array(*(exact_percentile("merit", percent) for percent in QUINTILES)))
        .collect()
    )

    def score_metric(name: str) -> Column:
        return sum(
            ((metrics[name] > b).cast("int") for b in boundaries.get(name, ())),
            F.lit(1),
        )

    scored_df = profiles.withColumns({name: score_metric(name) for name in metrics})
    return scored_df.withColumn(
        "segment", F.concat(*(F.col(name).cast("string") for name in metrics))
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared email or address.

    To avoid pairwise comparisons, each account links to the lowest customer ID for each of its
    match keys. Connected components are then computed only over the edges between those IDs.
    """
    email, street, zipcode = map(
        F.col, ("customer_email", "customer_street", "customer_zipcode")
    )
    email_key = F.struct(email.alias("value"), F.lit("").alias("zipcode"))
    address_key = F.struct(street.alias("value"), zipcode.alias("zipcode"))
    match_keys = F.array(
        F.when(email != mask(F.lit("")), email_key),
        F.when((street != "") & (zipcode != ""), address_key),
    )
    accounts = materialize(
        customers.select("customer_id", F.array_compact(match_keys).alias("traits"))
    )
    members = materialize(
        _find_anchor_accounts(accounts.select("customer_id", F.inline("traits")))
    )

    edges = (
        members.filter(F.col("anchor") != F.col("other"))
        .select("anchor", "other")
        .distinct()
    )
    components = graphs.connected_components(edges).withColumnRenamed("node", "anchor")
    anchors = members.groupBy("anchor").count().join(components, "anchor", "left")
    anchors = anchors.withColumn("component", F.coalesce("component", "anchor"))
    groups = anchors.groupBy("component").agg(
        F.min("anchor").alias("group_id"), F.sum("count").alias("group_size")
    )
    anchor_groups = lookup_join(anchors, groups, "component")
    member_groups = salted_lookup_join(
        members, anchor_groups, ["anchor"], "customer_id"
    )
    return accounts.join(member_groups, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _find_anchor_accounts(account_keys: DataFrame) -> DataFrame:
    """Link each account to the lowest customer ID for each match key it shares with another.

    Return the smaller of these IDs as `anchor` and the larger as `other`.
    """
    join_keys = ["value", "zipcode"]
    key_stats = account_keys.groupBy(join_keys).agg(
        F.min("customer_id").alias("first"), F.count("*").alias("n")
    )
    matched_df = salted_lookup_join(
        account_keys,
        key_stats.filter(F.col("n") > 1),
        join_keys,
        "customer_id",
        "inner",
    )
    return matched_df.groupBy("customer_id").agg(
        F.min("first").alias("anchor"), F.max("first").alias("other")
    )
