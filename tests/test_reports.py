"""Test sales, customer and product reports on small datasets that can be verified by hand."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, make_df, values
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.functions.values import mask
from tillhouse.operators import audits, customers, products, quality, sales


def march_date(day_of_month: int):
    return day(f"2026-03-{day_of_month:02}")


def order(key: int, placed: int, ingest_day: int, customer: int = 7) -> tuple:
    return (
        key,
        at(f"{march_date(placed)} 10:00"),
        customer,
        "PAID",
        "batch",
        march_date(ingest_day),
    )


def item(key: int, order_id: int, amount: float, ingest_day: int) -> tuple:
    return key, order_id, 1, 1, amount, None, "batch", march_date(ingest_day)


def test_restatements_reflect_corrections_and_count_orders_without_items(spark):
    orders = [order(1, 1, 2), order(1, 3, 9), order(2, 5, 8), order(3, 6, 7)]
    items = [item(10, 1, 5.0, 2), item(10, 1, 6.0, 9), item(30, 3, 2.0, 7)]
    report_df = sales.compute_restatements(
        make_df(spark, ORDERS.schema, orders), make_df(spark, ORDER_ITEMS.schema, items)
    )
    assert values(report_df) == [
        (march_date(1), 1, 1, 5.0, 0, 0, 0.0, True),
        (march_date(3), 0, 0, 0.0, 1, 1, 6.0, True),
        (march_date(5), 0, 0, 0.0, 1, 0, 0.0, True),
        (march_date(6), 1, 1, 2.0, 1, 1, 2.0, False),
    ]


def test_reverting_to_earlier_price_starts_new_period(spark):
    prices = {1: 5.0, 2: 5.0, 4: None, 5: None, 6: 5.0}
    rows = [
        (1, 2, "Ball", "", price, "", "batch", march_date(n))
        for n, price in prices.items()
    ]
    periods_df = products.build_price_periods(
        make_df(spark, PRODUCTS.schema, rows)
    ).drop("product_id")
    assert values(periods_df) == [
        (march_date(1), march_date(4), 5.0),
        (march_date(4), march_date(6), None),
        (march_date(6), None, 5.0),
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    rows = [
        (n, 10 * n, 1 if n < 4 else 9, cents)
        for n, cents in enumerate([-5, 0, 0, 10**12, 7])
    ]
    schema = "customer_id long, recency_days int, orders long, revenue_cents long"
    profiles_df = make_df(spark, schema, rows)
    scored = values(customers.segments(profiles_df), "customer_id", "segment")
    assert [segment for _, segment in scored] == ["511", "412", "312", "215", "154"]


def test_identity_resolution_is_transitive_and_ignores_blank_attributes(spark):
    # Emails and addresses are synthetic.
    accounts = [
        (1, "a@example.com", "1 Elm St", "111"),
        (2, "b@example.com", "1 Elm St", "111"),
        (3, "b@example.com", "2 Oak St", "222"),
        (4, "crowd@example.com", "2 Oak St", "222"),
        (5, "", "1 Elm St", None),
        (6, "", "1 Elm St", None),
        (7, "A@example.com", "", "111"),
        *((n, "crowd@example.com", None, None) for n in range(100, 3100)),
    ]
    schema = "customer_id long, customer_email string, customer_street string, customer_zipcode string"
    masked_df = make_df(spark, schema, accounts).withColumn(
        "customer_email", mask("customer_email")
    )
    groups_df = (
        customers.resolve_identities(masked_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert values(groups_df) == [(1, 3004, 3004), (5, 1, 1), (6, 1, 1), (7, 1, 1)]


def test_daily_sketches_merge_across_days_without_orders(spark):
    buyers = {1: range(3000), 2: range(2000, 2500), 8: [0, 0, -1], 31: [2**63 - 1]}
    rows = [
        order(0, placed, placed, buyer_id)
        for placed, ids in buyers.items()
        for buyer_id in ids
    ]
    sketches_df = sales.build_daily_buyer_sketches(make_df(spark, ORDERS.schema, rows))
    for date, _, *estimates in values(sales.active_customers(sketches_df)):
        exact_counts = [
            len(
                {
                    row[2]
                    for row in rows
                    if date - timedelta(window_days) < row[1].date() <= date
                }
            )
            for window_days in (1, 7, 30)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_column_statistics_distinguish_blank_from_null(spark):
    rows = [
        {"customer_id": n, "customer_city": c}
        for n, c in enumerate([None, "", " ", "Å", "å"])
    ]
    summaries = audits.column_summaries(
        make_df(spark, CUSTOMERS.schema, rows), CUSTOMERS
    )
    stats = {
        name: metrics
        for name, *metrics in values(audits.compute_column_statistics(summaries))
    }
    assert stats["customer_city"] == [5, 1, 2, 4]
    assert stats["customer_state"] == [5, 5, None, 0]


def test_finds_heavy_hitter_at_exactly_one_percent_across_partitions(spark):
    row_id = F.col("id")
    hot_key = F.when(row_id % 100 == 0, -1).when((row_id % 100 == 1) & (row_id > 1), -2)
    key_col = F.when(row_id < 20_000, hot_key.otherwise(row_id)).alias("key")
    df = spark.range(0, 60_000, numPartitions=9).select(key_col)
    assert values(quality.find_heavy_hitters(df, ["key"])) == [("key", -1, 200, 20_000)]
