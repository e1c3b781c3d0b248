"""Tests for the quality gate and the gold load."""

from __future__ import annotations

from datetime import timedelta
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, make_df, values
from tillhouse.entities import CUSTOMERS, ORDERS, Entity, Field
from tillhouse.errors import DuplicateKeyError, QualityGateError
from tillhouse.jobs import gate, gold
from tillhouse.jobs.gold import GoldTable
from tillhouse.storage.catalog import register_for_reporting
from tillhouse.storage.keyed import MIN_KEYS_PER_RANGE

MONDAY, TUESDAY, WEDNESDAY = (day(f"2026-03-0{n}") for n in (2, 3, 4))
DISTANT_KEY = 5 * MIN_KEYS_PER_RANGE


def order(key, status="PAID", on=MONDAY, customer=7, age=1) -> tuple:
    return (
        key,
        at(f"{on - timedelta(age)} 10:00"),
        customer,
        status,
        f"{on:%a}",
        on,
        None,
    )


@pytest.fixture
def orders(spark):
    return lambda *rows: make_df(spark, ORDERS.schema, rows)


@pytest.fixture
def customers(spark):
    blank_fields = dict.fromkeys(CUSTOMERS.columns[1:], "")
    customer_row = blank_fields | {
        "customer_id": 7,
        "batch_id": "people",
        "ingest_date": MONDAY,
    }
    return make_df(spark, CUSTOMERS.schema, [customer_row])


def test_load_rewrites_only_affected_key_ranges(lake, orders):
    table = GoldTable(lake, ORDERS)
    table.load(orders(order(1), order(DISTANT_KEY, "PLACED"), order(DISTANT_KEY + 1)))
    unaffected_files = table.table.read([0]).inputFiles()
    for _ in range(2):
        table.load(
            orders(
                order(DISTANT_KEY, "HELD", TUESDAY), order(DISTANT_KEY, "OK", WEDNESDAY)
            )
        )
        stored = values(table.read(), "order_id", "order_status")
        assert stored == [(1, "PAID"), (DISTANT_KEY, "OK"), (DISTANT_KEY + 1, "PAID")]
    assert table.table.read([0]).inputFiles() == unaffected_files
    status_stats_df = table.statistics().filter("field_name = 'order_status'")
    assert values(status_stats_df, "row_count", "max_bytes", "approx_distinct") == [
        (3, 4, 2)
    ]


def test_load_refreshes_statistics_left_stale_by_upsert(lake, orders):
    table = GoldTable(lake, ORDERS)
    table.load(orders(order(1)))
    table.upsert(orders(order(DISTANT_KEY)))
    table.load(orders(order(2)))
    assert set(values(table.statistics(), "row_count")) == {3}


def test_empty_retry_deletes_batch_rows_from_gold(spark, lake, orders):
    table = GoldTable(lake, ORDERS)
    table.upsert(orders(order(1), order(2, on=TUESDAY), order(DISTANT_KEY, on=TUESDAY)))
    table.upsert(orders(), retried=make_df(spark, "batch_id string", [("Tue",)]))
    assert values(table.read(), "order_id") == [1]


def test_upsert_supports_string_and_composite_keys(spark, lake):
    key_fields = Field("store", required=True), Field("shelf", "int", required=True)
    stock = Entity("stock", ("store", "shelf"), (*key_fields, Field("units", "int")))
    table = GoldTable(lake, stock)
    for rows in ([("a", 1, 5), ("a", 2, 5), ("", 1, 5)], [("a", 2, None), ("b", 1, 6)]):
        table.upsert(
            make_df(spark, stock.schema, [(*row, "batch", MONDAY) for row in rows])
        )
    stored = values(table.read(), *stock.columns)
    assert stored == [("", 1, 5), ("a", 1, 5), ("a", 2, None), ("b", 1, 6)]


def test_key_audit_fails_on_duplicate_key(lake, orders):
    table = GoldTable(lake, ORDERS)
    silver_dfs = {ORDERS: orders(order(1), order(2))}
    table.upsert(orders(order(1)))
    assert values(gold.audit_keys(lake, silver_dfs), "gold_rows", "lost_keys") == [
        (1, 1)
    ]
    table.table.append(table.table.read())
    with pytest.raises(DuplicateKeyError, match="orders"):
        gold.audit_keys(lake, silver_dfs)


def test_quality_gate_runs_all_checks_despite_failures(lake, orders, customers):
    invalid = [
        order(2, on=TUESDAY, age=7),
        order(2, None, TUESDAY),
        order(3, on=TUESDAY, age=8),
    ]
    orders_df = orders(order(1), *invalid, order(4, on=TUESDAY, customer=99))
    results_df = gate.run(lake, {ORDERS: orders_df, CUSTOMERS: customers}, [TUESDAY])
    assert values(results_df, "check_name", "failures", "status") == [
        ("duplicate_pk", 1, "fail"),
        ("freshness", 1, "fail"),
        ("null_check", 1, "fail"),
        ("orphan_fk_orders", 1, "fail"),
        ("row_count_delta", 0.75, "warn"),
    ]
    with pytest.raises(QualityGateError, match="orders freshness: 1"):
        gate.enforce(results_df)


def test_failure_blocks_ingest_date_but_warning_does_not(lake, orders, customers):
    volume_spike = order(2, on=TUESDAY), order(3, on=TUESDAY)
    orders_df = orders(
        order(1), *volume_spike, order(1, "HELD", WEDNESDAY, customer=99)
    )
    gold.load_with_quality_gate(lake, {CUSTOMERS: customers, ORDERS: orders_df})

    stored = values(GoldTable(lake, ORDERS).read(), "order_id", "batch_id")
    assert stored == [(1, "Mon"), (2, "Tue"), (3, "Tue")]
    assert values(lake.table("audit/blocked_dates").read(), "ingest_date") == [
        WEDNESDAY
    ]
    assert values(lake.registry.log(), "batch_id", "stage") == [
        (batch, stage)
        for batch in ("Mon", "Tue", "people")
        for stage in ("DQ_PASSED", "LOADED")
    ]


def test_reporting_tables_are_bucketed_and_have_statistics(spark, lake, orders):
    database = f"test_{uuid4().hex}"
    df = orders(*(order(n, customer=n % 9) for n in range(50)))
    for _ in range(2):
        table_df = register_for_reporting(lake, database, ORDERS, df, buckets=4)
    metadata = dict(
        values(spark.sql(f"DESC EXTENDED {database}.orders"), "col_name", "data_type")
    )
    assert (
        "order_date" in metadata["Sort Columns"] and "50 rows" in metadata["Statistics"]
    )
    per_customer_df = table_df.groupBy("order_customer_id").agg(F.max("order_date"))
    assert (
        "Exchange"
        not in spark.sql("EXPLAIN SELECT * FROM {t}", t=per_customer_df).first().plan
    )
    assert len(table_df.inputFiles()) <= 4
