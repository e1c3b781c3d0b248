"""Tests for shuffle volume and per-task data size."""

from __future__ import annotations

import re
from datetime import timedelta
from hashlib import sha256
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    at,
    day,
    make_df,
    make_raw_df,
    make_raw_schema,
    values,
)
from tests.test_scale import get_query_plan
from tillhouse import session
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, RETAIL
from tillhouse.jobs import channels, silver
from tillhouse.jobs.gold import GoldTable
from tillhouse.jobs.sales_summary import SalesSummary
from tillhouse.operators import audits, conform, products, versions
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.placement import TaskAssignment
from tillhouse.plans.quality.queries import dq_gate
from tillhouse.sources.manifest_documents import TABLE_SCHEMA
from tillhouse.storage import files, keyed, published, scratch

MONDAY = day("2026-03-02")
TUESDAY = day("2026-03-03")
BATCH_KEY_SCHEMA = "batch_id string, entity string"


def order(key, status="PAID", on=MONDAY, batch="batch") -> tuple:
    return key, "2026-03-01 10:00:00", 7, status, batch, on, at(f"{on} 02:00")


def make_typed_orders_df(spark, *rows):
    return conform.get_valid_rows(make_raw_df(spark, ORDERS, rows), ORDERS)


@pytest.fixture
def shuffles(monkeypatch):
    """Return a helper that counts shuffles of a column or of packed row versions.

    Each call covers only the writes made since the previous call.
    """
    plans, explain_lock = [], Lock()

    def capture_plan_and_write(df, *args):
        with explain_lock:
            plans.append("" if "gold_statistics" in args[0] else get_query_plan(df))
        files.write_parquet(df, *args)

    def count_shuffles(column="order_status"):
        matching_plans = "".join(plan for plan in plans if f"{column}#" in plan)
        plans.clear()
        exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", matching_plans)
        return sum(
            f"{column}#" in columns or "max#" in columns for columns in exchange_inputs
        )

    for module in (published, scratch):
        monkeypatch.setattr(module, "write_parquet", capture_plan_and_write)
    return count_shuffles


@pytest.fixture
def small_tasks(spark):
    """Lower the advisory partition size so that a few hundred rows fill a partition."""
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "16k")
    yield
    spark.conf.set(conf_key, original_value)


def publish_orders(lake, channel, rows):
    delivery = silver.Delivery(
        channel, make_df(lake.spark, BATCH_KEY_SCHEMA, [("batch", "orders")])
    )
    return silver.publish(
        lake, ORDERS, make_raw_df(lake.spark, ORDERS, rows), delivery=delivery
    )


def test_channels_sharing_batch_id_load_to_gold_with_one_shuffle_per_step(
    spark, lake, shuffles
):
    publish_orders(lake, silver.DATABASE_CHANNEL, [order(1), order(2), order(3)])
    assert shuffles() == 1
    silver_df = publish_orders(lake, "upload", [order(3, "SENT"), order(4)])
    assert shuffles() == 2
    GoldTable(lake, ORDERS).restate(silver_df.filter(F.col("order_id") > 1), [MONDAY])
    assert shuffles() == 1
    report_df = channels.Intake(lake, entities=[ORDERS]).report(
        make_df(spark, BATCH_KEY_SCHEMA, [])
    )
    counts = values(report_df, "channel", "silver_rows", "held_rows", "gold_rows")
    assert counts == [("database", 2, 0, 1), ("upload", 2, 0, 2)]


def test_deduplicates_hot_key_across_channels(lake, small_tasks):
    publish_orders(
        lake, silver.DATABASE_CHANNEL, [order(1, f"{n:04}") for n in range(1000)]
    )
    silver_df = publish_orders(lake, "upload", [order(1, "SENT")])
    assert values(silver_df, "order_status", "channel") == [("SENT", "upload")]
    assert lake.rejects(ORDERS).read().count() == 1000


def test_replay_and_before_after_comparison_each_shuffle_once(spark, lake, shuffles):
    table = GoldTable(lake, ORDERS)
    withdrawn = {"on": TUESDAY, "batch": "withdrawn"}
    orders_df = make_typed_orders_df(
        spark,
        order(1),
        order(1, **withdrawn),
        order(2, **withdrawn),
        order(3, on=TUESDAY),
    )

    def get_batch_id_by_key(column_name):
        df = table.read().select(F.lit("orders"), "order_id", "batch_id")
        return df.toDF("entity", "row_key", column_name)

    table.upsert(orders_df.filter("order_id < 3"))
    before_df = get_batch_id_by_key("before")
    _ = shuffles()
    table.restate(
        filter_by_keys(
            orders_df,
            make_df(spark, BATCH_KEY_SCHEMA, [("batch", "orders")]),
            "batch_id",
        ),
        [TUESDAY],
    )
    assert shuffles() == 1
    joined_df = audits.full_join_states(before_df, get_batch_id_by_key("after"))
    assert get_query_plan(joined_df).count(") Exchange") == 1
    assert values(joined_df.drop("entity")) == [
        (1, "withdrawn", "batch"),
        (2, "withdrawn", None),
        (3, None, "batch"),
    ]


def test_partition_discovery_uses_one_task_per_core_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    conf = session.configure_session(spark.newSession()).conf
    parallelism = conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    assert int(parallelism) == spark.sparkContext.defaultParallelism


def test_pending_batches_are_shuffled_once(spark, lake, shuffles):
    manifest = {"batch_id": "batch", "entity": "orders", "ingest_date": MONDAY}
    manifests_df = make_df(spark, TABLE_SCHEMA, [manifest])
    lake.registry.mark(manifests_df, "VALIDATED")
    raw_df = make_raw_df(
        spark, ORDERS, [order(1), order(1, "HELD"), order(2, on=TUESDAY)]
    )
    audit_df = silver.run_batches(lake, {ORDERS: raw_df}, manifests_df)
    assert values(audit_df, "ingest_date", "rows_in", "rows_out") == [(MONDAY, 2, 1)]
    assert shuffles() == 1


def item(key, quantity="2", on=MONDAY) -> tuple:
    return key, 1, 5, quantity, "3.0", "1.5", "batch", on, None


def test_rollup_partition_count_scales_with_item_count(spark):
    items_df = conform.get_valid_rows(
        make_raw_df(spark, ORDER_ITEMS, [item(1), item(2)]), ORDER_ITEMS
    )
    hierarchy_df = make_df(
        spark, "product_id long, department_id long, category_id long", [(5, 1, 1)]
    )
    orders_df = make_typed_orders_df(spark, order(1))
    item_count = 700 * products.ROLLED_UP_LINES_PER_TASK
    plan = get_query_plan(
        products.category_movement(
            orders_df, items_df, hierarchy_df, item_count=item_count
        )
    )
    assert len(re.findall(r"hashpartitioning\(order_id#\w+, 700\)", plan)) == 2
    weekly_df = products.category_movement(orders_df, items_df, hierarchy_df)
    assert values(weekly_df, "units", "orders") == [(4, 1)] * 3


def test_change_detection_prunes_stored_rows_by_key_range(spark, lake, monkeypatch):
    table, compared_keys = GoldTable(lake, ORDERS), []
    table.upsert(make_typed_orders_df(spark, order(1), order(20_000), order(40_000)))

    def spy_newer_than(incoming_df, stored_df, entity):
        compared_keys.extend(values(stored_df, "order_id"))
        return versions.newer_than(incoming_df, stored_df, entity)

    monkeypatch.setattr(keyed, "newer_than", spy_newer_than)
    changes_df = table.changes(
        make_typed_orders_df(spark, order(1, "HELD", TUESDAY), order(2))
    )
    assert values(changes_df, "order_id", "former.order_status") == [
        (1, "PAID"),
        (2, None),
    ]
    assert compared_keys == [1]


def test_sales_summary_writes_items_with_one_shuffle(spark, lake, shuffles):
    summary = SalesSummary(lake)
    orders_df = make_raw_df(spark, ORDERS, [order(1)])
    summary.refresh(
        orders_df, make_raw_df(spark, ORDER_ITEMS, [item(1), item(1, "5", TUESDAY)])
    )
    assert shuffles("order_item_product_price") == 1
    assert values(summary.table.read(), "line_count", "units") == [(1, 5)]


def test_silver_rows_by_date_colocates_each_ingest_date(spark):
    rows = [(key, status) for key in range(50) for status in ("PAID", "HELD")]
    raw_df = make_raw_df(
        spark, ORDERS, [order(*row, on) for row in rows for on in (MONDAY, TUESDAY)]
    )
    silver_df = versions.silver_rows(raw_df, ORDERS, by_date=True)
    assert get_query_plan(silver_df).count(") Exchange") == 1
    assert values(silver_df) == values(versions.silver_rows(raw_df, ORDERS))
    assert (
        len(set(values(silver_df.select("ingest_date", F.spark_partition_id())))) == 2
    )


def test_large_date_partition_is_split_across_tasks_in_one_shuffle(
    lake, small_tasks, shuffles
):
    rows = [
        order(key, status) for key in range(600) for status in ("PAID", "HELD", "HELD")
    ]
    audit_df = silver.run(lake, {ORDERS: make_raw_df(lake.spark, ORDERS, rows)})
    assert values(audit_df, "exact_repeats", "duplicate_pk", "rows_out") == [
        (600, 600, 600)
    ]
    assert shuffles() == 1
    assert len(lake.silver(ORDERS).read().inputFiles()) > 3


@pytest.mark.parametrize("copies", [1, 2000])
def test_batch_reconciliation_avoids_row_expansion(spark, small_tasks, copies):
    later_rows = [order(1, None, TUESDAY, "later"), order(2, on=TUESDAY, batch="later")]
    raw_df = make_raw_df(
        spark, ORDERS, [*[order(1)] * copies, order(2), order(None), *later_rows]
    )
    report_df = audits.reconcile_batches(
        {ORDERS: raw_df}, make_df(spark, TABLE_SCHEMA, []), F.lit(True)
    )
    assert "Expand" not in get_query_plan(report_df)
    counts = values(
        report_df, "batch_id", "rejected_rows", "superseded_rows", "gold_rows"
    )
    assert counts == [("batch", 1, copies, 1), ("later", 1, 0, 1)]


def test_initial_gold_load_shuffles_once(spark, lake, shuffles):
    table = GoldTable(lake, ORDERS)
    table.upsert(
        make_typed_orders_df(spark, order(1), order(1, "HELD", TUESDAY), order(2))
    )
    assert shuffles() == 1
    assert values(table.read(), "order_id", "order_status") == [
        (1, "HELD"),
        (2, "PAID"),
    ]


def test_hot_key_is_preaggregated_before_load(spark, lake, small_tasks, shuffles):
    table = GoldTable(lake, ORDERS)
    table.upsert(
        make_typed_orders_df(
            spark, *(order(1, f"{n:04}") for n in range(1000)), order(2)
        )
    )
    assert shuffles() == 2
    assert values(table.read(), "order_id", "order_status") == [
        (1, "0999"),
        (2, "PAID"),
    ]


def test_dq_gate_checks_materialized_rows_without_deduplicating_again(
    spark, tmp_path, shuffles
):
    for entity in RETAIL:
        rows = [order(1), order(1, "HELD"), order(2)] if entity == ORDERS else []
        table = make_arrow_table(make_raw_schema(entity), rows)
        pq.write_table(table, tmp_path / f"raw_{entity.name}.parquet")
    results_df = dq_gate(spark, str(tmp_path))
    assert values(results_df.filter("failures > 0"), "check_name", "failures") == [
        ("orphan_fk_orders", 2)
    ]
    assert shuffles() == 1


@pytest.mark.parametrize(("sent", "copies"), [(2, 0), (1000, 1)])
def test_raw_table_is_copied_only_for_hot_key(
    lake, small_tasks, monkeypatch, sent, copies
):
    written_columns = []

    def capture_columns_and_write(df, *args):
        written_columns.extend(df.columns)
        files.write_parquet(df, *args)

    manifest = {"batch_id": "batch", "entity": "orders", "ingest_date": MONDAY}
    manifests_df = make_df(lake.spark, TABLE_SCHEMA, [manifest])
    lake.registry.mark(manifests_df, "VALIDATED")
    rows = [
        *(order(1, f"{n:04}") for n in range(sent)),
        order(None),
        order(2, on=TUESDAY),
    ]
    raw_df = lake.store("raw", make_raw_df(lake.spark, ORDERS, rows))
    monkeypatch.setattr(scratch, "write_parquet", capture_columns_and_write)
    audit_df = silver.run_batches(
        lake, {ORDERS: raw_df}, manifests_df, from_tables=True
    )
    counts = values(audit_df, "rows_in", "null_mandatory", "duplicate_pk", "rows_out")
    assert counts == [(sent + 1, 1, sent - 1, 1)]
    assert written_columns.count("order_status") == copies


@pytest.mark.parametrize(("sent", "exchanges"), [(2, 1), (1000, 2)])
def test_incoming_and_stored_rows_are_compared_in_one_shuffle(
    spark, lake, small_tasks, sent, exchanges
):
    table = GoldTable(lake, ORDERS)
    table.upsert(
        make_typed_orders_df(spark, order(1), order(2), order(3, on=TUESDAY), order(5))
    )
    corrections = (order(1, f"{n:04}", TUESDAY) for n in range(sent))
    changes_df = table.changes(
        make_typed_orders_df(spark, *corrections, *map(order, (2, 3, 4, 6, 6)))
    )
    assert len(re.findall(r"\) \w*Exchange", get_query_plan(changes_df))) == exchanges
    assert values(changes_df, "order_id", "order_status", "former.ingest_date") == [
        (1, f"{sent - 1:04}", MONDAY),
        (4, "PAID", None),
        (6, "PAID", None),
    ]


def make_customer(key, password, on=MONDAY) -> tuple:
    """Build a raw customer row. The customer and all passwords are synthetic test data."""
    return (
        key,
        "Al",
        "Bo",
        "al@shop.example",
        password,
        None,
        None,
        None,
        None,
        "batch",
        on,
        None,
    )


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_silver_shuffles_hashes_as_binary_and_stores_them_as_strings(
    spark, lake, shuffles
):
    raw_df = make_raw_df(
        spark, CUSTOMERS, [make_customer(1, "first"), make_customer(2, None)]
    )
    silver.run(lake, {CUSTOMERS: raw_df}, from_tables=True)
    assert shuffles("_digest_customer_password") == 1
    assert values(lake.silver(CUSTOMERS).read(), "customer_password") == [
        None,
        sha256_hex("first"),
    ]


def test_repartitioning_preserves_non_hash_values(spark):
    texts = [
        None,
        "",
        "abc",
        "plain text",
        sha256_hex("a"),
        sha256_hex("a").upper(),
        sha256_hex("a") + "\n",
    ]
    df = make_df(spark, "key long, text string", enumerate(texts))
    repartitioned_df = TaskAssignment.of(df, F.lit(0), ["key"]).deal(
        df, ["text", "absent"]
    )
    assert values(repartitioned_df, "key", "text") == list(enumerate(texts))


def test_small_date_partitions_share_tasks_without_filling_them(spark, small_tasks):
    dates = [MONDAY + timedelta(days=n) for n in range(8)]
    orders_df = make_typed_orders_df(
        spark, *(order(key, on=on) for key in range(50) for on in dates)
    )
    assert TaskAssignment.by_date(orders_df, ORDERS.key).tasks == 4


def test_gold_shuffles_hashes_as_binary_and_stores_them_as_strings(
    spark, lake, shuffles
):
    customers = [
        make_customer(1, "first"),
        make_customer(1, "second", TUESDAY),
        make_customer(2, None),
    ]
    silver_df = versions.silver_rows(
        make_raw_df(spark, CUSTOMERS, customers), CUSTOMERS, by_date=True
    )
    table = GoldTable(lake, CUSTOMERS)
    table.upsert(scratch.materialize(silver_df))
    assert shuffles("_digest_customer_password") == 2
    assert values(table.read(), "customer_password") == [None, sha256_hex("second")]
