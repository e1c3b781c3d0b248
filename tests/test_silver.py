"""Tests for the silver job and silver table maintenance."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, make_df, local_path, make_raw_df, values
from tillhouse.entities import CUSTOMERS, DEPARTMENTS, ORDERS, PRODUCTS, Entity, Field
from tillhouse.errors import SchemaChangeError
from tillhouse.jobs import maintenance, silver
from tillhouse.sources.manifest_documents import TABLE_SCHEMA

MONDAY, TUESDAY, WEDNESDAY = (day(f"2026-03-0{n}") for n in (2, 3, 4))


def order(
    key, status="PAID", placed="2026-03-01 10:00:00", on=MONDAY, arrived="02:00"
) -> tuple:
    return key, placed, 7, status, "batch", on, arrived and at(f"{on} {arrived}")


def test_job_is_idempotent_and_row_counts_reconcile(spark, lake):
    latest = order(1, "HELD", arrived=None)
    superseded = order(1, "PLACED")
    rows = [
        latest,
        latest,
        superseded,
        superseded,
        order(2, placed="soon"),
        *[order(None)] * 2,
        order(3),
    ]
    for _ in range(2):
        audit_df = silver.run(lake, {ORDERS: make_raw_df(spark, ORDERS, rows)})
        assert values(audit_df) == [("orders", MONDAY, 8, 1, 2, 2, 1, 2)]
        assert values(lake.silver(ORDERS).read(), "order_status") == ["HELD", "PAID"]
        assert values(lake.rejects(ORDERS).read(), "order_id", "reject_reason") == [
            (None, "null_mandatory"),
            (None, "null_mandatory"),
            (1, "duplicate_pk"),
            (2, "bad_cast"),
        ]


def test_silver_partition_is_cleared_when_all_rows_are_rejected(spark, lake):
    silver.publish(
        lake, ORDERS, make_raw_df(spark, ORDERS, [order(1), order(2, on=TUESDAY)])
    )
    silver.publish(lake, ORDERS, make_raw_df(spark, ORDERS, [order(1, placed="")]))
    assert values(lake.silver(ORDERS).read(), "order_id") == [2]


def test_backfill_overwrites_exactly_the_requested_dates(spark, lake):
    dates = MONDAY, TUESDAY, WEDNESDAY
    rows = [order(key, on=date) for key in (1, None) for date in dates]
    silver.publish(lake, ORDERS, make_raw_df(spark, ORDERS, rows))
    unaffected_files = lake.silver(ORDERS).read([WEDNESDAY]).inputFiles()

    backfill_df = make_raw_df(
        spark, ORDERS, [order(2, on=TUESDAY), order(3, on=WEDNESDAY)]
    )
    silver.backfill(lake, ORDERS, backfill_df, MONDAY, TUESDAY)
    stored = values(lake.silver(ORDERS).read(), "ingest_date", "order_id")
    assert stored == [(TUESDAY, 2), (WEDNESDAY, 1)]
    assert values(lake.rejects(ORDERS).read(), "ingest_date") == [WEDNESDAY]
    assert lake.silver(ORDERS).read([WEDNESDAY]).inputFiles() == unaffected_files


def test_processes_only_dates_with_pending_batches(spark, lake):
    manifests = [
        {"batch_id": f"{date:%a}", "entity": "orders", "ingest_date": date}
        for date in (MONDAY, TUESDAY, WEDNESDAY)
    ]
    manifests_df = make_df(spark, TABLE_SCHEMA, manifests)
    lake.registry.mark(manifests_df.filter("batch_id != 'Wed'"), "VALIDATED")
    raw_dfs = {
        ORDERS: make_raw_df(
            spark, ORDERS, [order(1, on=m["ingest_date"]) for m in manifests]
        )
    }

    for batch_ids, expected_dates in (
        (["Mon", "Wed"], [MONDAY]),
        (None, [TUESDAY]),
        (None, []),
    ):
        audit_df = silver.run_batches(lake, raw_dfs, manifests_df, batch_ids)
        assert values(audit_df, "ingest_date") == expected_dates
    assert values(lake.registry.state(), "stage") == ["TRANSFORMED"] * 2


def test_corrected_order_changes_business_date_partition_without_rewriting_others(
    spark, lake
):
    rows = [order(1), order(2, placed="2026-02-20 10:00:00")]
    table = silver.publish_by_business_date(
        lake, ORDERS, make_raw_df(spark, ORDERS, rows)
    )
    unaffected_files = table.read(["2026-02-20"]).inputFiles()
    rows.append(order(1, placed="2026-02-25 10:00:00", on=TUESDAY))
    silver.publish_by_business_date(lake, ORDERS, make_raw_df(spark, ORDERS, rows))
    assert table.partitions() == ["2026-02-20", "2026-02-25"]
    assert table.read(["2026-02-20"]).inputFiles() == unaffected_files


def test_pii_is_masked_in_silver_and_rejects(spark, lake):
    # The email address and password are synthetic.
    email = "pat@example.com"
    password = "not-a-real-password"
    rows = [
        (
            key,
            name,
            "Doe",
            email,
            password,
            None,
            None,
            None,
            None,
            "batch",
            MONDAY,
            None,
        )
        for key, name in [(1, "Pat"), (1, "Patty"), (2, None)]
    ]
    silver.publish(lake, CUSTOMERS, make_raw_df(spark, CUSTOMERS, rows))
    hashes = tuple(sha256(text.encode()).hexdigest() for text in (email, password))
    for table, count in ((lake.silver(CUSTOMERS), 1), (lake.rejects(CUSTOMERS), 2)):
        assert (
            values(table.read(), "customer_email", "customer_password")
            == [hashes] * count
        )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("order_status"), r"order_status \(string\) is missing"),
        (
            lambda df: df.withColumn("order_id", F.lit(1.5)),
            r"id \(bigint\) arrives as float",
        ),
    ],
)
def test_breaking_schema_change_aborts_all_entities_before_writing(
    spark, lake, change, complaint
):
    raw_dfs = {
        DEPARTMENTS: make_raw_df(
            spark, DEPARTMENTS, [(1, "Toys", "batch", MONDAY, None)]
        ),
        ORDERS: change(make_raw_df(spark, ORDERS, [order(1)])),
    }
    with pytest.raises(SchemaChangeError, match=complaint):
        silver.run(lake, raw_dfs)
    assert not local_path(lake.path("silver")).exists()


def test_schema_evolution_accepts_missing_narrower_and_added_columns(spark, lake):
    def make_products_df(on):
        return make_raw_df(
            spark, PRODUCTS, [(1, 2, "Ball", "", "3.5", "a.png", "batch", on, None)]
        )

    evolved_df = make_products_df(TUESDAY).drop("product_price")
    evolved_df = evolved_df.withColumns(
        {"product_id": F.lit(1), "colour": F.lit("red")}
    )
    for raw_df in (make_products_df(MONDAY), evolved_df):
        silver.run(lake, {PRODUCTS: raw_df}, keep_added_columns=True)
    stored = values(
        lake.silver(PRODUCTS).read(), "ingest_date", "product_price", "colour"
    )
    assert stored == [(MONDAY, 3.5, None), (TUESDAY, None, "red")]


def test_empty_entity_is_skipped_with_warning(spark, lake, caplog):
    silver.publish(lake, ORDERS, make_raw_df(spark, ORDERS, [order(1)]))
    assert silver.run(
        lake, {ORDERS: make_raw_df(spark, ORDERS, [])}, [MONDAY]
    ).isEmpty()
    assert "orders has no raw rows" in caplog.text
    assert values(lake.silver(ORDERS).read(), "order_id") == [1]


def test_composite_keys_are_deduplicated_after_casting(spark, lake):
    key_fields = Field("store", required=True), Field("shelf", "int", required=True)
    stock = Entity("stock", ("store", "shelf"), (*key_fields, Field("units", "int")))
    stock_rows = [("a", "1", "9"), ("a", " 01", "10"), ("b", "1", "")]
    raw_df = make_raw_df(
        spark, stock, [(*row, "batch", MONDAY, None) for row in stock_rows]
    )
    assert values(silver.publish(lake, stock, raw_df), "store", "units") == [
        ("a", 10),
        ("b", None),
    ]
    assert values(lake.rejects(stock).read(), "units", "reject_reason") == [
        (9, "duplicate_pk")
    ]


@pytest.fixture
def scattered(spark, lake):
    """Create a silver departments table with two date partitions of six small files each."""
    df = spark.range(0, 12_000, numPartitions=6).select(
        F.col("id").alias("department_id"),
        F.md5(F.col("id").cast("string")).alias("department_name"),
        F.when(F.col("id") % 2 == 0, MONDAY).otherwise(TUESDAY).alias("ingest_date"),
    )
    table = lake.silver(DEPARTMENTS)
    table.publish(table.current().followed_by(table.draft(df, rebalance=False), None))
    return table


def test_compaction_rewrites_files_and_preserves_rows(lake, scattered):
    rows = values(scattered.read())
    unaffected_files = set(scattered.read([TUESDAY]).inputFiles())
    report_df = maintenance.compact(lake, [DEPARTMENTS], [MONDAY])
    assert values(report_df, "ingest_date", "files_before", "files_after") == [
        (MONDAY, 6, 1)
    ]
    assert set(scattered.read([TUESDAY]).inputFiles()) == unaffected_files

    target_file_bytes = sum(values(scattered.files([TUESDAY]), "length")) // 3
    report_df = maintenance.compact(lake, [DEPARTMENTS], file_bytes=target_file_bytes)
    assert values(report_df, "ingest_date", "files_after") == [
        (MONDAY, 1),
        (TUESDAY, 3),
    ]
    assert values(scattered.read()) == rows


def test_expired_partitions_are_deleted_once_and_recorded(lake, scattered):
    expired, retained = (
        set(scattered.read([date]).inputFiles()) for date in (MONDAY, TUESDAY)
    )
    report_df = maintenance.expire(lake, [DEPARTMENTS], as_of=day("2027-04-03"))
    assert values(report_df, "ingest_date", "rows_removed") == [(MONDAY, 6000)]
    assert set(scattered.read().inputFiles()) == retained
    assert not any(local_path(path).exists() for path in expired)
    assert maintenance.expire(lake, [DEPARTMENTS], as_of=day("2027-04-03")).isEmpty()


def test_retention_cutoff_is_clamped_to_month_end():
    assert maintenance.retention_cutoff(day("2027-03-31")) == day("2026-02-28")
    assert maintenance.retention_cutoff(day("2027-01-15")) == day("2025-12-15")


def test_cross_channel_deduplication_is_order_independent_and_reversible(spark, lake):
    channel_rows = {
        "upload": [order(1), order(2, "SENT"), order(None)],
        silver.DATABASE_CHANNEL: [order(1), order(2), order(3)],
    }
    batch_df = make_df(spark, "batch_id string, entity string", [("batch", "orders")])

    def deliver(channel: str, rows: list) -> list:
        raw_df = make_raw_df(spark, ORDERS, rows)
        delivery = silver.Delivery(channel, batch_df)
        return values(
            silver.publish(lake, ORDERS, raw_df, [MONDAY], delivery=delivery),
            "order_id",
            "channel",
        )

    deliver("upload", channel_rows["upload"])
    for channel in (silver.DATABASE_CHANNEL, "upload"):
        assert deliver(channel, channel_rows[channel]) == [
            (1, "database"),
            (2, "upload"),
            (3, "database"),
        ]
        rejected = values(lake.rejects(ORDERS).read(), "order_id", "channel")
        assert rejected == [(None, "upload"), (1, "upload"), (2, "database")]
    assert deliver("upload", []) == [(key, "database") for key in (1, 2, 3)]
