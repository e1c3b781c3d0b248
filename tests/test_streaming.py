"""Tests for streaming jobs across restarts and replayed micro-batches."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    claim,
    day,
    make_df,
    local_path,
    make_objects_df,
    make_raw_df,
    values,
)
from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.operators.arrival import compute_digests
from tillhouse.sources.event_pages import REQUEST_SCHEMA
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.registry import STATUS_SCHEMA
from tillhouse.streaming import arrivals, events, progress, rows


def order(key, placed: str, ingest_day: int, status="PAID") -> tuple:
    return (
        key,
        f"2026-03-{placed}:00:00",
        7,
        status,
        "batch",
        day(f"2026-03-{ingest_day:02}"),
        None,
    )


def item(key: int, order_id: int, amount: str, ingest_day: int) -> tuple:
    return (
        key,
        order_id,
        1,
        "1",
        amount,
        amount,
        "batch",
        day(f"2026-03-{ingest_day:02}"),
        None,
    )


@pytest.fixture
def deliver(spark, lake):
    """Return a helper that appends rows to an inbox directory and reads it as a stream."""

    def append_and_read_stream(df, inbox="inbox"):
        df.coalesce(1).write.parquet(lake.path(inbox), mode="append")
        return spark.readStream.schema(df.schema).parquet(lake.path(inbox))

    return append_and_read_stream


def get_state_store_provider(lake, checkpoint_name: str) -> str:
    """Return the state store provider class recorded in a stream's checkpoint."""
    offset_log = (
        local_path(lake.path(f"checkpoints/{checkpoint_name}/offsets/0"))
        .read_text()
        .splitlines()
    )
    return json.loads(offset_log[1])["conf"][
        "spark.sql.streaming.stateStore.providerClass"
    ]


def crash(*_) -> None:
    raise OSError("the store is unreachable")


def test_upsert_does_not_duplicate_rejects_on_replay_and_ignores_stale_versions(
    spark, lake, deliver
):
    stream_df = deliver(
        make_raw_df(spark, ORDERS, [order(1, "04 10", 5), order(None, "04 10", 5)])
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "publish", crash)
        rows.upsert_gold(lake, ORDERS, stream_df)
    stream_df = deliver(make_raw_df(spark, ORDERS, [order(1, "01 10", 2, "PLACED")]))
    assert values(rows.upsert_gold(lake, ORDERS, stream_df).read(), "order_status") == [
        "PAID"
    ]
    rejects_df = lake.table("streams/gold/orders/rejects").read()
    assert values(rejects_df, "reject_reason") == ["null_mandatory"]


def test_deduplicates_orders_and_evicts_state_after_lookback(spark, lake, deliver):
    batches = (
        [order(1, "01 10", 2)],
        [order(1, "01 10", 3, "HELD"), order(2, "01 00", 3), order(3, "19 10", 20)],
    )
    for batch in batches:
        table = rows.append_deduplicated(
            lake, ORDERS, deliver(make_raw_df(spark, ORDERS, batch))
        )
    first_ingest_dates = values(table.read(), "order_id", "first_ingest_date")
    assert first_ingest_dates == [(1, day("2026-03-02")), (3, day("2026-03-20"))]
    assert values(
        lake.table("streams/once/orders/out_of_window").read(), "order_id"
    ) == [2]
    state_df = spark.read.format("statestore").load(
        lake.path("checkpoints/once_orders")
    )
    assert values(state_df, "key.order_id") == [3]


def test_sales_summary_handles_late_orders_and_corrections(spark, lake, deliver):
    def summarise(orders: list, items: list) -> list:
        summary = rows.summarise_sales(
            lake,
            deliver(make_raw_df(spark, ORDERS, orders), "orders"),
            deliver(make_raw_df(spark, ORDER_ITEMS, items), "items"),
        )
        daily_revenue = values(summary.table.read(), "order_day", "revenue")
        return [(date.day, revenue) for date, revenue in daily_revenue]

    assert summarise([], [item(10, 1, "5", 2), item(11, 2, "7", 2)]) == []
    assert summarise([order(n, f"0{n} 10", 4) for n in (1, 2, 3)], []) == [
        (1, 5),
        (2, 7),
        (3, 0),
    ]

    corrections = [order(1, "04 10", 5)], [item(11, 3, "8", 5)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "publish", crash)
        summarise(*corrections)
    assert summarise([], []) == [(2, 0), (3, 8), (4, 5)]


def test_batch_stalls_on_event_time_and_stage_never_regresses(spark, lake, deliver):
    def track_updates(*updates: tuple) -> list:
        log = [
            (batch_id, "orders", stage, None, at(f"2026-03-01 {t}"))
            for batch_id, stage, t in updates
        ]
        table = progress.track_batches(
            lake, deliver(make_df(spark, STATUS_SCHEMA, log))
        )
        return values(table.read(), "batch_id", "stage", "status")

    assert track_updates(("a", "LANDED", "02:00"), ("a", "CRAWLED", "02:10")) == [
        ("a", "CRAWLED", "running")
    ]
    assert track_updates(("b", "LANDED", "04:31"))[0] == ("a", "CRAWLED", "stalled")
    assert track_updates(("a", "VALIDATED", "02:05"), ("b", "LOADED", "05:00")) == [
        ("a", "CRAWLED", "stalled"),
        ("b", "LOADED", "loaded"),
    ]
    assert "RocksDB" in get_state_store_provider(lake, "batch_status")


def test_counts_event_on_first_delivery_unless_late(spark, lake, deliver):
    pages = {
        "2026-03-05 12:00": [
            (1, "05 10:00:00"),
            (1, "05 11:00:00"),
            (2, "01 10:00:00"),
        ],
        "2026-03-05 13:00": [
            (1, "05 12:00:00"),
            (2, "05 12:00:00"),
            (3, "05 10:59:59"),
        ],
    }
    for request_id, (fetched_at, page_events) in enumerate(pages.items()):
        payload = [
            {"event_id": key, "at": f"2026-03-{t}", "customer_id": 7}
            for key, t in page_events
        ]
        page = request_id, 1, None, at(fetched_at), 200, json.dumps({"events": payload})
        counts = events.count_events(
            lake, deliver(make_df(spark, REQUEST_SCHEMA, [page]))
        )
    assert values(counts.read().drop("month")) == [
        (at("2026-03-05 10:00"), "unknown", 2, 1)
    ]
    assert values(lake.table("streams/events/late").read(), "event_id") == [2]
    assert "RocksDB" in get_state_store_provider(lake, "event_counts")


def test_redelivered_manifest_is_validated_only_once(spark, lake, deliver):
    file_entry = dict(
        zip(["key", "bytes", "checksum"], claim("a/part.csv", "1\n").values())
    )
    manifest_json = json.dumps(
        {"batch_id": "a", "entity": "orders", "row_count": 1, "files": [file_entry]}
    )
    # The second manifest is deliberately truncated to make it malformed.
    contents = {
        "a/part.csv": "1\n",
        "a/_MANIFEST.json": manifest_json,
        "b/_MANIFEST.json": manifest_json[:-1],
    }
    objects_df = make_objects_df(spark, contents, "2026-03-01")
    for _ in range(2):
        arrivals.validate_arrivals(
            lake, deliver(objects_df.union(objects_df)), compute_digests(objects_df)
        )
    assert values(lake.registry.log(), "batch_id", "stage") == [("a", "VALIDATED")]
    assert values(lake.table("rejects/manifests").read(), "reason") == ["malformed"]
