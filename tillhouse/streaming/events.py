"""Streaming aggregation of customer events as their pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import trunc_to_month
from tillhouse.operators import events
from tillhouse.session import run_concurrently
from tillhouse.sources import event_pages
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.streaming.runtime import (
    foreach_batch_sink,
    deduplicate_stream,
    run_available_now,
)

COUNT_SCHEMA = (
    "hour_start timestamp, kind string, events bigint, customers bigint, month date"
)


def count_events(lake: Lake, pages_df: DataFrame) -> PublishedTable:
    """Maintain event and customer counts per hour and kind, from pages in fetch order.

    An event is counted on its first delivery; if that is late, it goes to a side table instead.
    Duplicates can arrive at any time, so event ids are never evicted from the on-disk state store.
    """
    hourly_table = lake.table(
        "streams/events/hourly", partition_by=["month"], schema=COUNT_SCHEMA
    )
    partials_table = lake.table("streams/events/tallies", sort_by=["hour_start"])
    late_table = lake.table("streams/events/late")

    def update_counts(on_time_df: DataFrame, epoch: int) -> None:
        partials_df = events.count_hourly_customer_events(on_time_df)
        partials_table.append(partials_df, epoch)
        min_hour = on_time_df.agg(F.date_trunc("hour", F.min("event_time"))).scalar()
        hourly_df = events.aggregate_hourly_counts(
            partials_table.read().filter(F.col("hour_start") >= min_hour)
        )
        hourly_df = hourly_df.withColumn("month", trunc_to_month("hour_start"))
        changes.upsert(hourly_table, hourly_df, ["month", "hour_start", "kind"])

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: update_counts(batch_df.filter(~events.is_late()), epoch),
            lambda: late_table.append(batch_df.filter(events.is_late()), epoch),
        )

    valid_df = event_pages.deliveries(pages_df).filter(F.isnull("reject_reason"))
    deduped_df = deduplicate_stream(
        valid_df, ["event_id"], events.delivery_struct()
    ).select("event_id", "first.*")
    run_available_now(
        lake, event_counts=foreach_batch_sink(lake, deduped_df, process_batch)
    )
    return hourly_table
