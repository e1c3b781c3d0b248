"""Streaming jobs that load raw rows into gold, a deduplicated feed and the sales summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillhouse.entities import Entity
from tillhouse.functions.times import add_days
from tillhouse.jobs.gold import GoldTable
from tillhouse.jobs.sales_summary import SalesSummary
from tillhouse.operators import conform
from tillhouse.operators.extraction import in_window
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.streaming.runtime import (
    foreach_batch_sink,
    deduplicate_stream,
    run_available_now,
)


def upsert_gold(lake: Lake, entity: Entity, raw_df: DataFrame) -> GoldTable:
    """Upsert the latest valid version of each key into gold, regardless of arrival order.

    Each micro-batch is committed atomically, and its rejected rows are written exactly once.
    """
    gold_table = GoldTable(lake, entity)
    rejects_table = lake.table(f"streams/gold/{entity.name}/rejects")

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: gold_table.publish(
                gold_table.prepare_merge(conform.get_valid_rows(batch_df, entity))
            ),
            lambda: rejects_table.append(
                conform.get_rejected_rows(batch_df, entity), epoch
            ),
        )

    run_available_now(
        lake, **{f"gold_{entity.name}": raw_df.writeStream.foreachBatch(process_batch)}
    )
    return gold_table


def append_deduplicated(
    lake: Lake, entity: Entity, raw_df: DataFrame
) -> PublishedTable:
    """Append each (key, event time) once, deduplicating across overlapping extraction windows.

    The stream must arrive in ascending ingest date order. A row is on time if its event falls in
    the day before that date or the preceding lookback. Older events can never be on time again,
    so the watermark evicts their state. Other rows go to the `out_of_window` and `rejects` tables.
    """
    prefix = f"streams/once/{entity.name}"
    dedup_keys = [*entity.key, entity.event_time]
    first_date_field = StructField("first_ingest_date", DateType())
    schema = StructType(
        [*(entity.schema[name] for name in dedup_keys), first_date_field]
    )
    output_table = lake.table(f"{prefix}/passed", schema=schema)

    window_days = 1 + entity.lookback_days
    window_end = F.col("ingest_date").cast("timestamp")
    is_on_time = in_window(
        F.col(entity.event_time), add_days(window_end, -window_days), window_end
    )
    on_time_df = conform.get_valid_rows(raw_df, entity).filter(is_on_time)
    on_time_df = on_time_df.withWatermark(entity.event_time, f"{window_days} days")
    deduped_df = deduplicate_stream(on_time_df, dedup_keys, F.col("ingest_date")).toDF(
        *schema.names
    )

    def write_side_outputs(batch_df: DataFrame, epoch: int) -> None:
        out_of_window_df = conform.get_valid_rows(batch_df, entity).filter(~is_on_time)
        rejected_df = conform.get_rejected_rows(batch_df, entity)
        run_concurrently(
            lake.spark,
            lambda: lake.table(f"{prefix}/out_of_window").append(
                out_of_window_df, epoch
            ),
            lambda: lake.table(f"{prefix}/rejects").append(rejected_df, epoch),
        )

    sinks = {
        f"once_{entity.name}": foreach_batch_sink(
            lake, deduped_df, output_table.append
        ),
        f"diverted_{entity.name}": raw_df.writeStream.foreachBatch(write_side_outputs),
    }
    run_available_now(lake, **sinks)
    return output_table


def summarise_sales(
    lake: Lake, raw_orders_df: DataFrame, raw_items_df: DataFrame
) -> SalesSummary:
    """Refresh the sales summary from order and item streams, regardless of which arrives first.

    A stream-stream join would need a lateness bound and could not retract a corrected row.
    Instead, both streams feed one sink, and unmatched rows are buffered in the summary's tables.
    """
    summary = SalesSummary(lake)
    orders_df = raw_orders_df.select(F.struct("*").alias("order"))
    items_df = raw_items_df.select(F.struct("*").alias("item"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        summary.refresh(
            *(
                batch_df.dropna(subset=side).select(f"{side}.*")
                for side in batch_df.columns
            )
        )

    combined_df = orders_df.unionByName(items_df, allowMissingColumns=True)
    run_available_now(
        lake, sales_summary=foreach_batch_sink(lake, combined_df, process_batch)
    )
    return summary
