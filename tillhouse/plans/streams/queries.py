"""Queries that replay stored tables through the streaming jobs.

Each table is written to an input directory in chunks. After each chunk, the job resumes from its
checkpoint, processes the new data and stops, simulating a scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.operators import sales
from tillhouse.plans.inputs import InputTables
from tillhouse.storage.lake import Lake
from tillhouse.streaming import events, progress, rows
from tillhouse.streaming.replay import replay


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed orders into gold. The oldest arrive last and must not replace newer rows."""
    lake = Lake.create(spark)
    raw_df = InputTables(spark, data_dir).raw(ORDERS)
    for stream in replay(lake, raw_df, "ingest_date", order=(1, 2, 0)):
        gold_table = rows.upsert_gold(lake, ORDERS, stream)
    return gold_table.read().select(*ORDERS.columns, "batch_id", "ingest_date")


def stream_late_order_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each on-time order once with its first ingest date."""
    lake = Lake.create(spark)
    raw_df = InputTables(spark, data_dir).raw(ORDERS)
    for stream in replay(lake, raw_df, "ingest_date"):
        deduplicated_table = rows.append_deduplicated(lake, ORDERS, stream)
    return deduplicated_table.read()


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream registry status updates and report which landed batches are late or stalled."""
    lake = Lake.create(spark)
    registry_log = InputTables(spark, data_dir).table("registry_log")
    for stream in replay(lake, registry_log, "updated_at"):
        status_table = progress.track_batches(lake, stream)
    landed_df = status_table.read().dropna(subset="landed_at")
    return landed_df.select(
        "batch_id", "entity", "landed_at", "stage", "loaded_at", "status"
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sales from the order and order item streams."""
    lake = Lake.create(spark)
    raw_dfs = InputTables(spark, data_dir).all_raw([ORDERS, ORDER_ITEMS])
    for orders, items in zip(
        *(replay(lake, df, "ingest_date") for df in raw_dfs.values())
    ):
        summary = rows.summarise_sales(lake, orders, items)
    by_day = summary.table.read().filter(F.col("line_count") > 0).groupBy("order_day")
    return by_day.agg(
        F.sum("sold_orders").alias("orders"), *sales.sum_columns(*sales.LINE_TOTALS)
    )


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated customer events per hour and kind from the API page stream."""
    lake = Lake.create(spark)
    pages = InputTables(spark, data_dir).table("api_pages")
    for stream in replay(lake, pages, "fetched_at"):
        counts_table = events.count_events(lake, stream)
    return counts_table.read().drop("month")
