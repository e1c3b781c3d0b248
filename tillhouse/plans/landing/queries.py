"""Ingestion of the exports in `source_lines` and the event pages in `api_pages`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL, Entity
from tillhouse.functions.logic import holds
from tillhouse.functions.values import parse
from tillhouse.jobs import events
from tillhouse.operators import watermarks
from tillhouse.operators.manifests import get_latest_manifests
from tillhouse.plans.calendar import RUN_DATE, WINDOW_END, WINDOW_START
from tillhouse.plans.inputs import InputTables
from tillhouse.storage.lake import Lake


def api_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each customer event's latest delivery, storing failed pages and rejects separately."""
    return events.ingest(
        Lake.create(spark), InputTables(spark, data_dir).table("api_pages")
    ).select(
        "event_id",
        "event_time",
        "kind",
        "customer_id",
        "product_id",
        "request_id",
        "ingest_date",
        "deliveries",
    )


def api_cursor_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each API pull finished paginating, and store a resume cursor if not."""
    return events.record_cursors(
        Lake.create(spark), InputTables(spark, data_dir).table("api_pages")
    )
