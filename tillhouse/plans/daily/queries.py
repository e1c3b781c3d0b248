"""End-to-end pipeline runs from the sources to gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL
from tillhouse.jobs import channels
from tillhouse.jobs.batches import batch_table
from tillhouse.jobs.daily import DailyRun, StopPoint
from tillhouse.jobs.gold import GoldTable
from tillhouse.jobs.watermarks import control_table
from tillhouse.operators import marks
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.calendar import DATA_DATE, FIRST_LOAD_DATE, RUN_DATE, WINDOW_START
from tillhouse.plans.inputs import InputTables, is_supplier_batch
from tillhouse.storage.lake import Lake


def all_sources_run(
    spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Ingest databases, feeds, uploads and event pages into one lake and report outcome counts."""
    inputs = InputTables(spark, data_dir)
    feed_manifests = inputs.manifests().filter(
        (F.col("entity") == PRODUCTS.name) & is_supplier_batch()
    )
    sources = (
        channels.DatabaseBatches(inputs.all_raw()),
        channels.PartnerFiles(inputs.table("landed_files"), feed_manifests),
        channels.EventPages(inputs.table("api_pages")),
    )
    ingestion = channels.Intake(Lake.create(spark), dates)
    return ingestion.report(ingestion.run(sources))
