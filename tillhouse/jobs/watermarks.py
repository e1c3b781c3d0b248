"""Maintain the watermark control table that sets the start of the next incremental extraction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.operators import watermarks
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable

EPOCH = datetime.fromtimestamp(0, UTC)
CONTROL_SCHEMA = (
    "source_name string, entity string, watermark timestamp, batch_id string, "
    "extract_from timestamp, batches_ahead bigint"
)


def control_table(lake: Lake) -> PublishedTable:
    return lake.table("registry/watermarks", schema=CONTROL_SCHEMA)


def advance_watermarks(lake: Lake, manifests: DataFrame) -> DataFrame:
    """Advance watermarks monotonically to the upper bounds of batches loaded into gold."""
    table = control_table(lake)
    incremental_manifests = manifests.filter(F.col("load_type") == "incremental")
    current_watermarks = table.read().select(
        *watermarks.FEED_KEY,
        "batch_id",
        F.col("watermark").alias("ceiling"),
        F.lit(True).alias("loaded"),
    )
    windows = watermarks.get_extraction_windows(
        incremental_manifests, lake.registry.log()
    ).drop("start")
    return table.replace(
        watermarks.build_control_table(windows.unionByName(current_watermarks))
    ).read()


def extraction_start(
    lake: Lake,
    source_name: str,
    entities: Sequence[Entity],
    batches: DataFrame | None = None,
) -> datetime | None:
    """Return the earliest extraction start across a source's entities, including lookback.

    Returns None if no entity has an event time, or if one that does has no watermark. If
    `batches` is given, their starting watermarks are used instead of the current ones.
    """
    watermarks_df = control_table(lake).read() if batches is None else batches
    watermarks_df = watermarks_df.filter(F.col("source_name") == source_name)
    watermark_micros = dict(
        watermarks_df.select("entity", F.unix_micros("watermark")).dropna().collect()
    )
    event_entities = [entity for entity in entities if entity.event_time]
    if not event_entities or any(
        entity.name not in watermark_micros for entity in event_entities
    ):
        return None
    return min(
        EPOCH + timedelta(-e.lookback_days, microseconds=watermark_micros[e.name])
        for e in event_entities
    )
