"""Validate landed batches against their manifests before processing, and quarantine failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity, index_by_name
from tillhouse.errors import LostBronzeError
from tillhouse.functions.object_keys import folder_name, folder_of, without_bucket
from tillhouse.jobs import bronze
from tillhouse.jobs.alerts import alert_table, raise_alerts
from tillhouse.operators import arrival, marks
from tillhouse.operators.frames import EntityFrames
from tillhouse.operators.joins import KeyFilter
from tillhouse.operators.manifests import extend_with_declared_columns
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import ScratchDirectory

VERDICT_SCHEMA = "batch_id string, entity string, s3_prefix string, row_count bigint, reason string, ok boolean"
QUARANTINE_SCHEMA = (
    "entity string, batch_id string, object_key string, quarantine_key string, reason string, "
    "modified_at timestamp, body binary, entity_folder string"
)


def verdict_table(lake: Lake) -> PublishedTable:
    return lake.table("arrival/verdicts", schema=VERDICT_SCHEMA)


def _quarantine_table(lake: Lake) -> PublishedTable:
    """Return the quarantine table.

    It is partitioned by entity and sorted by batch ID to avoid creating a partition per batch.
    """
    layout = {"partition_by": ["entity_folder"], "sort_by": ["batch_id"]}
    return lake.table("quarantine", schema=QUARANTINE_SCHEMA, **layout)


def quarantined(lake: Lake) -> DataFrame:
    """Read the quarantined objects with their batch ID and failure reason."""
    return _quarantine_table(lake).read().drop("entity_folder")


def validate_batches(lake: Lake, manifests: DataFrame, digests: DataFrame) -> DataFrame:
    """Validate each batch once and mark it VALIDATED or QUARANTINED.

    `digests` is the output of `compute_digests` for the landed objects; it is only evaluated for
    objects listed by pending batches. Returns one row per manifest, with `skipped` set for batches
    that the registry shows as already checked.
    """
    checked_ids = marks.get_checked_batch_ids(lake.registry.log())
    with ScratchDirectory(lake.spark) as scratch:
        expected = manifests.select(*arrival.VALIDATION_BATCH_COLUMNS, "files")
        pending = scratch.keep(expected.join(checked_ids, "batch_id", "left_anti"))
        committed = commit_verdicts(lake, arrival.verdicts(pending, digests))
    results = manifests.join(
        committed.select("batch_id", "ok", "reason"), "batch_id", "left"
    )
    return results.select(
        "batch_id", "entity", F.isnull("ok").alias("skipped"), "ok", "reason"
    )


def commit_verdicts(lake: Lake, verdicts: DataFrame) -> DataFrame:
    """Persist new validation results, update the registry and return the newly registered results.

    Results are written before the registry is updated, so if a call fails between the two steps,
    the next call completes the update.
    """
    changes.append_new(verdict_table(lake), verdicts, ["batch_id"])
    checked_ids = marks.get_checked_batch_ids(lake.registry.log())
    unregistered = verdict_table(lake).read().join(checked_ids, "batch_id", "left_anti")
    lake.registry.mark_verdicts(unregistered)
    return unregistered


def read_verified_rows(
    lake: Lake,
    entities: Sequence[Entity],
    dates: Sequence[date],
    manifests: DataFrame,
    rehash: bool = False,
) -> EntityFrames:
    """Verify and read the raw rows of the landed batches in the materialized `manifests`.

    Returns one DataFrame per entity, with each entity extended by any new source columns.

    Raises `LostBronzeError` if a file is missing, its size has changed or, with `rehash`, its
    checksum has changed. A plain scan would silently treat such a batch as having fewer rows.
    """
    manifests = manifests.filter(F.col("entity").isin(*index_by_name(entities)))
    digests = arrival.compute_digests(bronze.objects(lake, dates))
    failure, extended_entities, folder_filter = run_concurrently(
        lake.spark,
        lambda: arrival.verdicts(manifests, digests, rehash).filter("NOT ok").first(),
        lambda: extend_with_declared_columns(manifests, entities),
        lambda: KeyFilter.of(manifests, bronze.batch_folder()),
    )
    if failure:
        raise LostBronzeError(
            f"{failure.entity} batch {failure.batch_id}: {failure.reason}"
        )

    def read_rows(entity: Entity) -> DataFrame:
        return bronze.read(lake, entity, dates, manifests, folder_filter).drop(
            "source_name"
        )

    return dict(
        zip(
            extended_entities,
            map_concurrently(lake.spark, extended_entities, read_rows),
        )
    )


def _get_pending_quarantine(lake: Lake) -> DataFrame:
    alerts = alert_table(lake).read().filter(F.col("cause") == "quarantine")
    alerted_ids = alerts.select(F.col("subject").alias("batch_id"))
    return (
        verdict_table(lake)
        .read()
        .filter(~F.col("ok"))
        .join(alerted_ids, "batch_id", "left_anti")
    )


def quarantine_landed(lake: Lake, dates: Sequence[date]) -> None:
    """Run `quarantine` on bronze for `dates`, listing files only if a failed batch is pending."""
    if not _get_pending_quarantine(lake).isEmpty():
        quarantine(lake, bronze.objects(lake, dates))


def quarantine(lake: Lake, objects: DataFrame) -> None:
    """Copy the objects of invalid batches to quarantine, then raise one alert per batch."""
    with ScratchDirectory(lake.spark) as scratch:
        failed_batches = scratch.keep(_get_pending_quarantine(lake))
        if failed_batches.isEmpty():
            return
        folder_filter = KeyFilter.of(failed_batches, without_bucket(F.col("s3_prefix")))
        objects = objects.filter(folder_filter.admits(folder_of(F.col("object_key"))))
        new_objects = (
            arrival.find_objects_to_quarantine(failed_batches, objects)
            .join(quarantined(lake), ["batch_id", "object_key"], "left_anti")
            .withColumn("body", F.col("body").cast("binary"))
            .withColumn("entity_folder", folder_name(F.col("entity")))
        )
        _quarantine_table(lake).append(new_objects)
        raise_alerts(
            lake, failed_batches, "quarantine", "batch_id", ["entity", "reason"]
        )


def move_to_quarantine(lake: Lake, raw_store: PublishedTable) -> None:
    """Run `quarantine` on `raw_store`, deleting the originals after the copies are published."""
    quarantine(lake, raw_store.read())
    changes.delete(raw_store, quarantined(lake).select("object_key", "modified_at"))
    raw_store.vacuum()
