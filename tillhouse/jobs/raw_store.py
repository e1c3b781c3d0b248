"""Maintain the raw store's catalogue, file ledger and retention lists."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import raw_store
from tillhouse.operators.raw_store import BATCH_FOLDER_KEY
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import ScratchDirectory

log = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "source_name string, content string, object_key string, modified_at timestamp, "
    "byte_count bigint, checksum string, first_key string, is_repeat boolean"
)


def refresh_catalogue(
    lake: Lake, objects: DataFrame, complete: bool = True
) -> DataFrame:
    """Upsert statistics for new and changed batch folders, and return the catalogue.

    If `complete` is set, `objects` is a full listing of the store and missing folders are logged.
    They remain in the catalogue because the listing itself may be wrong.
    """
    catalogue = lake.table("catalogue/folders")
    files = raw_store.get_data_files(objects)
    if catalogue.is_empty():
        return catalogue.replace(raw_store.summarize_batch_folders(files)).read()

    existing_folders = catalogue.read()
    with ScratchDirectory(lake.spark) as scratch:
        listing = scratch.keep(
            raw_store.summarize_batch_folders(files).select(
                *BATCH_FOLDER_KEY, "fingerprint"
            )
        )
        changed_folders = listing.join(existing_folders, listing.columns, "left_anti")
        folder_stats = raw_store.summarize_batch_folders(files, only=changed_folders)
        changes.upsert(catalogue, folder_stats, BATCH_FOLDER_KEY)
        if complete:
            _log_vanished(
                lake,
                existing_folders.select(*BATCH_FOLDER_KEY).join(
                    listing, BATCH_FOLDER_KEY, "left_anti"
                ),
            )
    return catalogue.read()


def catalogue_validated(lake: Lake, manifests: DataFrame) -> None:
    """Register the folders of batches that have passed validation."""
    changes.upsert(
        lake.table("catalogue/folders"),
        raw_store.get_folders_from_manifests(manifests),
        BATCH_FOLDER_KEY,
    )


def _log_vanished(lake: Lake, folders: DataFrame) -> None:
    missing_folders = folders.withColumn("noticed_at", F.current_timestamp())
    if count := changes.append_new(
        lake.table("catalogue/vanished"), missing_folders, BATCH_FOLDER_KEY
    ).count():
        log.warning("%d catalogued folder(s) are gone from the raw store", count)


def update_ledger(lake: Lake, objects: DataFrame) -> DataFrame:
    """Append new files to the ledger, flagging duplicate content, and return the ledger."""
    ledger = lake.table("catalogue/ledger", schema=LEDGER_SCHEMA)
    existing_entries = ledger.read()
    with ScratchDirectory(lake.spark) as scratch:
        new_files = raw_store.hash_received_files(objects).join(
            existing_entries, "object_key", "left_anti"
        )
        ledger.append(
            raw_store.build_ledger_entries(scratch.keep(new_files), existing_entries)
        )
    return ledger.read()


def plan_retention(lake: Lake, objects: DataFrame, as_of: date) -> DataFrame:
    """Write the lists of objects to keep, archive and expire, for the object store to apply."""
    actions = raw_store.plan_retention_actions(objects, as_of)
    retention_plan = lake.store(
        f"retention/raw/{as_of}", actions, partition_by=["action"]
    )
    return retention_plan.select(actions.columns)
