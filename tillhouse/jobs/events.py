"""Ingest pages fetched from the customer event service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import events
from tillhouse.session import run_concurrently
from tillhouse.sources import event_pages
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import ScratchDirectory


def event_table(lake: Lake) -> PublishedTable:
    return lake.table(
        "silver/events", partition_by=["ingest_date"], sort_by=["event_id"]
    )


def ingest(lake: Lake, pages: DataFrame) -> DataFrame:
    """Upsert the events in `pages` into the event table and return its contents.

    Each request's deliveries are logged once, and the affected events are recomputed from that
    log, so ingestion is idempotent and pages can arrive out of order.
    """
    delivery_log = lake.table("events/deliveries")
    table = event_table(lake)
    is_initial_load = delivery_log.is_empty()
    with ScratchDirectory(lake.spark) as scratch:
        parsed_df = scratch.keep(event_pages.deliveries(pages))
        valid_df = parsed_df.filter(F.isnull("reject_reason")).drop(
            "at", "reject_reason"
        )

        def append_new_requests(table_name: str, df: DataFrame) -> None:
            changes.append_new(lake.table(table_name), df, ["request_id"])

        run_concurrently(
            lake.spark,
            lambda: append_new_requests("events/deliveries", valid_df),
            lambda: append_new_requests(
                "rejects/events", parsed_df.dropna(subset="reject_reason")
            ),
            lambda: append_new_requests(
                "rejects/event_pages", event_pages.get_failed_pages(pages)
            ),
        )
        history = delivery_log.read()
        if not is_initial_load:
            history = history.join(
                valid_df.select("event_id").distinct(), "event_id", "left_semi"
            )
        changes.upsert(table, events.get_latest_events(history), ["event_id"])
    return table.read()


def record_cursors(lake: Lake, pages: DataFrame) -> DataFrame:
    """Store the resume cursor for each pull. `pages` must contain all pages of those pulls."""
    cursors = lake.table("registry/cursors")
    changes.upsert(cursors, events.follow_pull_cursors(pages), ["pull_id"])
    return cursors.read()
