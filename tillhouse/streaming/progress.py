"""Batch progress tracking from a stream of registry status events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import trunc_to_month
from tillhouse.operators import marks
from tillhouse.operators.frames import empty_frame
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.streaming.runtime import foreach_batch_sink, run_available_now


def track_batches(lake: Lake, log_df: DataFrame) -> PublishedTable:
    """Maintain a table of each batch's stage and whether it is within the run's time budget.

    Streaming state holds only min/max aggregates, so duplicate and out-of-order events are safe.
    Status uses the latest event time instead of wall-clock time, so replays are deterministic.
    A batch with no new events can change status only if it is still running.
    """
    progress_df = marks.aggregate_batch_progress(log_df).select(
        *marks.BATCH_KEY,
        "landed_at",
        "loaded_at",
        "stage_index",
        "quarantined",
        "last_marked_at",
    )

    def with_status(batches_df: DataFrame, event_times_df: DataFrame) -> DataFrame:
        as_of = event_times_df.agg(F.max("last_marked_at")).scalar()
        status_df = marks.with_budget_status(batches_df, as_of)
        return status_df.withColumn("month", trunc_to_month("last_marked_at"))

    empty_df = empty_frame(lake.spark, progress_df.schema)
    schema = with_status(empty_df, empty_df).schema
    table = lake.table("monitoring/batch_status", partition_by=["month"], schema=schema)

    def process_batch(updates_df: DataFrame, _: int) -> None:
        running_df = table.read().filter(
            F.isnotnull("landed_at") & (F.col("status") == "running")
        )
        pending_df = running_df.join(updates_df, marks.BATCH_KEY, "left_anti").select(
            updates_df.columns
        )
        recent_df = table.read(table.partitions()[-1:]).select(updates_df.columns)
        changes.upsert(
            table,
            with_status(updates_df.union(pending_df), updates_df.union(recent_df)),
            marks.BATCH_KEY,
        )

    run_available_now(
        lake, batch_status=foreach_batch_sink(lake, progress_df, process_batch)
    )
    return table
