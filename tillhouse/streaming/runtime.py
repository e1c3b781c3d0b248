"""Shared streaming utilities: checkpointed runs, idempotent sinks and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import ScratchDirectory


def foreach_batch_sink(
    lake: Lake, stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a sink that materializes each micro-batch and passes it, with its id, to `handler`.

    A micro-batch may be retried after a failure, so `handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        with ScratchDirectory(lake.spark) as scratch:
            handler(scratch.keep(batch_df), epoch)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def run_available_now(lake: Lake, **sinks: DataStreamWriter) -> None:
    """Resume each named sink from its checkpoint, process all available data, and stop."""
    queries = []
    try:
        for name, sink in sinks.items():
            sink = sink.option("checkpointLocation", lake.path(f"checkpoints/{name}"))
            queries.append(sink.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Emit each key once, with its minimum `value` from the first micro-batch that contains it.

    `dropDuplicates` would keep an arbitrary row from the micro-batch and shuffle every row. An
    aggregation avoids both, but re-emits keys that recur, so keys seen in more than one
    micro-batch are filtered out. A watermark on a key column bounds the state.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        F.min(value).alias("first"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )
    return aggregated_df.filter("_is_new").drop("_is_new")
