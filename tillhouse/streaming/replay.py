"""Replay of a stored table as a stream, to rebuild a job's tables or test restart recovery."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.files import ManagedDirectories, write_parquet
from tillhouse.storage.lake import Lake


def assign_time_chunk(df: DataFrame, time_column: str, num_chunks: int) -> Column:
    """Assign each row to one of `num_chunks` consecutive time ranges with similar row counts."""
    micros = F.unix_micros(F.col(time_column).cast("timestamp"))
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = df.agg(F.percentile_approx(micros, quantiles, 100)).first()[0] or []
    return sum(((micros > boundary).cast("int") for boundary in boundaries), F.lit(0))


def replay(
    lake: Lake, df: DataFrame, time_column: str, order: Sequence[int] = (0, 1, 2)
) -> Iterator[DataFrame]:
    """Deliver `df` to a new input directory in chunks, yielding a file stream after each chunk.

    Chunks are numbered chronologically and delivered in `order`. All are written in one pass,
    then moved into the input directory whole, so the stream never reads a partial chunk.
    """
    directories = ManagedDirectories(lake.spark, lake.root)
    root = lake.path(f"replays/{directories.new_name('')}")
    chunked_df = df.withColumn(
        "portion", assign_time_chunk(df, time_column, len(order))
    )
    write_parquet(chunked_df, f"{root}/waiting", ["portion"])
    directories.make_folder(f"{root}/inbox")
    for chunk_id in order:
        if directories.exists(chunk_path := f"{root}/waiting/portion={chunk_id}"):
            directories.move(chunk_path, f"{root}/inbox/{chunk_id}")
        reader = lake.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        yield reader.parquet(f"{root}/inbox")
