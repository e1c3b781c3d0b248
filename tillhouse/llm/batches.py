"""Run NumPy code inside Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tillhouse.policy import MB

# Text bytes per batch, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = MB
# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
ROW_BYTES = 256

Batches = Iterable[pa.RecordBatch]


def rebatch_by_size(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by `text` size, preserving order.

    Each batch ends with the row that reaches `max_bytes`, so it may exceed the limit.
    """
    buffer, byte_threshold = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cumulative_bytes = np.cumsum(sizes.astype(np.int64) + ROW_BYTES)
        start = 0
        while (last := int(np.searchsorted(cumulative_bytes, byte_threshold))) < len(
            batch
        ):
            full_batch = pa.concat_batches([*buffer, batch[start : last + 1]])
            buffer = []
            start = last + 1
            byte_threshold = cumulative_bytes[last] + max_bytes
            yield full_batch
        if start < len(batch):
            buffer.append(batch[start:])
        byte_threshold -= cumulative_bytes[-1:].sum()
    if buffer:
        yield pa.concat_batches(buffer)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. It must return one `return_type` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_size(
            (pa.record_batch({"text": texts}) for texts in columns), max_bytes
        ):
            yield func(batch["text"]).cast(arrow_type)

    # The UDF is deterministic; marking it otherwise stops Spark rerunning it for each result filter.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(valid_utf8_text())


def valid_utf8_text() -> Column:
    """Return `text` as valid UTF-8 for Arrow, with replacement characters for invalid bytes."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Wrap `mapInArrow` for a function that yields dicts of columns keyed by name."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def blocks(df: DataFrame, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a materialized table in blocks small enough to broadcast, sized by a list column.

    Each block ends with the row that reaches `max_bytes`. An empty table yields one empty block.
    """
    schema = to_arrow_schema(df.schema)
    total_bytes = (
        df.agg(F.sum(F.size(column).cast("long") * 8 + ROW_BYTES)).first()[0] or 0
    )
    if total_bytes <= max_bytes:
        table = df.toArrow()
        yield pa.record_batch(
            [values.combine_chunks() for values in table.columns], schema=schema
        )
        return
    buffer, buffered_bytes = [], 0
    for row in df.repartition(math.ceil(total_bytes / max_bytes)).toLocalIterator():
        if buffered_bytes >= max_bytes:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
        buffer.append(row.asDict())
        buffered_bytes += len(row[column]) * 8 + ROW_BYTES
    yield pa.RecordBatch.from_pylist(buffer, schema)
