"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.entities import Entity

EntityFrames = Mapping[Entity, DataFrame]


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(schema))))
        .filter("false")
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def union_entity_reports(
    frames: EntityFrames, build_report: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    """Build a report for each entity and union the results, with `entity` as the first column."""
    return union_all(
        build_report(df, entity).select(F.lit(entity.name).alias("entity"), "*")
        for entity, df in frames.items()
    )


def collect_partition_values(df: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct values of a partition column (dates, key ranges or entities).

    The result size depends on the date range or table layout, never on the row count.
    """
    return sorted(df.agg(F.collect_set(column)).first()[0])


def explode_trailing_window(
    daily_df: DataFrame, date_column: str, days: int
) -> DataFrame:
    """Replicate each row for its own date and the next `days` dates, with offset `days_ago`.

    Grouping the result by date gives trailing aggregates without an unpartitioned window.
    """
    exploded_df = daily_df.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(days)))
    )
    return exploded_df.withColumn(
        date_column, F.date_add(date_column, F.col("days_ago"))
    )
