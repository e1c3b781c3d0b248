"""Idempotent row-level inserts, upserts and deletes on published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.frames import collect_partition_values
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import ScratchDirectory


def append_new(table: PublishedTable, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append and return the rows whose keys are not already in the table."""
    if not table.is_empty():
        df = df.join(table.read().select(*keys).distinct(), list(keys), "left_anti")
    return table.append(df)


def upsert(
    table: PublishedTable,
    df: DataFrame,
    keys: Sequence[str],
    outdated: DataFrame | None = None,
) -> None:
    """Upsert `df`, replacing rows that match its keys, or the keys in `outdated` if provided.

    Only partitions that lose or gain rows are rewritten. A row may move to another partition.
    """
    if table.is_empty():
        table.replace(df)
        return
    with ScratchDirectory(table.spark) as scratch:
        df = scratch.keep(df)
        _replace_rows(table, (df if outdated is None else outdated).select(*keys), df)


def delete(table: PublishedTable, keys_df: DataFrame) -> None:
    """Delete rows that match a row of `keys_df` on all of its columns."""
    with ScratchDirectory(table.spark) as scratch:
        _replace_rows(table, scratch.keep(keys_df), arriving=table.read(partitions=[]))


def _replace_rows(
    table: PublishedTable, deletes: DataFrame, arriving: DataFrame
) -> None:
    keys, affected_partitions = deletes.columns, None
    if table.partition_by:
        column = table.partition_by[0]
        matched_df = (
            deletes if column in keys else table.read().join(deletes, keys, "left_semi")
        )
        affected_partitions = collect_partition_values(
            matched_df.select(column).union(arriving.select(column)), column
        )
    retained_df = table.read(affected_partitions).join(deletes, keys, "left_anti")
    table.replace(
        arriving.unionByName(retained_df, allowMissingColumns=True), affected_partitions
    )
