"""Deduplicate rows by selecting the latest version of each key.

Versions are ordered by ingest date, then arrival time (null counts as latest), then batch id,
then values in column order, and the greatest is selected. This is a total order, so the result
is deterministic across reruns and task retries.

Deduplication uses an aggregate rather than a window: partial aggregation reduces each key to
one row per task before the shuffle, so heavily duplicated keys do not cause skew. Windows are
only used on rows partitioned by a `TaskAssignment`, which are known to contain no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import BATCH_COLUMNS, Entity
from tillhouse.operators.conform import get_valid_rows, with_typed_key
from tillhouse.operators.placement import (
    TASK_COLUMN,
    TaskAssignment,
    cluster_by_batch,
    locality_bucket,
)

PER_DATE = ("ingest_date",)
PER_BATCH = ("ingest_date", "batch_id")


def version(value_columns: Sequence[str], ahead: Sequence[Column] = ()) -> Column:
    """Build a struct that orders versions by `ahead`, batch columns, then `value_columns`."""
    arrival_is_null = F.col("arrived_at").isNull().alias("_undated")
    return F.struct(
        *ahead, "ingest_date", arrival_is_null, "arrived_at", "batch_id", *value_columns
    )


def _value_columns(df: DataFrame, entity: Entity) -> list[str]:
    non_key_columns = set(df.columns) - set(entity.key)
    return [name for name in entity.columns if name in non_key_columns]


def latest_first_order(df: DataFrame, entity: Entity) -> list[Column]:
    """Return window sort columns equivalent to ordering by `version` descending."""
    batch_order = [
        F.desc("ingest_date"),
        F.desc_nulls_first("arrived_at"),
        F.desc("batch_id"),
    ]
    return [*batch_order, *map(F.desc, _value_columns(df, entity))]


def get_latest_rows(
    df: DataFrame,
    entity: Entity,
    extra_keys: Sequence[str] = (),
    ahead: Sequence[Column] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest typed row for each combination of entity key and `extra_keys`.

    `ahead` holds sort criteria that take precedence over the default order. `measures` are
    additional aggregates over all versions, computed in the same pass.
    """
    value_columns = _value_columns(df, entity)
    group_keys = [*entity.key, *extra_keys]
    latest = df.groupBy(*group_keys).agg(
        F.max(version(value_columns, ahead)).alias("_newest"), *measures
    )
    entity_columns = [
        name for name in entity.columns if name in entity.key or name in value_columns
    ]
    flattened = [
        name if name in group_keys else f"_newest.{name}"
        for name in [*entity_columns, *BATCH_COLUMNS]
    ]
    return latest.select(*flattened, *latest.columns[len(group_keys) + 1 :])


def _get_candidate_rows(
    raw: DataFrame, entity: Entity, columns: Sequence[str] | None
) -> DataFrame:
    """Return valid rows, pruning trailing columns that cannot affect the requested ones."""
    valid_rows = get_valid_rows(raw, entity)
    if columns is None:
        return valid_rows
    last_index = max(map(entity.columns.index, [*entity.key, *columns]))
    return valid_rows.drop(*entity.columns[last_index + 1 :])


def silver_rows(
    raw: DataFrame,
    entity: Entity,
    columns: Sequence[str] | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Return the latest valid row per key and ingest date, with at least the given columns.

    Set `by_date` for rows that will be written. They are profiled first and, unless a key is hot,
    deduplicated in size-bounded partitions clustered by date, which greatly improves compression.
    """
    candidates = _get_candidate_rows(raw, entity, columns)
    if by_date:
        assignment = TaskAssignment.by_date(with_typed_key(raw, entity), entity.key)
        if not assignment.crowded:
            return get_latest_rows(
                assignment.deal(candidates, entity.masked),
                entity,
                [*PER_DATE, TASK_COLUMN],
            )
    return get_latest_rows(candidates, entity, PER_DATE)


def get_current_rows(
    raw: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest valid row per key, with at least the given columns."""
    return get_latest_rows(_get_candidate_rows(raw, entity, columns), entity)


def newer_than(incoming: DataFrame, stored: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's latest typed incoming row if it is new or supersedes the stored version.

    The stored version is added as the struct `former`, which is null for a new key. Both inputs
    are profiled first and, unless a key is hot, then share a single shuffle.
    """
    value_columns = _value_columns(incoming, entity)
    columns = [name for name in entity.schema.names if name in incoming.columns]

    def union_with_stored(df: DataFrame) -> DataFrame:
        existing = stored.select(*columns, F.lit(True).alias("_stored"))
        return df.select(*columns, F.lit(False).alias("_stored")).unionByName(existing)

    assignment = TaskAssignment.of(
        union_with_stored(incoming), locality_bucket(entity), entity.key
    )
    combined = union_with_stored(
        get_latest_rows(incoming, entity) if assignment.crowded else incoming
    )
    key_window = Window.partitionBy(*entity.key, TASK_COLUMN)
    key_window = key_window.orderBy(
        *latest_first_order(incoming, entity), F.desc("_stored")
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = assignment.deal(cluster_by_batch(combined), entity.masked).withColumns(
        {
            "_news": (F.row_number().over(key_window) == 1) & ~F.col("_stored"),
            "former": F.max(F.when(F.col("_stored"), version(value_columns))).over(
                unbounded_window
            ),
        }
    )
    return ranked.filter("_news").select(*columns, "former")


def get_superseded_rows(
    valid_rows: DataFrame,
    latest_rows: DataFrame,
    entity: Entity,
    extra_keys: Sequence[str],
) -> DataFrame:
    """Return distinct valid rows superseded by `latest_rows`, excluding duplicates of the latest.

    Both inputs should be read directly from storage so that skewed partitions can be split.
    """
    join_keys = [*entity.key, *extra_keys]
    row_version = version(_value_columns(latest_rows, entity))
    joined = valid_rows.join(
        latest_rows.select(*join_keys, row_version.alias("_winner")), join_keys
    )
    return joined.filter(row_version != F.col("_winner")).drop("_winner").distinct()
