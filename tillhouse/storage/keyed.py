"""Tables with one row per business key, partitioned to minimize write amplification.

Tables are range-partitioned by key. Sources assign increasing ids, so one day's inserts and
updates fall into a few partitions, and the other partitions are not rewritten. Keys that are
not a single integer are range-partitioned by their hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.logic import holds
from tillhouse.functions.sizing import integer_divide
from tillhouse.operators.frames import collect_partition_values
from tillhouse.operators.joins import KeyFilter
from tillhouse.operators.placement import TASK_COLUMN, TaskAssignment, cluster_by_batch
from tillhouse.operators.versions import newer_than, latest_first_order
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import Snapshot

KEY_RANGE = "key_range"

# The initial load sets the range width: large enough to avoid small files, and such that the
# load fills at most FIRST_LOAD_RANGES ranges. Range ids wrap around at MAX_RANGES.
MIN_KEYS_PER_RANGE = 2**16
FIRST_LOAD_RANGES = 256
MAX_RANGES = 4096

# Block size for pruning: existing rows are compared only if their key block has an incoming row.
KEYS_PER_BLOCK = 2**10


class KeyedTable:
    """The lake table at AREA/ENTITY. The `prepare_` methods stage a snapshot for `publish`."""

    def __init__(self, lake: Lake, area: str, entity: Entity) -> None:
        self.entity = entity
        self.table = lake.table(
            f"{area}/{entity.name}",
            partition_by=[KEY_RANGE],
            sort_by=entity.key,
            schema=entity.schema.add(KEY_RANGE, "integer"),
        )

    def read(self, release: Snapshot | None = None) -> DataFrame:
        return self.table.read(release=release).drop(KEY_RANGE)

    def publish(self, release: Snapshot) -> None:
        self.table.publish(release)

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the latest typed row for each new or updated key, with the old row as `former`."""
        existing_df = self.table.read(touched := self._ranges_of(df))
        if touched:
            block = integer_divide(self._position().cast("bigint"), KEYS_PER_BLOCK)
            existing_df = existing_df.filter(KeyFilter.of(df, block).admits(block))
        return newer_than(df, existing_df, self.entity)

    def prepare_rebuild(self, df: DataFrame, ahead: Sequence[Column] = ()) -> Snapshot:
        """Stage a full overwrite with the latest typed row per key, recomputing the range width.

        Pass the table's own rows to repartition it after it has outgrown its ranges.
        """
        return self._prepare(self._offered(df, ahead), width=self._choose_width(df))

    def prepare_merge(self, df: DataFrame) -> Snapshot:
        """Stage a merge of typed rows into the table, keeping the latest version of each key."""
        if self.table.is_empty():
            return self.prepare_rebuild(df)
        touched = self._ranges_of(df)
        versions_df = df.unionByName(self.table.read(touched), allowMissingColumns=True)
        return self._prepare(self._offered(versions_df), touched=touched)

    def prepare_upsert(
        self, staged_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> Snapshot:
        """Stage an upsert of one row per key, overwriting existing rows even if they are newer.

        Keys in `deletes_df` are deleted unless they are also in `staged_df`. Both DataFrames
        are scanned several times, so they should be materialized.
        """
        if self.table.is_empty():
            return self.prepare_rebuild(staged_df)
        key = list(self.entity.key)
        affected_keys_df = staged_df.select(key)
        if deletes_df is not None:
            affected_keys_df = affected_keys_df.unionByName(deletes_df)
        touched = self._ranges_of(affected_keys_df)
        return self._prepare(
            self._offered(staged_df), self.table.read(touched), deletes_df, touched
        )

    def prepare_restatement(
        self, versions_df: DataFrame, predicate: Column, ahead: Sequence[Column] = ()
    ) -> Snapshot:
        """Recompute each key that has a row matching `predicate` in `versions_df` or the table.

        Such a key is deleted if it has no row in `versions_df`. All other keys are unchanged.
        """
        candidates_df = self._offered(versions_df, ahead, predicate)
        key = list(self.entity.key)
        if self.table.is_empty():
            return self._prepare(candidates_df, width=self._choose_width(versions_df))
        new_keys, old_keys = (
            df.filter(predicate).select(key) for df in (versions_df, self.read())
        )
        touched = self._ranges_of(new_keys.union(old_keys))
        existing_df = self.table.read(touched)
        retained_df = existing_df.filter(~holds(predicate))
        deletes_df = existing_df.filter(predicate).select(key)
        return self._prepare(
            candidates_df.filter(self._range().isin(touched)),
            retained_df,
            deletes_df,
            touched,
        )

    def _offered(
        self,
        df: DataFrame,
        ahead: Sequence[Column] = (),
        recompute: Column | bool = True,
    ) -> DataFrame:
        """Tag typed rows as candidates, used only for keys that some row flags to `recompute`."""
        flag_columns = [
            F.lit(False).alias("_stored"),
            F.lit(recompute).alias("_reopens"),
        ]
        priority_columns = [F.struct(*ahead).alias("_ahead")] if ahead else []
        return df.select(*self.entity.schema.names, *flag_columns, *priority_columns)

    def _prepare(
        self,
        candidates_df: DataFrame,
        existing_df: DataFrame | None = None,
        deletes_df: DataFrame | None = None,
        touched: Sequence[int] | None = None,
        width: int | None = None,
    ) -> Snapshot:
        """Rewrite the `touched` ranges, deduplicating by key within the write tasks.

        A key that is flagged for recomputation or listed in `deletes_df` gets its top-ranked
        candidate, if any. Every other key keeps its row from `existing_df`.
        """
        df, key = candidates_df, self.entity.key
        for other_df, flag_column in (
            (existing_df, "_stored"),
            (deletes_df, "_reopens"),
        ):
            if other_df is not None:
                other_df = other_df.withColumn(flag_column, F.lit(True))
                df = df.unionByName(other_df, allowMissingColumns=True)
        width = width or self.table.current().properties["range_width"]
        df = df.withColumn(KEY_RANGE, self._range(width))
        priority_order = [F.desc("_ahead")] if "_ahead" in df.columns else []
        order = [
            F.asc_nulls_last("_stored"),
            *priority_order,
            *latest_first_order(df, self.entity),
        ]

        assignment = TaskAssignment.of(df, F.col(KEY_RANGE), key)
        if assignment.crowded:
            # Spark also applies this limit before the shuffle, so hot keys are reduced map-side.
            dedup_window = Window.partitionBy(*key, "_stored", "_reopens").orderBy(
                *order
            )
            df = df.withColumn("_place", F.row_number().over(dedup_window)).filter(
                "_place = 1"
            )
        key_window = Window.partitionBy(KEY_RANGE, *key, TASK_COLUMN).orderBy(*order)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_top_candidate = (F.row_number().over(key_window) == 1) & ~F.col("_stored")
        is_selected = F.when(
            F.bool_or("_reopens").over(full_window), is_top_candidate
        ).otherwise(F.col("_stored"))
        df = assignment.deal(cluster_by_batch(df), self.entity.masked)
        df = df.withColumn("_chosen", is_selected).filter("_chosen")
        df = df.drop("_stored", "_reopens", "_ahead", "_place", "_chosen", TASK_COLUMN)
        return self.table.prepare(df, touched, rebalance=False, range_width=width)

    def _ranges_of(self, df: DataFrame) -> list[int]:
        return (
            [] if self.table.is_empty() else collect_partition_values(df, self._range())
        )

    def _range(self, width: int | None = None) -> Column:
        width = width or self.table.current().properties["range_width"]
        return F.pmod(integer_divide(self._position(), width), MAX_RANGES).cast("int")

    def _position(self) -> Column:
        first_field, *other_fields = map(self.entity.field, self.entity.key)
        if not other_fields and first_field.type in ("int", "bigint"):
            return F.col(first_field.name)
        return F.shiftright(F.xxhash64(*self.entity.key), 2)

    def _choose_width(self, df: DataFrame) -> int:
        """Compute the range width from the row count and the key span, excluding outliers."""
        percentiles = F.percentile_approx(self._position(), [0.01, 0.99], 200)
        row_count, bounds = df.agg(F.count("*"), percentiles).first()
        if not row_count:
            return MIN_KEYS_PER_RANGE
        num_ranges = min(math.ceil(row_count / MIN_KEYS_PER_RANGE), FIRST_LOAD_RANGES)
        return min(
            max((bounds[1] - bounds[0]) // num_ranges, MIN_KEYS_PER_RANGE), 2**62
        )
