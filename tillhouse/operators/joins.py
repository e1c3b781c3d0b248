"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.operators.frames import EntityFrames, collect_partition_values
from tillhouse.session import map_concurrently
from tillhouse.storage.scratch import materialize

HOT_KEY_FRACTION = 0.02
SALTS_PER_PARTITION = 4
FILTER_SLOTS = 2**19

HotKeys = Mapping[str, Sequence]


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = HOT_KEY_FRACTION
) -> HotKeys:
    """Return, per column, the values that occur in at least `share` of the rows.

    Uses a top-k sketch in a single pass with fixed memory. Frequencies are overestimated by less
    than a tenth of `share`, so values just below the threshold may also be returned.
    """
    top_k = math.ceil(2 / share)
    sketches = (
        F.expr(f"approx_top_k(`{name}`, {top_k}, {20 * top_k})") for name in columns
    )
    row_count, *sketch_results = df.agg(F.count("*"), *sketches).first()
    return {
        column: sorted(
            value
            for value, count in value_counts or ()
            if value is not None and count >= share * row_count
        )
        for column, value_counts in zip(columns, sketch_results)
    }


class KeyFilter(NamedTuple):
    """A bounded-size, Bloom-style key filter with few false positives for small key sets.

    Unlike a join, it is pushed down to the scan, so rows are dropped before any computation and
    files are pruned before they are opened. It must still be followed by an exact join.
    """

    slots: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> KeyFilter:
        return cls(collect_partition_values(df, cls._slot(key)))

    def admits(self, key: Column) -> Column:
        if len(self.slots) > FILTER_SLOTS // 2:
            return F.lit(True)
        num_bits = min(32 << len(self.slots).bit_length(), FILTER_SLOTS)
        bitmap = bytearray(num_bits // 8)
        for used_slot in self.slots:
            bitmap[used_slot % num_bits // 8] |= 1 << used_slot % 8
        slot = self._slot(key) % num_bits
        byte = F.conv(
            F.hex(F.substring(F.lit(bytes(bitmap)), F.shiftright(slot, 3) + 1, 1)),
            16,
            10,
        )
        return F.getbit(byte.cast("int"), slot % 8) == 1

    @staticmethod
    def _slot(key: Column) -> Column:
        return F.pmod(F.hash(key), FILTER_SLOTS)


def find_hot_foreign_keys(tables: EntityFrames) -> HotKeys:
    """Run `find_frequent_values` on every foreign key column."""

    def find_entity_hot_keys(entity: Entity) -> HotKeys:
        return find_frequent_values(
            tables[entity], [foreign_key.name for foreign_key in entity.links]
        )

    spark = next(iter(tables.values())).sparkSession
    return dict(ChainMap(*map_concurrently(spark, tables, find_entity_hot_keys)))


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: Sequence = (),
    spread_by: str | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row, or a small bounded number of rows, per key.

    Fact rows whose first join key has a `hot` value are salted across all shuffle partitions by
    `spread_by`, a column that distinguishes them. Only their lookup rows are replicated.

    Without hot values, the salt is a hash of the join key. This does not change the result, but
    it stops Spark from reusing the partitioning of an aggregate on either side, which would
    prevent adaptive query execution from splitting skewed partitions.

    Spark decides whether to broadcast either side based on its measured size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    fact_salt = lookup_salt = F.hash(*join_keys)
    if hot:
        num_partitions = int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        is_hot = F.col(join_keys[0]).isin(list(hot))
        num_salts = F.when(is_hot, num_partitions * SALTS_PER_PARTITION).otherwise(1)
        fact_salt = F.pmod(F.hash(spread_by), num_salts)
        lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    fact_df = fact_df.withColumn("_salt", fact_salt)
    lookup_df = lookup_df.withColumn("_salt", lookup_salt)
    return fact_df.join(lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def filter_by_keys(fact_df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return the fact rows whose `on` value is in `keys_df`. `fact_df` should be cheap to rescan.

    Anti-joins against the excluded keys. When most keys are included, as with batches, the excluded
    set stays small enough to broadcast even if `keys_df` does not, which avoids shuffling the facts.
    """
    excluded_keys = (
        fact_df.select(on).distinct().join(keys_df.select(on), on, "left_anti")
    )
    return lookup_join(
        fact_df.filter(F.isnotnull(on)), materialize(excluded_keys), on, "left_anti"
    )


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Run `lookup_join` with automatic hot key detection. `fact_df` should be cheap to rescan."""
    return lookup_join(
        fact_df,
        lookup_df,
        on,
        how,
        find_frequent_values(fact_df, on[:1])[on[0]],
        spread_by,
    )
