"""Assign rows to size-bounded tasks by partition, splitting large partitions by key.

All versions of a key end up in the task that writes their partition, so deduplication and file
layout share a single shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.values import looks_masked

TASK_COLUMN = "_task"
KEY_BUCKETS = 64
TASKS_PER_CORE = 2

# Fill limit for a task shared by several partitions. More could spill without giving larger files.
SHARED_TASK_FILL_RATIO = 0.25

# Keys that differ only in this many low-order bits share a locality bucket.
LOCALITY_BITS = 16
LOCALITY_BUCKETS = 256

# Spark's partition size settings refer to compressed rows, which at least double in memory.
EXPANSION = 2


class TaskAssignment(NamedTuple):
    """An expression for each row's task ID (`task`) and the total number of tasks (`tasks`).

    `crowded` indicates key skew: the rows of a single key may exceed the task size limit. In that
    case they should be pre-aggregated before repartitioning.
    """

    task: Column
    tasks: int
    crowded: bool

    @classmethod
    def of(
        cls, df: DataFrame, partition: Column, key_cols: Sequence[str]
    ) -> TaskAssignment:
        """Measure partition sizes, then pack small partitions together and split large ones.

        `partition` is an integer identifying a date or a key range. One row per partition is
        collected to the driver, so their number must be bounded by the calendar or table layout.
        """
        spark = df.sparkSession
        partition = F.zeroifnull(partition).cast("int")
        key_hash = F.xxhash64(*key_cols)
        partition_sizes = _measure_partitions(df, partition, key_hash)
        max_task_bytes = _estimate_in_memory_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        min_task_bytes = _estimate_in_memory_bytes(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
        )
        target_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        shared_task_bytes = min(
            max(
                sum(size for _, size, _ in partition_sizes) / target_tasks,
                min_task_bytes,
            ),
            max_task_bytes * SHARED_TASK_FILL_RATIO,
        )

        task_ranges = {0: (0, 1)}
        last_task = 0
        assigned_bytes = 0
        for partition_id, size, _ in sorted(partition_sizes):
            if assigned_bytes and assigned_bytes + size > shared_task_bytes:
                last_task, assigned_bytes = last_task + 1, 0
            num_tasks = math.ceil(size / max_task_bytes)
            task_ranges[partition_id] = last_task, num_tasks
            last_task = last_task + num_tasks - 1
            assigned_bytes = assigned_bytes + size
        entries = (
            f"{partition_id}, array({first_task}, {num_tasks})"
            for partition_id, (first_task, num_tasks) in task_ranges.items()
        )
        task_range = F.try_element_at(F.expr(f"map({', '.join(entries)})"), partition)
        task_id = (task_range[0] + F.pmod(key_hash, task_range[1])).cast("int")
        return cls(
            task_id,
            last_task + 1,
            any(skew_bytes > max_task_bytes for *_, skew_bytes in partition_sizes),
        )

    @classmethod
    def by_date(cls, df: DataFrame, key_cols: Sequence[str]) -> TaskAssignment:
        return cls.of(df, F.unix_date("ingest_date"), key_cols)

    def deal(self, df: DataFrame, masked_cols: Sequence[str] = ()) -> DataFrame:
        """Repartition by task ID. Groupings and windows that include `TASK_COLUMN` don't reshuffle.

        Hex strings compress poorly in a shuffle, so hashes in `masked_cols` are shuffled as binary
        at half the size. All values are restored unchanged, including those that are not hashes.
        """
        df = df.withColumn(TASK_COLUMN, self.task)
        encoded_cols, decoded_cols = {}, {}
        for name in (name for name in masked_cols if name in df.columns):
            is_hash = looks_masked(F.col(name))
            digest_col = f"_digest_{name}"
            encoded_cols |= {
                name: F.when(~is_hash, F.col(name)),
                digest_col: F.when(is_hash, F.unhex(name)),
            }
            decoded_cols[name] = F.coalesce(name, F.lower(F.hex(digest_col)))
        repartitioned = df.withColumns(encoded_cols).repartitionById(
            max(self.tasks, 2), TASK_COLUMN
        )
        return repartitioned.withColumns(decoded_cols).select(df.columns)


def locality_bucket(entity: Entity) -> Column:
    """Return a bucket ID shared by all versions of a key and by nearby integer keys."""
    key_field = entity.field(entity.key[0])
    is_integer = key_field.type in ("int", "bigint")
    key_prefix = (
        F.shiftright(key_field.name, LOCALITY_BITS)
        if is_integer
        else F.col(key_field.name)
    )
    return F.pmod(F.hash(key_prefix), LOCALITY_BUCKETS)


def cluster_by_batch(df: DataFrame) -> DataFrame:
    """Cluster rows by batch within partitions, so that batch columns compress well in a shuffle."""
    return df.sortWithinPartitions(F.hash("batch_id"))


def _measure_partitions(df: DataFrame, partition: Column, key_hash: Column) -> list:
    """Return each partition's size and skew (largest minus smallest key bucket), in bytes."""
    variable_width_cols = (
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    byte_lengths = (F.zeroifnull(F.octet_length(name)) for name in variable_width_cols)
    row_bytes = sum(byte_lengths, F.lit(8 * (len(df.columns) + 1)).cast("bigint"))
    buckets = df.groupBy(partition.alias("number"), F.pmod(key_hash, KEY_BUCKETS))
    partitions = buckets.agg(F.sum(row_bytes).alias("bytes")).groupBy("number")
    min_bucket_bytes = F.when(F.count("*") == KEY_BUCKETS, F.min("bytes")).otherwise(0)
    return partitions.agg(F.sum("bytes"), F.max("bytes") - min_bucket_bytes).collect()


def _estimate_in_memory_bytes(spark: SparkSession, config_key: str) -> int:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(config_key).lower()
    ).groups()
    return EXPANSION * int(number) * 1024 ** ("", *"kmgtp").index(unit)
