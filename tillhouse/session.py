"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.policy import MB, TARGET_FILE_BYTES

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Parquet rows expand to 10-20x their on-disk size when a task sorts or aggregates them.
SCAN_BYTES = 16 * MB
SMALL_FILES_PER_SCAN = 64

# Streams that cannot drop late data have unbounded state. RocksDB stores it on disk, uses bounded
# off-heap memory and checkpoints only the changes from each micro-batch.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": True,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_tuning_config(spark: SparkSession) -> dict[str, object]:
    """Return tuning defaults. Output file sizing and skew join splitting rely on AQE.

    The minimum shuffle partition size scales with core count, so small shuffles still use every
    core of a small cluster and large clusters avoid writing tiny files. The skew factor is low
    because partitions are compared by compressed size, and rows sharing a key compress very well.
    Listing uses one task per core, not per directory, since every task reports back to the driver.
    """
    cores = spark.sparkContext.defaultParallelism
    base_config = {
        "spark.sql.adaptive.enabled": True,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TARGET_FILE_BYTES,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": min(
            4096 * cores, 16 * MB
        ),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
        "spark.sql.files.openCostInBytes": SCAN_BYTES // SMALL_FILES_PER_SCAN,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        **ROCKSDB_STATE_STORE_CONFIG,
    }
    local_config = {"spark.sql.shuffle.partitions": cores}
    return base_config | local_config if is_local(spark) else base_config


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply tuning defaults for any unset keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _get_tuning_config(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured session. The master and resources come from `settings` or spark-submit."""
    defaults = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(
        map=defaults | dict(settings or {})
    )
    return configure_session(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently so that a small job doesn't leave the cluster idle.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> list[Result]:
    """Apply `func` to each item, such as each entity in a load, using `run_concurrently`."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
