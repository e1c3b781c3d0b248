"""Silver table maintenance: small-file compaction and partition retention."""

from __future__ import annotations

import calendar
import math
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.object_keys import folder_of
from tillhouse.jobs import arrival, bronze
from tillhouse.jobs.gold import GoldTable
from tillhouse.operators.frames import union_all
from tillhouse.policy import SILVER_RETENTION_MONTHS, TARGET_FILE_BYTES
from tillhouse.session import map_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import ScratchDirectory

# Log tables to which every run appends a new folder.
LOG_TABLES = (
    *("registry/marks", "registry/withdrawn", "arrival/verdicts", "catalogue/ledger"),
    *("audit/silver", "audit/quality", "audit/blocked_dates", "audit/compaction"),
    *("monitoring/alerts", "monitoring/gold_freshness/daily_runs", "retention/silver"),
    *(
        "events/deliveries",
        "rejects/events",
        "rejects/event_pages",
        "rejects/manifests",
    ),
)


def compact(
    lake: Lake,
    entities: Sequence[Entity],
    dates: Sequence[date] = (),
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the partitions in `dates` (all by default) that have too many files for their size.

    Readers use the old files until the new ones are published, so it is safe to interrupt.
    Returns the stored report of each date's `files_before` and `files_after`.
    """

    def count_files(table: PublishedTable, alias: str) -> DataFrame:
        by_date = table.files(dates or None).groupBy("ingest_date")
        return by_date.agg(F.count("*").alias(alias), F.sum("length").alias("bytes"))

    def compact_entity(entity: Entity) -> DataFrame:
        table = lake.silver(entity)
        counts_before = scratch.keep(count_files(table, "files_before"))
        target_files = F.greatest(F.round(F.col("bytes") / file_bytes), F.lit(1)).cast(
            "int"
        )
        plan_df = counts_before.withColumn("files", target_files).filter(
            F.col("files_before") > F.col("files")
        )
        # Only one row per ingest date is collected to the driver.
        if plan_rows := plan_df.collect():
            dates_to_compact = [row.ingest_date for row in plan_rows]
            min_partitions = math.ceil(sum(row.bytes for row in plan_rows) / file_bytes)
            num_partitions = max(
                min_partitions, lake.spark.sparkContext.defaultParallelism
            )
            snapshot = table.current()
            df = _repartition_by_file_plan(
                table.read(dates_to_compact, snapshot), entity, plan_df, num_partitions
            )
            table.publish(
                snapshot.followed_by(table.draft(df, rebalance=False), dates_to_compact)
            )
        counts_after = count_files(table, "files_after").drop("bytes")
        return counts_before.join(counts_after, "ingest_date").select(
            F.lit(entity.name).alias("entity"), "*"
        )

    with ScratchDirectory(lake.spark) as scratch:
        reports = union_all(map_concurrently(lake.spark, entities, compact_entity))
        return lake.table("audit/compaction").append(reports)


def _repartition_by_file_plan(
    df: DataFrame, entity: Entity, plan_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Distribute each date's rows evenly across as many Spark partitions as its planned `files`.

    The plan has one row per date, so it is small enough to broadcast.
    """
    file_counts = F.broadcast(
        plan_df.select("ingest_date", F.col("files").alias("_files"))
    )
    partition_id = F.pmod(F.hash("ingest_date"), num_partitions) + F.pmod(
        F.hash(*entity.key), F.col("_files")
    )
    repartitioned_df = df.join(file_counts, "ingest_date").repartitionById(
        num_partitions, partition_id % num_partitions
    )
    return repartitioned_df.select(df.columns)


def compact_logs(lake: Lake) -> None:
    """Compact the small appends in the registry and other log tables into one folder per table."""

    def compact_table(name: str) -> None:
        table = lake.table(name)
        snapshot = table.current()
        if len(snapshot.folders) > 1:
            compacted = table.draft(table.read(release=snapshot).hint("rebalance"))
            table.publish(snapshot.followed_by(compacted, replacing=None))

    map_concurrently(
        lake.spark,
        (name for name in LOG_TABLES if lake.files.exists(lake.path(name))),
        compact_table,
    )


def retention_cutoff(as_of: date, months: int = SILVER_RETENTION_MONTHS) -> date:
    """Return the earliest ingest date to retain: `months` before `as_of`, clamped to month end."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return date(
        year, month + 1, min(as_of.day, calendar.monthrange(year, month + 1)[1])
    )


def expire(lake: Lake, entities: Sequence[Entity], as_of: date) -> DataFrame:
    """Drop expired partitions from silver and rejects, leaving all other files untouched.

    Returns the stored report of silver rows removed. Files written by other runs are no longer
    referenced by the table but remain in storage; `find_unused_folders` lists them.
    """
    cutoff = retention_cutoff(as_of)

    def get_expired_partitions(table: PublishedTable) -> list[str]:
        return [day for day in table.partitions() if date.fromisoformat(day) < cutoff]

    def count_expired_rows(entity: Entity) -> DataFrame:
        expired_df = lake.silver(entity).read(
            get_expired_partitions(lake.silver(entity))
        )
        return expired_df.groupBy(
            F.lit(entity.name).alias("entity"), "ingest_date"
        ).agg(F.count("*").alias("rows_removed"), F.lit(as_of).alias("as_of"))

    def drop_expired_partitions(entity: Entity) -> None:
        for table in (lake.silver(entity), lake.rejects(entity)):
            table.drop(get_expired_partitions(table))
            table.vacuum()

    expired_counts = union_all(
        map_concurrently(lake.spark, entities, count_expired_rows)
    )
    report = lake.table("retention/silver").append(expired_counts)
    map_concurrently(lake.spark, entities, drop_expired_partitions)
    return report


def find_unused_folders(lake: Lake, entities: Sequence[Entity]) -> list[str]:
    """List orphaned folders from earlier silver, rejects and gold snapshots for deletion.

    Call only while no job is running, since in-progress writes also appear unused.
    """
    layers = (lake.silver, lake.rejects, lambda entity: GoldTable(lake, entity).table)
    return [
        path
        for layer in layers
        for entity in entities
        for path in layer(entity).unused()
    ]


def find_unused_raw_files(lake: Lake) -> Iterator[str]:
    """Return the paths of landed files that no job reads and that can be deleted.

    These were either copied to quarantine or orphaned when their batch re-landed in fewer files.
    """
    dates = [
        path.rpartition("=")[2]
        for path in lake.files.matching(lake.path("manifests/date=*"))
    ]
    manifests = bronze.manifests(lake, dates)
    key = F.col("object_key")
    manifest_keys = manifests.select(F.explode("files.object_key"))
    active_keys = manifest_keys.subtract(arrival.quarantined(lake).select(key))
    files = bronze.objects(lake, dates).select(key, folder_of(key).alias("folder"))
    landed_files = files.join(
        manifests.select(bronze.batch_folder().alias("folder")), "folder"
    )
    return (
        lake.path(name)
        for (name,) in landed_files.select(key).subtract(active_keys).toLocalIterator()
    )
