"""Silver job: cast, mask and deduplicate raw rows into Parquet, and write rejects separately.

Each call overwrites either whole ingest date partitions or one `Delivery`'s batches within them.
Either way, retries and backfills are idempotent and other dates are unaffected.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import BATCH_COLUMNS, Entity
from tillhouse.functions.times import date_range, on_dates
from tillhouse.operators import conform, marks, versions
from tillhouse.operators.frames import (
    EntityFrames,
    empty_frame,
    collect_partition_values,
    union_all,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.placement import TASK_COLUMN, TaskAssignment, cluster_by_batch
from tillhouse.session import map_concurrently
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable, Snapshot
from tillhouse.storage.scratch import ScratchDirectory, materialize

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "entity string, ingest_date date, rows_in bigint, bad_cast bigint, null_mandatory bigint, "
    "exact_repeats bigint, duplicate_pk bigint, rows_out bigint"
)
# Channel for the retailer's internal sources, and the default for rows without a channel.
DATABASE_CHANNEL = "database"


class Delivery(NamedTuple):
    """Batches (batch_id, entity) received through a single channel.

    Their silver and rejected rows are replaced, or deleted if the batch now has none. Rows from
    other batches are retained, and are deduplicated against these only on a unique key conflict.
    """

    channel: str
    batches: DataFrame


def run(
    lake: Lake,
    raw_frames: EntityFrames,
    dates: Sequence[date] | None = None,
    within: Sequence[str] = versions.PER_DATE,
    keep_added_columns: bool = False,
    delivery: Delivery | None = None,
    from_tables: bool = False,
) -> DataFrame:
    """Process some or all ingest dates for each entity and return the stored audit counts.

    A breaking schema change in any entity fails the job before anything is written. Columns
    outside the entity's schema are dropped unless `keep_added_columns` is set.

    Raw rows are read once and materialized as a typed copy. With `from_tables`, sizes and counts
    are computed directly on the source, which must be columnar and unchanged during the job.
    """
    if keep_added_columns:
        raw_frames = {
            conform.evolve_entity_schema(entity, df): df
            for entity, df in raw_frames.items()
        }
    for entity, df in raw_frames.items():
        conform.resolve_field_mappings(df, entity)

    def process_entity(entity: Entity) -> DataFrame:
        df = _filter_by_ingest_dates(raw_frames[entity], dates)
        typed_df, assignment = _prepare_typed_rows(
            df, entity, within, scratch, from_tables
        )
        cleaned = _clean(lake, entity, typed_df, assignment, within, delivery)
        if cleaned.dates() or delivery:
            cleaned.beside_others(delivery, dates, within).publish(dates)
        else:
            log.warning(
                "%s has no raw rows for these dates and is skipped", entity.name
            )
        return _build_row_outcomes(
            entity, typed_df, cleaned.kept, cleaned.rejects.read()
        )

    with ScratchDirectory(lake.spark) as scratch:
        audit_df = _aggregate_audit_counts(
            union_all(map_concurrently(lake.spark, raw_frames, process_entity))
        )
        timestamped_df = audit_df.withColumn("processed_at", F.current_timestamp())
        return lake.table("audit/silver").append(timestamped_df).drop("processed_at")


def prepare(
    lake: Lake,
    entity: Entity,
    raw_df: DataFrame,
    within: Sequence[str] = versions.PER_DATE,
    delivery: Delivery | None = None,
) -> CleanedOutput:
    """Stage silver rows and rejects so that they can be validated before publishing."""
    with ScratchDirectory(lake.spark) as scratch:
        typed_df, assignment = _prepare_typed_rows(raw_df, entity, within, scratch)
        return _clean(lake, entity, typed_df, assignment, within, delivery)


def publish(
    lake: Lake,
    entity: Entity,
    raw_df: DataFrame,
    dates: Sequence[date] | None = None,
    within: Sequence[str] = versions.PER_DATE,
    delivery: Delivery | None = None,
) -> DataFrame:
    """Overwrite the given dates (by default, all with raw rows) and return their silver rows.

    `within` sets the deduplication scope: per date, or per batch with `versions.PER_BATCH`. A
    listed date with no remaining rows is cleared; with a `delivery`, only its rows are removed.
    """
    cleaned = prepare(
        lake, entity, _filter_by_ingest_dates(raw_df, dates), within, delivery
    )
    cleaned = cleaned.beside_others(delivery, dates, within)
    cleaned.publish(dates)
    return cleaned.kept


def backfill(
    lake: Lake, entity: Entity, raw_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild the ingest dates from `start_date` to `end_date` using current bronze data."""
    publish(lake, entity, raw_df, date_range(start_date, end_date))


def with_stored_columns(lake: Lake, entity: Entity) -> Entity:
    """Return the entity extended with the columns that sources have added to its silver table."""
    schema_df = lake.silver(entity).read(partitions=[]).drop("deliveries", "channel")
    return conform.evolve_entity_schema(entity, schema_df)


def with_channel(df: DataFrame) -> DataFrame:
    """Fill in the default `channel` on silver or rejected rows where it is missing or null."""
    channel = F.col("channel") if "channel" in df.columns else F.lit(None)
    return df.withColumn("channel", F.coalesce(channel, F.lit(DATABASE_CHANNEL)))


def run_batches(
    lake: Lake,
    raw_frames: EntityFrames,
    manifests: DataFrame,
    batch_ids: Sequence[str] | None = None,
    from_tables: bool = False,
) -> DataFrame:
    """Process the ingest dates of batches pending for silver, and mark them TRANSFORMED.

    Dates come from the manifests of `batch_ids`, or from all manifests by default. Returns the
    audit counts from `run` with the number of `pending_batches` per entity and date.
    """
    if batch_ids is not None:
        manifests = manifests.filter(F.col("batch_id").isin(list(batch_ids)))
    pending_manifests = marks.get_pending_silver_batches(
        manifests, lake.registry.state()
    )
    pending_batches = materialize(
        pending_manifests.select(*marks.BATCH_KEY, "ingest_date")
    )
    audit_df = empty_frame(lake.spark, AUDIT_SCHEMA)
    if dates := collect_partition_values(pending_batches, "ingest_date"):
        audit_df = run(lake, raw_frames, dates, from_tables=from_tables)
        is_processed = F.col("entity").isin([entity.name for entity in raw_frames])
        lake.registry.mark(pending_batches.filter(is_processed), "TRANSFORMED")
    counts = pending_batches.groupBy("entity", "ingest_date").agg(
        F.count("*").alias("pending_batches")
    )
    return audit_df.join(counts, ["entity", "ingest_date"], "left").fillna(
        0, "pending_batches"
    )


def publish_by_business_date(
    lake: Lake, entity: Entity, raw_df: DataFrame
) -> PublishedTable:
    """Upsert raw rows into a table of the latest row per key, partitioned by event date.

    Only partitions with inserted, removed or updated rows are rewritten.
    """
    table = lake.table(
        f"silver_by_business_date/{entity.name}",
        partition_by=["business_date"],
        sort_by=entity.key,
        schema=entity.schema.add("business_date", "date"),
    )
    changed_df = versions.newer_than(
        conform.get_valid_rows(raw_df, entity), table.read(), entity
    )
    updates_df = changed_df.drop("former").withColumn(
        "business_date", F.to_date(entity.event_time)
    )
    changes.upsert(table, updates_df, entity.key)
    return table


class _StagedWrite(NamedTuple):
    """Rows that are written to a table but not yet published.

    If a `base` snapshot is set, publishing fails if the table has changed since that snapshot.
    """

    table: PublishedTable
    written: Snapshot
    base: Snapshot | None = None

    def read(self) -> DataFrame:
        return self.table.read(release=self.written)


class CleanedOutput(NamedTuple):
    """Silver rows and rejects staged for publishing. `kept` reads the staged silver rows."""

    entity: Entity
    silver: _StagedWrite
    rejects: _StagedWrite
    kept: DataFrame

    def dates(self) -> set[str]:
        """Return the ingest dates that had raw rows; each appears in silver, rejects or both."""
        return {*self.silver.written.partitions(), *self.rejects.written.partitions()}

    def publish(self, dates: Collection[date] | None) -> None:
        """Overwrite the given date partitions in both tables, or all staged dates if None."""
        partitions = self.dates() if dates is None else dates
        for table, staged, base in (self.rejects, self.silver):
            snapshot = Snapshot(
                schema=staged.schema, folders=staged.folders_in(partitions)
            )
            table.publish((base or table.current()).followed_by(snapshot, partitions))

    def beside_others(
        self,
        delivery: Delivery | None,
        dates: Collection[date] | None,
        within: Sequence[str],
    ) -> CleanedOutput:
        """Merge the staged rows with existing rows from other batches on the same dates."""
        if not delivery:
            return self
        dates = self.dates() if dates is None else dates
        drafts = [
            draft._replace(base=draft.table.current())
            for draft in (self.silver, self.rejects)
        ]
        if not any(draft.base.folders_in(dates) for draft in drafts):
            return CleanedOutput(self.entity, *drafts, self.kept)
        join_keys = ["batch_id", "channel"]
        delivery_batches = delivery.batches.filter(F.col("entity") == self.entity.name)
        delivery_batches = delivery_batches.select(
            "batch_id", F.lit(delivery.channel).alias("channel")
        )
        existing_dfs = [
            with_channel(draft.table.read(dates, draft.base)) for draft in drafts
        ]
        tables = [draft.table for draft in drafts]
        with ScratchDirectory(delivery_batches.sparkSession) as scratch:
            delivery_batches = scratch.keep(delivery_batches)
            other_batch_dfs = (
                df.join(delivery_batches, join_keys, "left_anti") for df in existing_dfs
            )
            silver_df, rejects_df = (
                draft.read().unionByName(df, allowMissingColumns=True)
                for draft, df in zip(drafts, other_batch_dfs)
            )
            if "batch_id" in within:
                snapshots = _draft_tables(tables, silver_df, rejects_df)
            else:
                dedup_columns = [*self.entity.key, *within]
                replaced_df = existing_dfs[0].join(
                    delivery_batches, join_keys, "left_semi"
                )
                affected_keys = self.kept.select(dedup_columns).union(
                    replaced_df.select(dedup_columns)
                )
                snapshots = _deduplicate_affected_keys(
                    self.entity, tables, silver_df, rejects_df, affected_keys, scratch
                )
        silver, rejects = (
            draft._replace(written=snapshot)
            for draft, snapshot in zip(drafts, snapshots)
        )
        return CleanedOutput(self.entity, silver, rejects, silver.read())


def _prepare_typed_rows(
    raw_df: DataFrame,
    entity: Entity,
    within: Sequence[str],
    scratch: ScratchDirectory,
    from_tables: bool = False,
) -> tuple[DataFrame, TaskAssignment]:
    """Return the validated rows and their task assignment.

    With `from_tables`, the rows are materialized only if cleaning needs multiple passes.
    """
    typed_df = conform.validate_rows(raw_df, entity)
    if not from_tables:
        typed_df = scratch.keep(typed_df)
        return typed_df, TaskAssignment.by_date(typed_df, entity.key)
    assignment = TaskAssignment.by_date(
        conform.prepare_for_size_estimate(raw_df, entity), entity.key
    )
    return (
        typed_df
        if _colocates_duplicates(assignment, within)
        else scratch.keep(typed_df)
    ), assignment


def _clean(
    lake: Lake,
    entity: Entity,
    typed_df: DataFrame,
    assignment: TaskAssignment,
    within: Sequence[str],
    delivery: Delivery | None,
) -> CleanedOutput:
    """Stage deduplicated rows and rejects. Each row is shuffled once unless there is a hot key."""

    def add_channel(df: DataFrame) -> DataFrame:
        return df.withColumn("channel", F.lit(delivery.channel)) if delivery else df

    tables = lake.silver(entity), lake.rejects(entity)
    if _colocates_duplicates(assignment, within):
        flagged_df = add_channel(
            _flag_duplicates(assignment.deal(typed_df, entity.masked), entity, within)
        )
        silver, rejects = map(
            _StagedWrite, tables, _draft_partitioned(tables, flagged_df)
        )
        return CleanedOutput(entity, silver, rejects, silver.read())

    valid_df = typed_df.filter(F.isnull("reject_reason")).drop("reject_reason")
    latest_df = versions.get_latest_rows(
        valid_df, entity, within, measures=[F.count("*").alias("deliveries")]
    )
    silver = _StagedWrite(tables[0], tables[0].draft(add_channel(latest_df)))
    silver_df = silver.read()
    superseded_df = versions.get_superseded_rows(
        valid_df, silver_df.filter(F.col("deliveries") > 1), entity, within
    )
    duplicates_df = superseded_df.withColumn("reject_reason", F.lit("duplicate_pk"))
    rejects_df = typed_df.dropna(subset="reject_reason").unionByName(duplicates_df)
    return CleanedOutput(
        entity,
        silver,
        _StagedWrite(tables[1], tables[1].draft(add_channel(rejects_df))),
        silver_df,
    )


def _colocates_duplicates(
    assignment: TaskAssignment, dedup_columns: Sequence[str]
) -> bool:
    """Return whether partitioning by date puts a key's rows in one task without overloading it."""
    return "ingest_date" in dedup_columns and not assignment.crowded


def _flag_duplicates(
    partitioned_df: DataFrame, entity: Entity, within: Sequence[str]
) -> DataFrame:
    """Flag superseded versions as duplicates.

    Returns the latest row per key with its `deliveries` count, one copy of each superseded
    version, and all invalid rows.
    """
    reason = F.col("reject_reason")
    key_window = Window.partitionBy(*entity.key, *within, reason, TASK_COLUMN)
    key_window = key_window.orderBy(
        *versions.latest_first_order(partitioned_df, entity)
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = partitioned_df.withColumns(
        {
            "_place": F.row_number().over(key_window),
            "_rank": F.rank().over(key_window),
            "deliveries": F.count("*").over(unbounded_window),
        }
    )
    duplicate_reason = F.when(F.col("_place") > 1, "duplicate_pk")
    return (
        ranked_df.filter(reason.isNotNull() | (F.col("_place") == F.col("_rank")))
        .withColumn("reject_reason", F.coalesce(reason, duplicate_reason))
        .drop("_place", "_rank", TASK_COLUMN)
    )


def _deduplicate_affected_keys(
    entity: Entity,
    tables: Sequence[PublishedTable],
    silver_df: DataFrame,
    rejects_df: DataFrame,
    affected_keys: DataFrame,
    scratch: ScratchDirectory,
) -> list[Snapshot]:
    """Deduplicate all versions of the affected keys, including previously rejected duplicates.

    Ties between identical versions go to the retailer's internal channel. Returns the staged
    silver and rejects snapshots.
    """
    dedup_columns = affected_keys.columns
    reason = F.col("reject_reason")
    excluded_columns = {*entity.key, *BATCH_COLUMNS, "deliveries", "channel"}
    value_columns = [name for name in silver_df.columns if name not in excluded_columns]
    priority = F.struct(
        versions.version(value_columns), F.col("channel") == DATABASE_CHANNEL, "channel"
    )
    priority = F.when(reason.isNull() | (reason == "duplicate_pk"), priority)
    is_latest = priority == F.col("_best")
    updated_reason = F.when(~is_latest, "duplicate_pk").when(is_latest.isNull(), reason)

    def update_reject_reason(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("reject_reason", updated_reason)
            .drop("_best")
            .fillna(1, "deliveries")
        )

    df = silver_df.unionByName(rejects_df, allowMissingColumns=True)
    assignment = TaskAssignment.by_date(df, entity.key)
    if _colocates_duplicates(assignment, dedup_columns):
        markers_df = affected_keys.withColumn("_touch", F.lit(True))
        combined_df = cluster_by_batch(
            markers_df.unionByName(df, allowMissingColumns=True)
        )
        partitioned_df = assignment.deal(combined_df, entity.masked)
        key_window = Window.partitionBy(*dedup_columns, TASK_COLUMN)
        max_priority = F.max(F.when(F.isnull("_touch"), priority)).over(key_window)
        max_priority = F.when(F.bool_or("_touch").over(key_window), max_priority)
        df = (
            partitioned_df.withColumn("_best", max_priority)
            .filter(F.isnull("_touch"))
            .drop("_touch", TASK_COLUMN)
        )
        return _draft_partitioned(tables, update_reject_reason(df))
    key_groups = df.join(affected_keys, dedup_columns, "left_semi").groupBy(
        dedup_columns
    )
    df = scratch.keep(
        update_reject_reason(
            lookup_join(
                df, key_groups.agg(F.max(priority).alias("_best")), dedup_columns
            )
        )
    )
    return _draft_tables(tables, *_split_silver_and_rejects(df))


def _split_silver_and_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into silver rows and rejects based on `reject_reason`."""
    is_valid = F.isnull("reject_reason")
    return df.filter(is_valid).drop("reject_reason"), df.filter(~is_valid).drop(
        "deliveries"
    )


def _draft_tables(tables: Sequence[PublishedTable], *dfs: DataFrame) -> list[Snapshot]:
    return [table.draft(df) for table, df in zip(tables, dfs)]


def _draft_partitioned(
    tables: Sequence[PublishedTable], df: DataFrame
) -> list[Snapshot]:
    """Stage silver rows and rejects from the same tasks that deduplicated them."""
    silver, rejects = tables
    staged_folders = silver.draft_with(rejects, df, F.isnotnull("reject_reason"))
    return [
        Snapshot(0, output_df.schema, folders)
        for output_df, folders in zip(_split_silver_and_rejects(df), staged_folders)
    ]


def _filter_by_ingest_dates(
    raw_df: DataFrame, dates: Sequence[date] | None
) -> DataFrame:
    return raw_df if dates is None else raw_df.filter(on_dates("ingest_date", dates))


def _build_row_outcomes(
    entity: Entity, raw_df: DataFrame, silver_df: DataFrame, rejects_df: DataFrame
) -> DataFrame:
    """Return one audit record per input and output row, read from the stored data."""

    def label_outcome(
        df: DataFrame, outcome: Column | str, deliveries: Column | int = 0
    ) -> DataFrame:
        columns = F.lit(entity.name), "ingest_date", F.lit(outcome), F.lit(deliveries)
        return df.select(*columns).toDF("entity", "ingest_date", "fate", "sound")

    return union_all(
        [
            label_outcome(raw_df, "rows_in"),
            label_outcome(rejects_df, F.col("reject_reason")),
            label_outcome(silver_df, "rows_out", F.col("deliveries")),
        ]
    )


def _aggregate_audit_counts(outcomes_df: DataFrame) -> DataFrame:
    rows_in, bad_cast, null_mandatory, duplicate_pk, rows_out = (
        F.count_if(F.col("fate") == outcome).alias(outcome)
        for outcome in (
            "rows_in",
            "bad_cast",
            "null_mandatory",
            "duplicate_pk",
            "rows_out",
        )
    )
    exact_repeats = (F.sum("sound") - duplicate_pk - rows_out).alias("exact_repeats")
    return outcomes_df.groupBy("entity", "ingest_date").agg(
        rows_in, bad_cast, null_mandatory, exact_repeats, duplicate_pk, rows_out
    )
