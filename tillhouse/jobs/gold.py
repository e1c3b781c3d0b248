"""Idempotent upserts from silver into gold, keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.errors import DuplicateKeyError
from tillhouse.functions.times import on_dates
from tillhouse.jobs import gate
from tillhouse.operators import audits
from tillhouse.operators.frames import EntityFrames, union_entity_reports
from tillhouse.operators.versions import get_latest_rows
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.storage.keyed import KEY_RANGE, KeyedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import Snapshot, partition_of
from tillhouse.storage.scratch import ScratchDirectory


class GoldTable(KeyedTable):
    """An entity's gold table. Each row retains the metadata columns of its source batch."""

    def __init__(self, lake: Lake, entity: Entity) -> None:
        super().__init__(lake, "gold", entity)
        self._summaries = lake.table(
            f"gold_statistics/{entity.name}", partition_by=[KEY_RANGE]
        )

    def load(
        self,
        silver_df: DataFrame,
        retried: DataFrame | None = None,
        ahead: Sequence[Column] = (),
    ) -> None:
        """`upsert` the rows and refresh the statistics."""
        self.upsert(silver_df, retried, ahead)
        self.refresh_statistics()

    def upsert(
        self,
        silver_df: DataFrame,
        retried: DataFrame | None = None,
        ahead: Sequence[Column] = (),
    ) -> None:
        """Atomically upsert the latest typed silver row for each key.

        Existing rows from the batches in `retried` are deleted, so rows dropped from a corrected
        batch are also removed from gold. `ahead` takes precedence over the default version order.
        """
        self.publish(self.prepare_load(silver_df, retried, ahead))

    def prepare_load(
        self,
        silver_df: DataFrame,
        retried: DataFrame | None = None,
        ahead: Sequence[Column] = (),
    ) -> Snapshot:
        """Stage one row per key, write an unpublished snapshot, and clean up the staging data."""
        if self.table.is_empty():
            return self.prepare_rebuild(silver_df, ahead)
        with ScratchDirectory(self.table.spark) as staging:
            staged_df = staging.keep(
                get_latest_rows(silver_df, self.entity, ahead=ahead)
            )
            if retried is not None:
                existing_df = self.read().join(
                    retried.select("batch_id").distinct(), "batch_id"
                )
                retried = staging.keep(existing_df.select(*self.entity.key))
            return self.prepare_upsert(staged_df, retried)

    def restate(
        self, silver_df: DataFrame, dates: Sequence[date], ahead: Sequence[Column] = ()
    ) -> None:
        """Recompute the latest row for every key in gold or silver on these ingest dates.

        `silver_df` must contain all eligible versions across all dates. Keys with no remaining
        version are deleted. Deletes and upserts are published atomically.
        """
        self.publish(
            self.prepare_restatement(silver_df, on_dates("ingest_date", dates), ahead)
        )
        self.refresh_statistics()

    def refresh_statistics(self) -> None:
        """Recompute statistics for key ranges whose files changed since the last refresh."""
        snapshot = self.table.current()
        profiled_folders = self._summaries.current().properties.get("measured", ())
        changed_ranges = set(
            map(partition_of, set(profiled_folders) ^ set(snapshot.folders))
        )
        df = self.table.read(changed_ranges, snapshot)
        summaries = audits.column_summaries(df, self.entity, [KEY_RANGE])
        stats_snapshot = self._summaries.prepare(
            summaries, changed_ranges, measured=snapshot.folders
        )
        self._summaries.publish(stats_snapshot)

    def statistics(self) -> DataFrame:
        """Return each column's width and row, null and distinct counts without a table scan."""
        return audits.compute_column_statistics(self._summaries.read())


def load_with_quality_gate(
    lake: Lake, silver_dfs: EntityFrames, dates: Sequence[date] | None = None
) -> DataFrame:
    """Run quality checks, load the passing ingest dates for every entity, and return the results.

    A batch is marked DQ_PASSED once all its dates have passed, and LOADED once its own entity
    is published.
    """

    def select_batch_dates(df: DataFrame, _: Entity) -> DataFrame:
        return df.select("batch_id", "ingest_date")

    results = gate.run(lake, silver_dfs, dates)
    passed_dates = gate.get_passed_dates(results)
    is_passed_date = on_dates("ingest_date", passed_dates)
    is_requested_date = F.lit(True) if dates is None else on_dates("ingest_date", dates)
    by_batch = (
        union_entity_reports(silver_dfs, select_batch_dates)
        .filter(is_requested_date)
        .groupBy("entity", "batch_id")
    )
    with ScratchDirectory(lake.spark) as scratch:
        passed_batches, _ = run_concurrently(
            lake.spark,
            lambda: scratch.keep(
                by_batch.agg(F.bool_and(is_passed_date).alias("passed")).filter(
                    "passed"
                )
            ),
            lambda: gate.update_blocked_dates(
                lake, passed_dates, gate.record_failures(lake, results)
            ),
        )
        lake.registry.mark(passed_batches, "DQ_PASSED")

        def load_entity(entity: Entity) -> None:
            GoldTable(lake, entity).load(silver_dfs[entity].filter(is_passed_date))
            lake.registry.mark(
                passed_batches.filter(F.col("entity") == entity.name), "LOADED"
            )

        map_concurrently(lake.spark, silver_dfs, load_entity)
    return results


def audit_keys(lake: Lake, silver_dfs: EntityFrames) -> DataFrame:
    """Reconcile gold keys against silver, raising `DuplicateKeyError` on any duplicate."""

    def audit_entity(silver_df: DataFrame, entity: Entity) -> DataFrame:
        return audits.key_audit(silver_df, GoldTable(lake, entity).read(), entity)

    report = lake.store(
        "audit/gold_keys", union_entity_reports(silver_dfs, audit_entity)
    )
    if (
        failed_entities := report.filter(F.col("duplicate_keys") > 0)
        .select("entity")
        .collect()
    ):
        entity_names = ", ".join(sorted(row.entity for row in failed_entities))
        raise DuplicateKeyError(f"duplicate keys in gold {entity_names}")
    return report
