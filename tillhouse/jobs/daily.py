"""Daily pipeline that moves source exports to gold, one registry stage at a time.

Batch ids and ingest dates are assigned once, before any data is landed. Each stage queries the
registry for pending batches, processes only those, and marks them once its output is published.
To restart, call `run` again: it reuses open batches, skips completed work and overwrites partial
output.

All sources go through each stage together, but the quality gate evaluates each source separately.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import RETAIL, Entity
from tillhouse.functions.times import date_range, timestamp_literal
from tillhouse.jobs import alerts, arrival, bronze, raw_store, silver, watermarks
from tillhouse.jobs.batches import (
    batch_table,
    gate_batches_by_source,
    restate_gold,
    withdraw,
    withdrawn_table,
)
from tillhouse.jobs.gold import GoldTable
from tillhouse.operators import marks, versions
from tillhouse.operators.arrival import compute_digests
from tillhouse.operators.extraction import EXPORT
from tillhouse.operators.frames import collect_partition_values, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.service_levels import with_freshness
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import ScratchDirectory

log = logging.getLogger(__name__)


class StopPoint(NamedTuple):
    """Stops a run once the given entities (all by default) have completed `stage`."""

    stage: str
    entities: Collection[str] | None = None


class PendingWork(NamedTuple):
    """The batches pending for a stage, with their entities and ingest dates."""

    batches: DataFrame
    entities: Sequence[Entity]
    dates: Sequence[date]

    def of(self, entity: Entity) -> DataFrame:
        return self.batches.filter(F.col("entity") == entity.name)


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run that loads all data up to the end of `data_date`.

    Attributes:
        after: start of all extraction windows. By default each starts at its source's stored
            watermark minus the entity's lookback.
        revision: increment to load corrected exports for the same day. They reuse the first
            revision's extraction windows and replace its batches after passing the quality gate.
        initial_load: sources without a watermark load their full history, and stale data from
            them only triggers a warning.
    """

    lake: Lake
    data_date: date
    entities: Sequence[Entity] = RETAIL
    after: datetime | None = None
    revision: int = 1
    initial_load: bool = False

    @property
    def run_id(self) -> str:
        return f"{self.data_date}.{self.revision}"

    @property
    def ceiling(self) -> datetime:
        return datetime.combine(self.data_date + timedelta(days=1), time(), UTC)

    def run(
        self,
        extract: bronze.Extract,
        ingest_date: date | None = None,
        stop: StopPoint | None = None,
    ) -> alerts.Freshness | None:
        """Run all pending stages and return the freshness SLA result, or None if stopped early.

        `ingest_date` applies only to new batches and defaults to today (UTC).
        """
        with ScratchDirectory(self.lake.spark) as scratch:
            extract = replace(extract, exports=scratch.keep(extract.exports))
            extract.alert_on_blocked(self.lake, self.run_id)
            self._open_batches(extract, ingest_date or datetime.now(UTC).date())
            steps = {
                "LANDED": partial(self._land, extract),
                "VALIDATED": self._validate,
                "CRAWLED": self._catalogue,
                "TRANSFORMED": self._transform,
                "DQ_PASSED": self._check,
                "LOADED": self._load,
            }
            registry_changed = True
            for stage, step in steps.items():
                if registry_changed:
                    pending_by_stage = self._due(stop, scratch)
                if registry_changed := stage in pending_by_stage:
                    log.info("run %s: taking batches to %s", self.run_id, stage)
                    step(pending_by_stage[stage])
                if stop and stop.stage == stage:
                    return None
        return self._finish()

    def catch_up(
        self, extract: bronze.Extract, end_date: date
    ) -> list[tuple[DailyRun, alerts.Freshness]]:
        """Backfill from `data_date` through `end_date`; return each run with its freshness result.

        Each run uses the day after its data date as the ingest date, and starts from the
        watermarks stored by the preceding runs.
        """
        runs = [
            replace(self, data_date=day) for day in date_range(self.data_date, end_date)
        ]
        runs[1:] = (replace(run, after=None) for run in runs[1:])
        return [(run, run.run(extract, run.ceiling.date())) for run in runs]

    def extraction_start(
        self, source_name: str, entities: Sequence[Entity]
    ) -> datetime | None:
        """Return the earliest timestamp this run needs from a source, or None for a full read."""
        get_start = partial(
            watermarks.extraction_start, self.lake, source_name, entities
        )
        return (
            get_start(self._earlier_revisions())
            if self.revision > 1
            else self.after or get_start()
        )

    def batches(self) -> DataFrame:
        """Return this run's batches."""
        return batch_table(self.lake).read([self.run_id]).drop("run_id")

    def report(self) -> DataFrame:
        """Return one row per landed batch with its row count per layer and current stage."""
        dates = self._dates()
        silver_dfs = (self.lake.silver(entity).read(dates) for entity in self.entities)
        silver_batch_ids = union_all(df.select("batch_id") for df in silver_dfs)
        stage = F.when(F.col("quarantined"), "QUARANTINED").otherwise(F.col("stage"))
        silver_rows = F.zeroifnull("count")
        return (
            self._manifests(self.batches(), dates)
            .join(self.lake.registry.state(), marks.BATCH_KEY)
            .join(silver_batch_ids.groupBy("batch_id").count(), "batch_id", "left")
            .select(
                *EXPORT,
                "batch_id",
                F.col("row_count").alias("landed_rows"),
                silver_rows.alias("silver_rows"),
                F.when(stage == "LOADED", silver_rows)
                .otherwise(0)
                .alias("loaded_rows"),
                stage.alias("stage"),
            )
        )

    def held_back(self) -> DataFrame:
        """Return batches pending at the quality gate. After a full run, these have failed it."""
        return (
            self._waiting()
            .filter(F.col("next_stage") == "DQ_PASSED")
            .drop("next_stage")
        )

    def _waiting(self) -> DataFrame:
        active_batches = self.batches().join(
            withdrawn_table(self.lake).read(), marks.BATCH_KEY, "left_anti"
        )
        return self.lake.registry.with_next_stage(active_batches)

    def _dates(self) -> list[date]:
        return collect_partition_values(self.batches(), "ingest_date")

    def _manifests(self, batches: DataFrame, dates: Sequence[date]) -> DataFrame:
        return bronze.manifests(self.lake, dates).join(batches, "batch_id", "left_semi")

    def _earlier_revisions(self) -> DataFrame:
        previous_run_ids = (
            replace(self, revision=revision).run_id
            for revision in range(1, self.revision)
        )
        return batch_table(self.lake).read(previous_run_ids).drop("run_id")

    def _open_batches(self, extract: bronze.Extract, ingest_date: date) -> None:
        """Create a batch for each export that does not yet have one in this run."""
        watermark = self.after or watermarks.control_table(self.lake).read()
        new_batches = extract.new_batches(ingest_date, watermark, self.ceiling)
        new_batches = new_batches.withColumn("look_back", F.lit(self.after is None))
        if self.revision > 1:
            windows = self._earlier_revisions().drop("batch_id").distinct()
            corrected = new_batches.select(*EXPORT, "batch_id").join(windows, EXPORT)
            new_batches = new_batches.join(windows, EXPORT, "left_anti").unionByName(
                corrected
            )
        new_batches = new_batches.join(self.batches(), EXPORT, "left_anti")
        batch_table(self.lake).append(
            new_batches.withColumn("run_id", F.lit(self.run_id))
        )

    def _due(
        self, stop: StopPoint | None, scratch: ScratchDirectory
    ) -> dict[str, PendingWork]:
        """Return pending work from the registry, keyed by next stage.

        The batches stay distributed; only one row per stage is collected to the driver.
        """
        pending = self._waiting()
        next_stage = F.col("next_stage")
        if stop and stop.entities is not None:
            should_process = (next_stage != stop.stage) | F.col("entity").isin(
                list(stop.entities)
            )
            pending = pending.filter(should_process)
        pending = scratch.keep(pending)
        stages = pending.groupBy(next_stage).agg(
            *map(F.collect_set, ["entity", "ingest_date"])
        )
        return {
            stage: PendingWork(
                pending.filter(next_stage == stage).drop("next_stage"),
                [entity for entity in self.entities if entity.name in entity_names],
                dates,
            )
            for stage, entity_names, dates in stages.collect()
        }

    def _land(self, extract: bronze.Extract, work: PendingWork) -> None:
        """Land batches whose export is in `extract`. Others stay open instead of landing empty."""
        available_batches = work.batches.join(extract.exports, EXPORT, "left_semi")
        bronze.land(
            self.lake, extract, self.batches(), available_batches, F.col("look_back")
        )

    def _validate(self, work: PendingWork) -> None:
        digests = compute_digests(bronze.objects(self.lake, work.dates))
        arrival.validate_batches(
            self.lake, self._manifests(work.batches, work.dates), digests
        )

    def _catalogue(self, work: PendingWork) -> None:
        raw_store.catalogue_validated(
            self.lake, self._manifests(work.batches, work.dates)
        )
        self.lake.registry.mark(work.batches, "CRAWLED")

    def _transform(self, work: PendingWork) -> None:
        """Read only the pending batches and overwrite them in silver, keeping any new columns."""
        with ScratchDirectory(self.lake.spark) as scratch:
            manifests = scratch.keep(self._manifests(work.batches, work.dates))
            raw = arrival.read_verified_rows(
                self.lake, work.entities, work.dates, manifests
            )
            delivery = silver.Delivery(silver.DATABASE_CHANNEL, work.batches)
            silver.run(
                self.lake, raw, work.dates, versions.PER_BATCH, delivery=delivery
            )
        self.lake.registry.mark(work.batches, "TRANSFORMED")

    def _check(self, work: PendingWork) -> None:
        passed_batches = gate_batches_by_source(
            self.lake, *work, self.entities, self.initial_load
        )
        self.lake.registry.mark(passed_batches, "DQ_PASSED")

    def _load(self, work: PendingWork) -> None:
        """Upsert into gold. If sources share a key, the source name that sorts last has priority.

        Resuming or correcting an earlier run does not overwrite rows loaded by a later one.
        """
        if self.revision > 1:
            self._load_corrections(work)
            return

        def load_entity(entity: Entity) -> None:
            table = GoldTable(self.lake, silver.with_stored_columns(self.lake, entity))
            newer_df = table.read().filter(F.col("ingest_date") > max(work.dates))
            sources = work.of(entity).select("batch_id", "source_name")
            silver_df = lookup_join(
                self.lake.silver(entity).read(work.dates), sources, "batch_id", "inner"
            )
            table.load(
                silver_df.join(newer_df, [*entity.key], "left_anti"),
                ahead=[F.col("source_name")],
            )
            self.lake.registry.mark(work.of(entity), "LOADED")

        map_concurrently(self.lake.spark, work.entities, load_entity)

    def _load_corrections(self, work: PendingWork) -> None:
        """Remove earlier revisions of the corrected exports from silver, then restate gold."""
        superseded = self._earlier_revisions().join(work.batches, EXPORT, "left_semi")
        withdraw(self.lake, superseded)
        layers = (self.lake.silver, self.lake.rejects)
        delete_keys = superseded["ingest_date", "batch_id"]
        tables = (layer(entity) for entity in work.entities for layer in layers)
        map_concurrently(
            self.lake.spark, tables, lambda table: changes.delete(table, delete_keys)
        )
        restate_gold(self.lake, work.entities, work.dates, work.batches, superseded)

    def _finish(self) -> alerts.Freshness:
        """Run final steps the registry does not track. They always rerun, so none is skipped."""
        dates = self._dates()
        freshness, *_ = run_concurrently(
            self.lake.spark,
            self._freshness,
            lambda: arrival.quarantine_landed(self.lake, dates),
            lambda: watermarks.advance_watermarks(
                self.lake, self._manifests(self.batches(), dates)
            ),
        )
        return freshness

    def _freshness(self) -> alerts.Freshness:
        """Record freshness. Gold is ready as of the last batch load, provided no batch is open."""
        state = self.batches().join(self.lake.registry.state(), marks.BATCH_KEY, "left")
        state = state.fillna(True, "is_open")
        last_loaded_at = F.max(F.when(F.col("stage") == "LOADED", F.col("updated_at")))
        ready_at = F.coalesce(last_loaded_at, timestamp_literal(datetime.now(UTC)))
        run_summary = state.agg(
            F.lit(self.run_id).alias("run_id"),
            F.lit(self.data_date).alias("data_date"),
            F.when(F.count_if("is_open") == 0, ready_at).alias("gold_ready_at"),
            F.lit(self.revision == 1).alias("counted"),
        )
        return alerts.record_freshness(
            self.lake, with_freshness(run_summary), "daily_runs"
        )
