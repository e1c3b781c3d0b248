"""Backfill ingest dates by replaying bronze through the quality gate into gold.

Bronze is verified first, and the replay aborts without changes if files are missing or modified.
Gold is then recomputed for the affected keys: missed rows are loaded without overwriting rows from
later dates, withdrawn rows revert to their previous version, and replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import RETAIL, Entity, index_by_name
from tillhouse.errors import JobError, LostBronzeError
from tillhouse.functions.times import on_dates
from tillhouse.jobs import arrival, batches, bronze, gate, silver, watermarks
from tillhouse.jobs.gold import GoldTable
from tillhouse.operators import marks
from tillhouse.operators.frames import (
    EntityFrames,
    collect_partition_values,
    union_entity_reports,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import PER_BATCH
from tillhouse.session import map_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import ScratchDirectory, materialize


def replay_nights(
    lake: Lake,
    entities: Sequence[Entity],
    dates: Sequence[date],
    withdrawn_ids: Collection[str] = (),
    all_entities: Sequence[Entity] = RETAIL,
    initial_load: bool = False,
) -> DataFrame:
    """Replay nightly batches per source and return those blocked by the quality gate.

    Batches in `withdrawn_ids` are permanently removed from silver and gold. Only withdrawn batches
    may have missing files. Rows ingested through other channels are preserved.
    """
    with ScratchDirectory(lake.spark) as scratch:
        registered = (
            batches.batch_table(lake).read().filter(on_dates("ingest_date", dates))
        )
        registered = scratch.keep(
            registered.filter(F.col("entity").isin(*index_by_name(entities)))
        )
        to_withdraw = registered.filter(
            F.col("batch_id").isin(list(withdrawn_ids))
        ).select(marks.BATCH_KEY)
        if unknown := set(withdrawn_ids) - {
            row.batch_id for row in to_withdraw.collect()
        }:
            raise JobError(
                f"these dates and entities have no batch {', '.join(sorted(unknown))}"
            )
        validated = arrival.verdict_table(lake).read().filter("ok")
        eligible = registered.join(validated, "batch_id", "left_semi").join(
            to_withdraw.union(batches.withdrawn_table(lake).read()),
            marks.BATCH_KEY,
            "left_anti",
        )
        manifests = scratch.keep(
            bronze.manifests(lake, dates).join(eligible, "batch_id", "left_semi")
        )
        if missing := eligible.join(manifests, "batch_id", "left_anti").first():
            raise LostBronzeError(
                f"{missing.entity} batch {missing.batch_id}: missing manifest"
            )
        raw_dfs = arrival.read_verified_rows(
            lake, entities, dates, manifests, rehash=True
        )

        batches.withdraw(lake, to_withdraw)
        silver.run(
            lake,
            raw_dfs,
            dates,
            PER_BATCH,
            delivery=silver.Delivery(silver.DATABASE_CHANNEL, registered),
        )
        passed_batches = batches.gate_batches_by_source(
            lake, eligible, entities, dates, all_entities, initial_load
        )
        passed_batches = scratch.keep(passed_batches)
        _mark_passed(lake, passed_batches)
        batches.restate_gold(lake, entities, dates, passed_batches, to_withdraw)
        watermarks.advance_watermarks(lake, manifests)
        loaded_batches = marks.loaded(lake.registry.log())
        return materialize(eligible.join(loaded_batches, marks.BATCH_KEY, "left_anti"))


class BronzeTables:
    """Bronze storage for tabular raw data, with per-batch row counts for completeness checks."""

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self._entity = entity
        self._rows = lake.table(f"bronze/{entity.name}", partition_by=["ingest_date"])
        self._counts = lake.table(f"bronze_counts/{entity.name}")

    def store(self, raw_df: DataFrame) -> None:
        self._counts.replace(self._counted(self._rows.replace(raw_df).read()))

    def read(self, dates: Sequence[date], withdrawn: DataFrame) -> DataFrame:
        """Read rows from non-withdrawn batches, raising `LostBronzeError` if any are missing."""
        withdrawn = withdrawn.filter(F.col("entity") == self._entity.name).select(
            "batch_id"
        )
        try:
            df = lookup_join(self._rows.read(dates), withdrawn, "batch_id", "left_anti")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise LostBronzeError(exc.getMessage()) from exc
        stored_counts = self._counts.read().filter(on_dates("ingest_date", dates))
        expected_counts = stored_counts.join(withdrawn, "batch_id", "left_anti")
        if mismatch := expected_counts.subtract(self._counted(df)).first():
            raise LostBronzeError(
                f"{self._entity.name} batch {mismatch.batch_id}: missing rows"
            )
        return df

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_id", "ingest_date").count()


def replay_dates(
    lake: Lake,
    entities: Sequence[Entity],
    dates: Sequence[date],
    withdrawn: DataFrame,
    all_entities: Sequence[Entity] = RETAIL,
) -> None:
    """Replay `BronzeTables` in a lake loaded by `load_with_quality_gate`.

    Batches (batch_id, entity) in `withdrawn` are excluded. Each date passes or fails the quality
    gate as a whole. A date that fails keeps its existing silver rows and gate result.
    """

    def map_entities(func: Callable[[Entity], object]) -> dict:
        return dict(zip(entities, map_concurrently(lake.spark, entities, func)))

    raw_dfs: EntityFrames = map_entities(
        lambda entity: BronzeTables(lake, entity).read(dates, withdrawn)
    )
    drafts = map_entities(lambda entity: silver.prepare(lake, entity, raw_dfs[entity]))
    rebuilt_dfs = {entity: draft.kept for entity, draft in drafts.items()}
    parent_dfs = batches.read_parent_tables(lake, entities, all_entities)
    for parent in parent_dfs.keys() & rebuilt_dfs.keys():
        unchanged_df = parent_dfs[parent].filter(~on_dates("ingest_date", dates))
        parent_dfs[parent] = unchanged_df.unionByName(
            rebuilt_dfs[parent], allowMissingColumns=True
        )
    failures = gate.record_failures(
        lake, gate.run(lake, rebuilt_dfs, dates, parent_dfs)
    )
    passed_dates = sorted(
        set(dates) - set(collect_partition_values(failures, "ingest_date"))
    )
    map_entities(lambda entity: drafts[entity].publish(passed_dates))
    is_unblocked = ~on_dates(
        "ingest_date", gate.update_blocked_dates(lake, passed_dates)
    )

    with ScratchDirectory(lake.spark) as scratch:
        batch_keys = union_entity_reports(
            rebuilt_dfs, lambda df, _: df.select("batch_id", "ingest_date")
        )
        batch_keys = (
            batch_keys.filter(on_dates("ingest_date", passed_dates))
            .select(marks.BATCH_KEY)
            .distinct()
        )
        new_batches = _mark_passed(lake, scratch.keep(batch_keys))

        def load_gold(entity: Entity) -> None:
            GoldTable(lake, entity).restate(
                lake.silver(entity).read().filter(is_unblocked), passed_dates
            )
            lake.registry.mark(
                new_batches.filter(F.col("entity") == entity.name), "LOADED"
            )

        map_entities(load_gold)


def _mark_passed(lake: Lake, passed_batches: DataFrame) -> DataFrame:
    """Mark the batches not yet loaded into gold as DQ_PASSED and return them."""
    new_batches = passed_batches.join(
        marks.loaded(lake.registry.log()), marks.BATCH_KEY, "left_anti"
    )
    lake.registry.mark(new_batches, "DQ_PASSED")
    return new_batches
