"""Track nightly batches and withdrawals, and load eligible batches into gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.jobs import gate, silver
from tillhouse.jobs.gold import GoldTable
from tillhouse.operators import marks
from tillhouse.operators.joins import filter_by_keys, lookup_join
from tillhouse.session import map_concurrently
from tillhouse.storage import changes
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import ScratchDirectory

BATCH_SCHEMA = (
    "source_name string, entity string, batch_id string, ingest_date date, "
    "watermark timestamp, ceiling timestamp, look_back boolean, run_id string"
)


def batch_table(lake: Lake) -> PublishedTable:
    return lake.table("registry/batches", partition_by=["run_id"], schema=BATCH_SCHEMA)


def withdrawn_table(lake: Lake) -> PublishedTable:
    return lake.table("registry/withdrawn", schema="batch_id string, entity string")


def withdraw(lake: Lake, batches: DataFrame) -> None:
    """Record the batches as withdrawn, excluding them from future loads and replays."""
    changes.append_new(
        withdrawn_table(lake),
        batches.select(marks.BATCH_KEY).distinct(),
        marks.BATCH_KEY,
    )


def read_parent_tables(
    lake: Lake, children: Sequence[Entity], all_entities: Sequence[Entity]
) -> dict:
    """Read the full silver tables referenced by the child entities' gated foreign keys."""
    parent_names = {fk.parent for entity in children for fk in entity.links if fk.gated}
    return {
        entity: lake.silver(entity).read()
        for entity in all_entities
        if entity.name in parent_names
    }


def gate_batches_by_source(
    lake: Lake,
    batches: DataFrame,
    entities: Sequence[Entity],
    dates: Sequence[date],
    all_entities: Sequence[Entity],
    initial_load: bool = False,
) -> DataFrame:
    """Run the quality gate on silver per source and ingest date, and return the passing batches.

    Foreign keys may reference parent rows from any source. During an `initial_load`, a batch with
    no watermark contains its source's full history, so old records only trigger a warning.
    """
    prior_dates = {day - timedelta(days=1) for day in dates} - set(dates)
    prior_batches = (
        batch_table(lake).read().filter(F.col("ingest_date").isin(list(prior_dates)))
    )
    is_history = (F.lit(initial_load) & F.isnull("watermark")).alias("is_history")
    batch_sources = batches.unionByName(prior_batches, allowMissingColumns=True)
    batch_sources = batch_sources.select("batch_id", "source_name", is_history)
    silver_dfs = {
        entity: lake.silver(entity).read([*dates, *prior_dates]) for entity in entities
    }
    enriched_dfs = {
        e: lookup_join(df, batch_sources, "batch_id", "inner")
        for e, df in silver_dfs.items()
    }
    parent_dfs = read_parent_tables(lake, entities, all_entities)
    failures = gate.run(lake, enriched_dfs, dates, parent_dfs, ["source_name"]).filter(
        "NOT date_passed"
    )
    return batches.join(failures, ["source_name", "ingest_date"], "left_anti")


def restate_gold(
    lake: Lake,
    entities: Sequence[Entity],
    dates: Sequence[date],
    passed: DataFrame,
    excluded: DataFrame,
) -> None:
    """Recompute gold from silver for keys present in either layer on the given ingest dates.

    Uses previously loaded batches and those in `passed`, except any that are in `excluded` or
    withdrawn. The latest ingest date takes precedence, with ties broken by the greatest source
    name. Batches in `passed` are then marked LOADED if they aren't already.
    """
    loaded, withdrawn = marks.loaded(lake.registry.log()), withdrawn_table(lake).read()
    passed, excluded, loaded = (
        df.select(marks.BATCH_KEY) for df in (passed, excluded, loaded)
    )
    eligible = passed.union(loaded).subtract(excluded.union(withdrawn))
    batch_sources = batch_table(lake).read().select(*marks.BATCH_KEY, "source_name")

    def restate_entity(entity: Entity) -> None:
        entity_filter = F.col("entity") == entity.name
        df = lake.silver(entity).read()
        if batch_table(lake).is_empty():
            df = filter_by_keys(df, eligible.filter(entity_filter), "batch_id")
            precedence_cols = []
        else:
            df = lookup_join(df, eligible.filter(entity_filter), "batch_id", "inner")
            precedence_cols = [
                F.col("ingest_date").alias("night"),
                F.col("source_name"),
            ]
        GoldTable(lake, silver.with_stored_columns(lake, entity)).restate(
            df, dates, precedence_cols
        )
        lake.registry.mark(passed.filter(entity_filter).subtract(loaded), "LOADED")

    with ScratchDirectory(lake.spark) as scratch:
        eligible = scratch.keep(eligible.join(batch_sources, marks.BATCH_KEY, "left"))
        map_concurrently(lake.spark, entities, restate_entity)
