"""Ingest database batches, supplier feeds, uploads and event pages into one lake.

Each channel overwrites only its own batches in silver, so channels can run in any order, be
rerun, and run alongside the daily job. The quality gate evaluates each batch independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import RETAIL, Entity, index_by_name
from tillhouse.functions.object_keys import folder_of
from tillhouse.functions.times import trunc_to_month, on_dates
from tillhouse.jobs import arrival, batches, events, feeds, gate, raw_store, silver
from tillhouse.jobs.gold import GoldTable
from tillhouse.operators import marks, versions
from tillhouse.operators.frames import (
    EntityFrames,
    empty_frame,
    collect_partition_values,
    union_entity_reports,
    union_all,
)
from tillhouse.operators.joins import KeyFilter
from tillhouse.operators.manifests import (
    extend_with_declared_columns,
    expected_schema_fields,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.manifest_documents import MANIFEST_SUFFIX
from tillhouse.sources.objects import read_objects
from tillhouse.storage.batch_files import read_hidden
from tillhouse.storage.files import FileSystem
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import PublishedTable
from tillhouse.storage.scratch import ScratchDirectory, materialize

DELIVERED_SCHEMA = "batch_id string, entity string, ingest_date date"
STORE_SCHEMA = "object_key string, modified_at timestamp, body binary, month date"
DELIVERED_COLUMNS = [*marks.BATCH_KEY, "ingest_date"]


@dataclass(frozen=True)
class Intake:
    """An ingestion run over the given ingest `dates`, or all dates by default.

    `within` sets the deduplication scope: by default, one silver row per key and date. If daily
    runs write to the same lake, pass `versions.PER_BATCH` to match them.
    """

    lake: Lake
    dates: Sequence[date] | None = None
    entities: Sequence[Entity] = RETAIL
    within: Sequence[str] = versions.PER_DATE

    def run(self, channels: Sequence[Channel]) -> DataFrame:
        """Publish each channel to silver, load gold, and return batches that failed the gate."""
        lake = self.lake
        with ScratchDirectory(lake.spark) as scratch:
            delivered = scratch.keep(
                union_all(channel.publish(self) for channel in channels)
            )
            entity_names, dates = delivered.agg(
                *map(F.collect_set, ["entity", "ingest_date"])
            ).first()
            delivered = delivered.select(marks.BATCH_KEY).distinct()
            if not (
                entities := [
                    entity for entity in self.entities if entity.name in entity_names
                ]
            ):
                return materialize(delivered)
            lake.registry.mark(delivered, "TRANSFORMED")

            silver_dfs = {
                entity: lake.silver(entity).read(dates) for entity in entities
            }
            parents = batches.read_parent_tables(lake, entities, self.entities)
            failed_checks = gate.run(
                lake, silver_dfs, dates, parents, ["batch_id"]
            ).filter("status = 'fail'")
            blocked_batches = materialize(
                delivered.join(failed_checks, marks.BATCH_KEY, "left_semi")
            )
            passed_batches = scratch.keep(delivered.subtract(blocked_batches))
            lake.registry.mark(passed_batches, "DQ_PASSED")
            batches.restate_gold(lake, entities, dates, passed_batches, blocked_batches)
        return blocked_batches

    def report(self, blocked_batches: DataFrame) -> DataFrame:
        """Count silver, blocked and gold rows per channel, entity and ingest date.

        After `run`, every gold row also exists in silver, so both layers are counted per batch.
        Rows are joined by key only where several channels share a batch id on the same date.
        """
        batch_keys = ["ingest_date", "batch_id"]
        channel_batch_keys = ["channel", *batch_keys]

        def count_rows(
            df: DataFrame, group_cols: Sequence[str], alias: str
        ) -> DataFrame:
            return df.groupBy(*group_cols).agg(F.count("*").alias(alias))

        def count_entity_rows(entity: Entity) -> DataFrame:
            silver_df = silver.with_channel(self.lake.silver(entity).read(self.dates))
            gold_df = GoldTable(self.lake, entity).read()
            silver_counts = materialize(
                count_rows(silver_df, channel_batch_keys, "silver_rows")
            )
            shared_batches = materialize(
                silver_counts.groupBy(batch_keys)
                .count()
                .filter("count > 1")
                .select(batch_keys)
            )
            gold_counts = count_rows(gold_df, batch_keys, "gold_rows").join(
                shared_batches, batch_keys, "left_anti"
            )
            blocked = blocked_batches.filter(
                F.col("entity") == entity.name
            ).withColumnRenamed("entity", "held")
            counts = silver_counts.join(gold_counts, batch_keys, "left").join(
                blocked, "batch_id", "left"
            )
            if not shared_batches.isEmpty():
                silver_df, gold_df = (
                    df.join(shared_batches, batch_keys, "left_semi")
                    for df in (silver_df, gold_df)
                )
                loaded_df = silver_df.join(
                    gold_df, [*entity.key, *batch_keys], "left_semi"
                )
                loaded_counts = count_rows(loaded_df, channel_batch_keys, "gold_rows")
                counts = counts.unionByName(loaded_counts, allowMissingColumns=True)
            return counts.withColumn("entity", F.lit(entity.name))

        counts = union_all(
            map_concurrently(self.lake.spark, self.entities, count_entity_rows)
        )
        if not (table := events.event_table(self.lake)).is_empty():
            label_cols = {"channel": F.lit("api"), "entity": F.lit("events")}
            event_counts = count_rows(
                table.read(self.dates), ["ingest_date"], "silver_rows"
            )
            counts = counts.unionByName(
                event_counts.withColumns(label_cols), allowMissingColumns=True
            )
        counts = counts.withColumn(
            "held_rows", F.when(F.isnotnull("held"), F.col("silver_rows"))
        )
        count_cols = ("silver_rows", "held_rows", "gold_rows")
        return counts.groupBy("channel", "entity", "ingest_date").agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
        )

    def due(self, df: DataFrame, date_col: str = "ingest_date") -> DataFrame:
        return df if self.dates is None else df.filter(on_dates(date_col, self.dates))


class Channel(Protocol):
    def publish(self, ingestion: Intake) -> DataFrame:
        """Publish the run's data to silver; return (batch_id, entity, ingest_date) for gold."""


@dataclass(frozen=True)
class DatabaseBatches:
    """Raw rows from the retailer's internal databases, including batch metadata columns."""

    raw: EntityFrames

    def publish(self, ingestion: Intake) -> DataFrame:
        batches_df = union_entity_reports(
            self.raw, lambda df, _: df.select("batch_id", "ingest_date")
        )
        batches_df = materialize(ingestion.due(batches_df).distinct())
        delivery = silver.Delivery(silver.DATABASE_CHANNEL, batches_df)
        silver.run(
            ingestion.lake,
            self.raw,
            ingestion.dates,
            ingestion.within,
            delivery=delivery,
        )
        return batches_df


@dataclass(frozen=True)
class PartnerFiles:
    """Objects (object_key, modified_at, body) received from partners.

    Uploads include a manifest in `objects`, and their fields follow the entity's column order.
    Feeds have a manifest in `announced` that declares their schema.
    """

    objects: DataFrame
    announced: DataFrame | None = None

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        input_dir: str,
        feed_manifests: DataFrame | None = None,
    ) -> PartnerFiles:
        """Read files recursively from `input_dir`, with object keys relative to it."""
        visible_files = read_objects(spark, input_dir, ["*"])
        root = FileSystem(spark, input_dir).qualified(input_dir)
        folders = visible_files.select(folder_of(F.col("object_key")).alias("folder"))
        manifests = materialize(read_hidden(folders, root, MANIFEST_SUFFIX))
        return cls(visible_files.union(manifests), feed_manifests)

    def publish(self, ingestion: Intake) -> DataFrame:
        lake = ingestion.lake
        raw_table = self._stored(ingestion.lake)
        uploads = feeds.extract_uploaded_manifests(lake, self.objects)
        manifests_by_channel = {
            feeds.UPLOAD: uploads.withColumn(
                "schema_fields", expected_schema_fields(ingestion.entities)
            )
        }
        if self.announced is not None:
            manifests_by_channel[feeds.FEED] = self.announced.select(
                feeds.MANIFEST_COLUMNS
            )
        valid_batches = union_all(
            self._admit(ingestion, *item) for item in manifests_by_channel.items()
        )

        arrival.move_to_quarantine(lake, raw_table)
        raw_store.refresh_catalogue(lake, raw_table.read(), complete=False)
        lake.registry.mark(valid_batches, "CRAWLED")
        return valid_batches

    def _stored(self, lake: Lake) -> PublishedTable:
        """Append object versions not yet stored or quarantined to the raw table, and return it."""
        raw_table = lake.table(
            "raw_objects", partition_by=["month"], schema=STORE_SCHEMA
        )
        version_cols = ["object_key", "modified_at"]
        key = F.col("object_key")
        existing = (
            raw_table.read()
            .select(version_cols)
            .union(arrival.quarantined(lake).select(version_cols))
        )
        new_key_filter = KeyFilter.of(
            self.objects.join(existing, version_cols, "left_anti"), key
        )
        new_objects = self.objects.filter(new_key_filter.admits(key)).join(
            existing, version_cols, "left_anti"
        )
        month = trunc_to_month("modified_at").alias("month")
        raw_table.append(
            new_objects.select(*version_cols, F.col("body").cast("binary"), month)
        )
        return raw_table

    def _admit(
        self, ingestion: Intake, channel: str, manifests: DataFrame
    ) -> DataFrame:
        """Validate and publish batches, skipping those already in gold or in quarantine."""
        lake = ingestion.lake
        is_known_entity = F.col("entity").isin(*index_by_name(ingestion.entities))
        manifests = materialize(
            lake.registry.with_next_stage(
                ingestion.due(manifests).filter(is_known_entity)
            )
        )
        if not (entity_names := collect_partition_values(manifests, "entity")):
            return empty_frame(lake.spark, DELIVERED_SCHEMA)
        lake.registry.mark(manifests, "LANDED", ["row_count"])
        for entity, extended_entity in zip(
            ingestion.entities,
            extend_with_declared_columns(manifests, ingestion.entities),
        ):
            if entity.name in entity_names:
                entity_manifests = manifests.filter(F.col("entity") == entity.name)
                extra_fields = extended_entity.fields[len(entity.fields) :]
                options = {"channel": channel, "within": ingestion.within}
                feeds.publish(
                    lake,
                    entity,
                    entity_manifests,
                    self.objects,
                    *extra_fields,
                    **options,
                )
        arrival.commit_verdicts(lake, feeds.admission_table(lake).read())
        return feeds.filter_admitted_manifests(lake, manifests).select(
            DELIVERED_COLUMNS
        )


@dataclass(frozen=True)
class EventPages:
    """Pages fetched from the event service. Events are loaded into silver only."""

    pages: DataFrame

    def publish(self, ingestion: Intake) -> DataFrame:
        events.ingest(ingestion.lake, ingestion.due(self.pages, "fetched_at"))
        return empty_frame(ingestion.lake.spark, DELIVERED_SCHEMA)
