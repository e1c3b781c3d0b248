"""Checks and reports on the totals, volumes and schemas declared in batch manifests."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import TYPE_WIDENINGS, Entity, Field
from tillhouse.functions.logic import any_of, holds, translate
from tillhouse.operators.headers import added_columns


def _sum_file_field(field: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.zeroifnull(
        F.aggregate(F.col("files")[field], zero, lambda acc, x: acc + F.zeroifnull(x))
    )


def get_latest_manifests(deliveries: DataFrame) -> DataFrame:
    """Return the latest manifest for each batch_id, with its file totals and delivery history.

    Each column is aggregated separately, so that a report shuffles only the columns it uses.
    """
    with_totals = deliveries.withColumns(
        {
            "listed_files": F.zeroifnull(F.array_size("files")),
            "listed_rows": _sum_file_field("row_count"),
            "listed_bytes": _sum_file_field("byte_count"),
            "volume": _sum_file_field("byte_count") + F.zeroifnull("bytes_extra"),
        }
    )
    value_cols = [name for name in with_totals.columns if name != "batch_id"]
    return with_totals.groupBy("batch_id").agg(
        *(F.max_by(name, "arrived_at").alias(name) for name in value_cols),
        F.min("arrived_at").alias("first_arrived_at"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.count("*").alias("deliveries"),
        F.count_distinct("arrived_at").alias("landings"),
    )


def check_totals(manifests: DataFrame) -> DataFrame:
    """Check whether each manifest's declared row and file counts match its file list."""
    row_count_matches = F.col("row_count") == F.col("listed_rows")
    file_count_matches = F.col("file_count") == F.col("listed_files")
    return manifests.select(
        "batch_id",
        "entity",
        "row_count",
        "file_count",
        "listed_files",
        "listed_rows",
        "listed_bytes",
        holds(row_count_matches & file_count_matches).alias("consistent"),
        "deliveries",
        "landings",
    )


def expected_schema_fields(entities: Sequence[Entity]) -> Column:
    """Return the expected `schema_fields` for the row's entity, or null for an unknown entity."""
    fields_by_entity = {
        entity.name: [
            {"field_name": f.name, "field_type": f.type} for f in entity.fields
        ]
        for entity in entities
    }
    json_schema = "map<string, array<struct<field_name: string, field_type: string>>>"
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(fields_by_entity)), json_schema), "entity"
    )


def extend_with_declared_columns(
    manifests: DataFrame, entities: Sequence[Entity]
) -> list[Entity]:
    """Extend each entity with the extra columns its manifests declare, as string fields."""
    headers = manifests.select(
        "entity", F.col("schema_fields.field_name").alias("header")
    )
    added_by_entity = added_columns(headers, entities)
    return [
        entity.extended(*map(Field, added_by_entity[entity.name]))
        for entity in entities
    ]


def declared_position(name: Column | str) -> Column:
    """Return the column's first zero-based position in the manifest schema, or null if absent."""
    position = F.array_position("schema_fields.field_name", name).cast("int")
    return F.nullifzero(position) - 1


def _declared_type(name: Column) -> Column:
    return F.get("schema_fields.field_type", declared_position(name))


def _declared_names() -> Column:
    field_names = F.array_distinct(F.array_compact("schema_fields.field_name"))
    return F.coalesce(field_names, F.array())


def detect_schema_changes(
    manifests: DataFrame,
    entities: Sequence[Entity],
    widenings: Sequence[tuple[str, str]] = TYPE_WIDENINGS,
) -> DataFrame:
    """Return each batch's columns that differ from the entity schema, flagging blocking changes."""
    expected_fields = expected_schema_fields(entities)
    drifted_manifests = manifests.filter(
        ~F.col("schema_fields").eqNullSafe(expected_fields)
    )
    field_names = F.array_union(expected_fields["field_name"], _declared_names())
    batch_fields = drifted_manifests.withColumn("field_name", F.explode(field_names))

    fields_by_path = {
        f"{e.name}.{field.name}": field for e in entities for field in e.fields
    }
    field_path = F.concat_ws(".", "entity", "field_name")
    comparison = batch_fields.select(
        "batch_id",
        "field_name",
        "entity",
        _declared_type(F.col("field_name")).alias("declared_type"),
        translate(
            field_path, {name: f.type for name, f in fields_by_path.items()}
        ).alias("expected_type"),
        declared_position(F.col("field_name")).isNull().alias("absent"),
        field_path.isin(
            [name for name, f in fields_by_path.items() if f.required]
        ).alias("required"),
    )

    declared_type = F.col("declared_type")
    expected_type = F.col("expected_type")
    is_widened = any_of(
        (declared_type == narrow) & (expected_type == wide)
        for narrow, wide in widenings
    )
    change_type = (
        F.when(expected_type.isNull(), "added")
        .when(F.col("absent") & F.col("required"), "missing_mandatory")
        .when(F.col("absent"), "missing_optional")
        .when(is_widened, "widened")
        .otherwise("incompatible")
    )
    return (
        comparison.filter(~holds(declared_type == expected_type))
        .withColumn("change", change_type)
        .withColumn(
            "blocking", F.col("change").isin("missing_mandatory", "incompatible")
        )
        .drop("absent", "required")
    )


def merge_declared_schemas(manifests: DataFrame) -> DataFrame:
    """Return every column ever declared for each entity, with its types and history.

    A day's batches share only a few schemas, so they are counted per schema before exploding.
    """
    schemas = manifests.groupBy("entity", "ingest_date", "schema_fields").agg(
        F.count("*").alias("batches"),
        F.max(F.struct("arrived_at", "batch_id")).alias("latest"),
    )
    declared_fields = schemas.withColumn("field_name", F.explode(_declared_names()))
    declared_fields = declared_fields.withColumn(
        "field_type", _declared_type(F.col("field_name"))
    )
    field_history = declared_fields.groupBy("entity", "field_name").agg(
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
        F.sum("batches").alias("batches"),
        F.sort_array(F.collect_set("field_type")).alias("field_types"),
        F.max_by("field_type", "latest").alias("latest_type"),
    )
    daily_counts = manifests.groupBy(
        "entity", F.col("ingest_date").alias("first_seen")
    ).count()
    on_or_after_window = Window.partitionBy("entity").orderBy(F.desc("first_seen"))
    cumulative_counts = daily_counts.withColumn(
        "batches_since", F.sum("count").over(on_or_after_window)
    )
    return field_history.join(cumulative_counts, ["entity", "first_seen"]).select(
        "entity",
        "field_name",
        "first_seen",
        "last_seen",
        "batches",
        (F.col("batches_since") - F.col("batches")).alias("batches_without"),
        "field_types",
        "latest_type",
    )
