"""Data quality audits for completeness, uniqueness, PII masking and warehouse compatibility."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import BATCH_COLUMNS, Entity, Field, index_by_name
from tillhouse.functions import sketches, values
from tillhouse.functions.logic import any_of, holds, coalesce_to_zero
from tillhouse.operators import conform
from tillhouse.operators.frames import EntityFrames, union_entity_reports, union_all
from tillhouse.operators.placement import (
    LOCALITY_BITS,
    TASK_COLUMN,
    TaskAssignment,
    locality_bucket,
)
from tillhouse.operators.versions import latest_first_order
from tillhouse.session import map_concurrently


def _count_batch_outcomes(raw: DataFrame, entity: Entity) -> DataFrame:
    """Flag the latest valid row per key in tasks of bounded size, then count rows per batch."""
    is_valid = F.col("sound")
    validated_df = raw.withColumn(
        "sound", conform.is_sound(conform.resolve_field_mappings(raw, entity))
    )
    validated_df = conform.with_typed_key(validated_df, entity).select(
        *entity.key, *BATCH_COLUMNS, is_valid
    )
    assignment = TaskAssignment.of(validated_df, locality_bucket(entity), entity.key)
    if assignment.crowded:
        rows = validated_df.groupBy(validated_df.columns).agg(
            F.count("*").alias("copies")
        )
    else:
        rows = validated_df.withColumn("copies", F.lit(1))
    key_window = Window.partitionBy(*entity.key, TASK_COLUMN)
    row_number = F.row_number().over(
        key_window.orderBy(is_valid.desc(), *latest_first_order(validated_df, entity))
    )
    batches = (
        assignment.deal(rows)
        .withColumn("in_gold", is_valid & (row_number == 1))
        .groupBy("batch_id")
    )
    return batches.agg(
        F.sum("copies").alias("bronze_rows"),
        F.sum(F.when(~is_valid, F.col("copies"))).alias("rejected_rows"),
        F.count_if("in_gold").alias("gold_rows"),
    )


def reconcile_batches(
    raw: EntityFrames, manifests: DataFrame, is_expected: Column
) -> DataFrame:
    """Reconcile each batch's rejected, superseded and gold rows with its manifest row count.

    `is_expected` selects the manifests to report even if none of their rows are found.
    """
    manifest_counts = manifests.filter(
        F.col("entity").isin(*index_by_name(raw))
    ).select(
        "entity",
        "batch_id",
        F.col("row_count").alias("manifest_rows"),
        is_expected.alias("expected"),
    )
    outcome_counts = map_concurrently(
        manifests.sparkSession,
        raw,
        lambda e: union_entity_reports({e: raw[e]}, _count_batch_outcomes),
    )
    batches = (
        union_all(outcome_counts)
        .join(manifest_counts, ["entity", "batch_id"], "full")
        .filter(F.col("bronze_rows").isNotNull() | F.col("expected"))
        .fillna(0, ["bronze_rows", "rejected_rows", "gold_rows"])
    )
    superseded_count = (
        F.col("bronze_rows") - F.col("rejected_rows") - F.col("gold_rows")
    )
    count_diff = F.col("manifest_rows") - F.col("bronze_rows")
    status = (
        F.when(count_diff == 0, "balanced")
        .when(count_diff != 0, "mismatch")
        .otherwise("no_count")
    )
    return batches.select(
        "entity",
        "batch_id",
        "manifest_rows",
        "bronze_rows",
        "rejected_rows",
        superseded_count.alias("superseded_rows"),
        "gold_rows",
        count_diff.alias("unexplained_rows"),
        status.alias("status"),
    )


def key_audit(silver: DataFrame, gold: DataFrame, entity: Entity) -> DataFrame:
    """Compare the keys of an entity's gold and silver tables and return a one-row summary."""
    combined_df = union_all(
        rows.select(*entity.key, F.lit(rows is gold).alias("is_gold"))
        for rows in (silver, gold)
    )
    key_counts = combined_df.groupBy(*entity.key).agg(
        F.count_if(~F.col("is_gold")).alias("in_silver"),
        F.count_if("is_gold").alias("in_gold"),
    )
    silver_count = F.col("in_silver")
    gold_count = F.col("in_gold")
    has_null_key = any_of(F.col(name).isNull() for name in entity.key)
    totals = key_counts.agg(
        F.sum(silver_count).alias("silver_rows"),
        F.count_if(silver_count > 1).alias("keys_on_many_dates"),
        F.sum(gold_count).alias("gold_rows"),
        F.count_if(gold_count > 1).alias("duplicate_keys"),
        F.sum(F.when(has_null_key, gold_count)).alias("null_keys"),
        F.count_if(gold_count == 0).alias("lost_keys"),
    )
    return totals.select(coalesce_to_zero(*totals.columns))


def full_join_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two snapshots that each have one row per entity and integer `row_key`.

    Adjacent keys stay in the same partition. They tend to come from the same batches, so their
    rows compress well both in the shuffle and in the stored output.
    """
    join_keys = ["entity", "row_key"]
    combined_df = before.unionByName(after, allowMissingColumns=True)
    aggregates = [
        F.max(name).alias(name) for name in combined_df.columns if name not in join_keys
    ]
    bucketed_df = combined_df.withColumn(
        "_block", F.shiftright("row_key", LOCALITY_BITS)
    )
    by_key = bucketed_df.repartition("entity", "_block").groupBy(
        "row_key", "entity", "_block"
    )
    return by_key.agg(*aggregates).select(combined_df.columns)


def _profile_fields(
    rows: DataFrame,
    fields: Sequence[Field],
    build_metrics: Callable[[Field], Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics for all fields in a single pass, returning one row per field and group."""
    profiles = (
        F.struct(F.lit(f.name).alias("field_name"), *build_metrics(f)) for f in fields
    )
    aggregated_df = rows.groupBy(*by).agg(F.array(*profiles).alias("profiles"))
    return aggregated_df.select(*by, F.inline("profiles"))


def scan_for_pii(layers: Mapping[str, DataFrame], entity: Entity) -> DataFrame:
    """Count unmasked PII values per layer and string column. Only bronze may contain any."""

    def build_metrics(field: Field) -> list[Column]:
        text = F.col(field.name)
        non_null_count = F.count(text)
        hashed_count = F.count_if(values.looks_masked(text))
        email_count = F.count_if(values.contains_email(text))
        return [
            non_null_count.alias("filled"),
            hashed_count.alias("hash_like"),
            email_count.alias("email_like"),
            (non_null_count - hashed_count if field.personal else email_count).alias(
                "exposed"
            ),
        ]

    string_fields = [field for field in entity.fields if field.type == "string"]
    scan_results = union_all(
        _profile_fields(rows, string_fields, build_metrics).select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, rows in layers.items()
    )
    return scan_results.withColumn(
        "violation", (F.col("layer") != "bronze") & (F.col("exposed") > 0)
    )


def oversized_values(rows: DataFrame, entity: Entity) -> DataFrame:
    """Find values over their warehouse column's byte limit, reporting lengths but not content."""
    limited_fields = [field for field in entity.fields if field.max_bytes]
    sizes = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.lit(field.max_bytes).alias("byte_limit"),
            F.octet_length(field.name).alias("byte_length"),
            F.length(field.name).alias("char_length"),
        )
        for field in limited_fields
    )
    return (
        rows.filter(
            any_of(
                F.octet_length(field.name) > field.max_bytes for field in limited_fields
            )
        )
        .select(F.col(entity.key[0]).alias("row_key"), F.inline(F.array(*sizes)))
        .filter(holds(F.col("byte_length") > F.col("byte_limit")))
    )


def column_summaries(
    rows: DataFrame, entity: Entity, by: Sequence[str] = ()
) -> DataFrame:
    """Compute partial statistics per column and group for `compute_column_statistics` to merge."""

    def build_metrics(field: Field) -> list[Column]:
        value = F.col(field.name)
        byte_length = (
            F.octet_length(value) if field.type == "string" else F.lit(None).cast("int")
        )
        return [
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.max(byte_length).alias("max_bytes"),
            sketches.distinct_sketch(value).alias("sketch"),
        ]

    return _profile_fields(rows, entity.fields, build_metrics, by)


def compute_column_statistics(
    summaries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's row count, null count, max byte length and approximate cardinality."""
    return summaries.groupBy(*by, "field_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.max("max_bytes").alias("max_bytes"),
        sketches.distinct_estimate(F.col("sketch")).alias("approx_distinct"),
    )
