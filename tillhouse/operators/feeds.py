"""Validate and parse partner files using the schema declared in their manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import BATCH_COLUMNS, Entity
from tillhouse.functions import delimited
from tillhouse.operators import arrival
from tillhouse.operators.manifests import declared_position, detect_schema_changes

# The only type change that a partner may make without notice.
PARTNER_WIDENINGS = (("int", "bigint"),)


def validate_feed_batches(
    manifests: DataFrame, objects: DataFrame, entity: Entity
) -> DataFrame:
    """Run the arrival checks and reject breaking schema changes, reporting each column and type."""
    declared_type = F.when(F.col("change") == "missing_mandatory", "missing").otherwise(
        F.coalesce("declared_type", F.lit("untyped"))
    )
    error = F.format_string(
        "%s is %s, expected %s", "field_name", declared_type, "expected_type"
    )
    breaking_changes = (
        detect_schema_changes(manifests, [entity], PARTNER_WIDENINGS)
        .filter("blocking")
        .groupBy("batch_id")
        .agg(F.array_join(F.sort_array(F.collect_list(error)), "; ").alias("breaks"))
    )
    validated_df = arrival.verdicts(manifests, arrival.compute_digests(objects)).join(
        breaking_changes, "batch_id", "left"
    )
    is_blocked = F.col("ok") & F.col("breaks").isNotNull()
    message = F.concat(F.lit("schema change: "), "breaks")
    reason = F.when(is_blocked, message).otherwise(F.col("reason"))
    return validated_df.withColumns(
        {"reason": reason, "ok": F.col("ok") & ~is_blocked}
    ).drop("breaks")


def parse_feed_records(
    manifests: DataFrame, objects: DataFrame, entity: Entity
) -> DataFrame:
    """Parse the files listed in the manifests into raw entity rows, regardless of column order.

    Columns that a batch doesn't declare are null. `overlong` flags records with more fields
    than were declared.
    """
    listed_files = manifests.select(
        *BATCH_COLUMNS,
        F.array(*map(declared_position, entity.columns)).alias("positions"),
        F.array_size("schema_fields").alias("declared"),
        F.explode(F.array_distinct("files.object_key")).alias("object_key"),
    )
    line = F.explode(delimited.split_lines(F.col("body"))).alias("line")
    lines = arrival.prefilter_listed_objects(manifests, objects).select(
        "object_key", line
    )
    lines = lines.join(listed_files, "object_key")
    records = lines.withColumn(
        "fields", delimited.split_record(F.col("line"), entity.delimiter)
    )
    fields = F.col("fields")
    entity_columns = delimited.fields_at(fields, F.col("positions"), entity.columns)
    has_extra_fields = (F.size(fields) > F.col("declared")).alias("overlong")
    return records.select(
        *entity_columns, *BATCH_COLUMNS, "object_key", has_extra_fields
    )
