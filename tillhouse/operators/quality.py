"""Data quality reports on source data. Unlike the quality gate, they never block a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import Entity, Field, index_by_name
from tillhouse.functions.logic import holds
from tillhouse.functions.times import trunc_to_month
from tillhouse.operators import conform, gate
from tillhouse.operators.frames import (
    EntityFrames,
    union_entity_reports,
    union_all,
    explode_trailing_window,
)
from tillhouse.operators.joins import find_frequent_values
from tillhouse.operators.versions import get_current_rows, get_latest_rows
from tillhouse.policy import FRESHNESS_DAYS


def bronze_checks(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count duplicate keys and rows missing required values per ingest date, before cleaning."""
    is_complete = conform.has_required_fields(
        conform.resolve_field_mappings(raw, entity)
    )
    key_counts = (
        conform.with_typed_key(raw.withColumn("complete", is_complete), entity)
        .groupBy("ingest_date", *entity.key)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(~F.col("complete")).alias("incomplete"),
        )
    )
    return key_counts.groupBy("ingest_date").agg(
        F.sum("copies").alias("row_count"),
        F.sum("incomplete").alias("null_check"),
        F.count_if(F.col("copies") > 1).alias("duplicate_pk"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
        F.max("copies").alias("largest_group"),
    )


def find_row_count_anomalies(silver: EntityFrames, manifests: DataFrame) -> DataFrame:
    """Find days on which a source's row count changed beyond the tolerance or dropped to zero."""
    batch_counts = union_entity_reports(
        silver, lambda df, _: df.groupBy("batch_id", "ingest_date").count()
    )
    with_source = batch_counts.join(
        manifests.select("batch_id", "source_name"), "batch_id", "left"
    )

    def sum_row_counts(days_ago: int) -> Column:
        return F.sum(F.when(F.col("days_ago") == days_ago, F.col("count")).otherwise(0))

    daily_counts = (
        explode_trailing_window(with_source, "ingest_date", 1)
        .groupBy("source_name", "entity", "ingest_date")
        .agg(
            sum_row_counts(0).alias("today_rows"),
            sum_row_counts(1).alias("yesterday_rows"),
        )
    )
    last_dates = batch_counts.groupBy("entity").agg(
        F.max("ingest_date").alias("last_date")
    )
    today = F.col("today_rows")
    yesterday = F.col("yesterday_rows")
    return (
        daily_counts.filter(
            F.col("source_name").isNotNull()
            & gate.exceeds_count_tolerance(today, yesterday)
        )
        .join(last_dates, "entity")
        .filter(F.col("ingest_date") <= F.col("last_date"))
        .select(
            *daily_counts.columns,
            ((today - yesterday) / yesterday).alias("change_ratio"),
            gate.relative_count_change(today, yesterday).alias("failures"),
        )
    )


def compute_arrival_delays(raw: DataFrame, entity: Entity) -> DataFrame:
    """Compute the monthly distribution of days from event time to each key's first arrival."""
    earliest_first = -F.unix_date("ingest_date")
    first_arrivals = get_latest_rows(
        conform.get_valid_rows(raw, entity), entity, ahead=[earliest_first]
    )
    delay_counts = first_arrivals.groupBy(
        trunc_to_month("ingest_date").alias("ingest_month"),
        F.datediff("ingest_date", entity.event_time).alias("age_days"),
    ).agg(F.count("*").alias(entity.name))
    month_window = Window.partitionBy("ingest_month")
    month_total = F.sum(entity.name).over(month_window)
    return delay_counts.select(
        "*",
        (F.col(entity.name) / month_total).alias("month_share"),
        (F.sum(entity.name).over(month_window.orderBy("age_days")) / month_total).alias(
            "cumulative_share"
        ),
        (F.col("age_days") > 1 + entity.lookback_days).alias("beyond_lookback"),
        (F.col("age_days") > FRESHNESS_DAYS).alias("stale"),
    )


def find_orphan_keys(raw: EntityFrames) -> DataFrame:
    """Find foreign keys in current rows with no current parent, for every defined relationship."""
    entities = index_by_name(raw)

    def find_missing_parents(
        children: DataFrame, child: Entity, fk: Field
    ) -> DataFrame:
        referenced_keys = children.groupBy(F.col(fk.name).alias("missing_id")).agg(
            F.count("*").alias("child_rows"),
            F.min(child.key[0]).alias("min_child_key"),
            F.min("ingest_date").alias("first_ingest_date"),
        )
        parent = entities[fk.parent]
        joined = referenced_keys.join(
            _get_delivered_keys(raw[parent], parent), "missing_id", "left"
        )
        return joined.filter(~holds(F.col("accepted"))).select(
            F.lit(fk.name).alias("child_column"),
            *referenced_keys.columns,
            F.col("accepted").isNotNull().alias("parent_rejected"),
        )

    reports = []
    for child, df in raw.items():
        if foreign_keys := child.links:
            children = get_current_rows(df, child, [fk.name for fk in foreign_keys])
            reports += [
                find_missing_parents(children, child, fk) for fk in foreign_keys
            ]
    return union_all(reports)


def _get_delivered_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return every key ever delivered, flagged as `accepted` if any of its rows was valid."""
    mappings = conform.resolve_field_mappings(raw, entity)
    key = mappings[entity.columns.index(entity.key[0])].value()
    has_valid_row = F.bool_or(conform.is_sound(mappings))
    return raw.groupBy(key.alias("missing_id")).agg(has_valid_row.alias("accepted"))


def summarize_reject_causes(raw: EntityFrames) -> DataFrame:
    """Summarize validation failures by column, with counts and the most common invalid value."""
    cause_keys = ["entity", "field_name", "problem"]
    failure_counts = (
        union_entity_reports(raw, _find_invalid_values)
        .groupBy(*cause_keys, "text", "batch_id", "ingest_date")
        .count()
    )
    text_keys = [*cause_keys, "text"]
    batch_keys = [*cause_keys, "batch_id"]
    subtotals = failure_counts.groupingSets(
        [text_keys, batch_keys], *text_keys, "batch_id"
    ).agg(
        (F.grouping("text") == 0).alias("of_text"),
        F.sum("count").alias("rows"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"),
    )
    text_count = F.when(F.col("text").isNotNull(), F.col("rows"))
    return subtotals.groupBy(*cause_keys).agg(
        F.sum(F.when(F.col("of_text"), F.col("rows"))).alias("row_count"),
        F.count("batch_id").alias("batches"),
        F.min("first_date").alias("first_ingest_date"),
        F.max("last_date").alias("last_ingest_date"),
        F.min_by("text", F.struct(-F.zeroifnull(text_count), "text")).alias(
            "top_value"
        ),
        F.max(text_count).alias("top_value_rows"),
    )


def _find_invalid_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per invalid value. Only parsed columns report raw text, to exclude PII."""

    def build_error(field: Field, problem: str, text: Column) -> Column:
        name = F.lit(field.name).alias("field_name")
        return F.struct(
            name, F.lit(problem).alias("problem"), text.cast("string").alias("text")
        )

    mappings = conform.resolve_field_mappings(raw, entity)
    errors = []
    for mapping in mappings:
        field, field_errors = mapping.field, []
        if mapping.is_parsed:
            parse_error = build_error(field, "unreadable", mapping.source)
            field_errors.append(F.when(mapping.is_unreadable(), parse_error))
        if field.required:
            null_error = build_error(field, "null_mandatory", F.lit(None))
            field_errors.append(F.when(~mapping.has_value(), null_error))
        if field_errors:
            errors.append(F.coalesce(*field_errors))
    invalid_rows = raw.filter(~conform.is_sound(mappings))
    return invalid_rows.select(
        "batch_id", "ingest_date", F.inline(F.array_compact(F.array(*errors)))
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], percent: int = 1
) -> DataFrame:
    """Find values that occur in at least `percent` of a column's non-null rows, with exact counts.

    The first pass finds a small candidate set in fixed memory. The second counts only those
    candidates, so the long tail of other values is never shuffled.
    """

    def count_candidates(column: str) -> DataFrame:
        keys = df.select(F.col(column).alias("key_value")).dropna()
        candidates = find_frequent_values(keys, keys.columns, share=percent / 150)[
            "key_value"
        ]
        candidate = F.when(F.col("key_value").isin(candidates), F.col("key_value"))
        counts = keys.groupBy(candidate.alias("key_value")).agg(
            F.count("*").alias("approx_rows")
        )
        total = counts.agg(F.sum("approx_rows")).scalar()
        return counts.select(
            F.lit(column).alias("field_name"), "*", total.alias("total_rows")
        )

    is_heavy_hitter = F.col("approx_rows") * 100 >= F.col("total_rows") * percent
    return union_all(map(count_candidates, columns)).filter(
        F.col("key_value").isNotNull() & is_heavy_hitter
    )
