"""The five data quality checks that gate promotion from silver to gold.

null_check       rows with a null in a required column
duplicate_pk     primary keys that occur more than once
row_count_delta  day-over-day row count change, if it exceeds the tolerance; warning only
freshness        rows whose event time is older than the freshness limit; warning only for history
orphan_fk_*      rows whose gated foreign key has no parent as of the ingest date
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import Entity, Field, index_by_name
from tillhouse.functions.logic import any_of, holds
from tillhouse.functions.times import on_dates
from tillhouse.operators.frames import (
    EntityFrames,
    collect_partition_values,
    union_entity_reports,
    union_all,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.policy import FRESHNESS_DAYS, ROW_COUNT_TOLERANCE_PERCENT
from tillhouse.storage.scratch import materialize

WARNING_CHECKS = ("row_count_delta", "freshness_of_history")


def exceeds_count_tolerance(current_count: Column, previous_count: Column) -> Column:
    """Return whether the row count change exceeds the tolerance. Avoids division to stay exact."""
    threshold = previous_count * ROW_COUNT_TOLERANCE_PERCENT
    return (previous_count > 0) & (
        F.abs(current_count - previous_count) * 100 > threshold
    )


def relative_count_change(current_count: Column, previous_count: Column) -> Column:
    return F.abs(current_count - previous_count) / F.greatest(current_count, F.lit(1))


def previous_day_value(value_col: str, partition_cols: Sequence[str]) -> Column:
    """Return the previous calendar day's value. Expects one row per partition and day."""
    window = Window.partitionBy(*partition_cols).orderBy(F.unix_date("ingest_date"))
    return F.max(value_col).over(window.rangeBetween(-1, -1))


def checked_columns(entity: Entity) -> list[str]:
    """Return the columns that the quality checks read."""
    return [
        f.name
        for f in entity.fields
        if f.required or f.gated or f.name == entity.event_time
    ]


def run_checks(
    silver: EntityFrames,
    parents: EntityFrames | None = None,
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Run all checks per entity and ingest date, and flag whether each date passed overall.

    `extra_group_cols` adds columns, such as the source, whose groups pass or fail separately.
    Foreign keys are resolved against `parents`, which defaults to `silver`. Rows where
    `is_history` is true belong to a source's initial load and are expected to be stale.

    Violations are detected by key and date first, then attributed to their groups. This scans
    the input more than once, so it should be read from storage.
    """
    group_cols = [*extra_group_cols, "ingest_date"]
    may_have_duplicates = _may_have_duplicate_keys(silver)
    key_counts = union_entity_reports(
        silver,
        lambda df, entity: _count_key_violations(
            df, entity, group_cols, may_have_duplicates
        ),
    )
    totals = key_counts.groupBy("entity", *group_cols).agg(
        F.sum("copies").alias("row_count"),
        F.sum("incomplete").alias("null_check"),
        F.count_if(may_have_duplicates & (F.col("copies") > 1)).alias("duplicate_pk"),
        F.sum("stale").alias("freshness"),
        F.nullifzero(F.sum("history")).alias("freshness_of_history"),
    )
    current_count = F.col("row_count")
    previous_count = previous_day_value("row_count", ["entity", *extra_group_cols])
    delta = F.when(
        exceeds_count_tolerance(current_count, previous_count),
        relative_count_change(current_count, previous_count),
    ).otherwise(0.0)
    entity_checks = (
        totals.withColumn("row_count_delta", delta)
        .drop("row_count")
        .unpivot(["entity", *group_cols], None, "check_name", "failures")
        .filter(F.col("failures").isNotNull())
    )
    orphan_checks = [
        _check_orphan_keys(df, entity, parents or silver, group_cols)
        for entity, df in silver.items()
        if any(field.gated for field in entity.fields)
    ]
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("check_name").isin(*WARNING_CHECKS), "warn")
        .otherwise("fail")
    )
    date_passed = F.bool_and(F.col("status") != "fail").over(
        Window.partitionBy(*group_cols)
    )
    checks = union_all([entity_checks, *orphan_checks])
    return checks.withColumn("status", status).withColumn("date_passed", date_passed)


def _may_have_duplicate_keys(silver: EntityFrames) -> Column:
    """Return a predicate matching null ingest dates and dates with duplicate keys in any entity."""

    def find_dates_with_duplicates(df: DataFrame, entity: Entity) -> DataFrame:
        key_counts = df.groupBy("ingest_date", *entity.key).agg(
            F.count("*").alias("copies")
        )
        return key_counts.filter(F.col("copies") > 1).select("ingest_date")

    dates = collect_partition_values(
        union_entity_reports(silver, find_dates_with_duplicates), "ingest_date"
    )
    return F.isnull("ingest_date") | on_dates("ingest_date", dates)


def _count_key_violations(
    df: DataFrame,
    entity: Entity,
    group_cols: Sequence[str],
    may_have_duplicates: Column,
) -> DataFrame:
    """Count rows and violations per key where `may_have_duplicates` is true, otherwise per group."""
    is_incomplete = any_of(
        F.col(field.name).isNull() for field in entity.fields if field.required
    )
    is_stale = F.lit(None).cast("boolean")
    if entity.event_time:
        is_stale = holds(F.datediff("ingest_date", entity.event_time) > FRESHNESS_DAYS)
    is_history = F.col("is_history") if "is_history" in df.columns else F.lit(False)
    key_cols = (
        F.when(may_have_duplicates, F.col(name)).alias(name) for name in entity.key
    )
    key_counts = df.groupBy(*group_cols, *key_cols).agg(
        F.count("*").alias("copies"),
        F.count_if(is_incomplete).alias("incomplete"),
        F.sum(F.when(is_stale.isNotNull(), is_stale & ~is_history).cast("int")).alias(
            "stale"
        ),
        F.count_if(is_stale & is_history).alias("history"),
    )
    return key_counts.drop(*entity.key)


def _check_orphan_keys(
    df: DataFrame, entity: Entity, parents: EntityFrames, group_cols: Sequence[str]
) -> DataFrame:
    def flag_orphans(foreign_key: Field) -> DataFrame:
        if not (parent := index_by_name(parents).get(foreign_key.parent)):
            raise ValueError(
                f"{entity.name}.{foreign_key.name} cannot be checked without {foreign_key.parent}"
            )
        parents_by_key = parents[parent].groupBy(
            F.col(parent.key[0]).alias(foreign_key.name)
        )
        first_seen = parents_by_key.agg(F.min("ingest_date").alias("known_since"))
        join_keys = [foreign_key.name, "ingest_date"]
        references = lookup_join(
            df.select(join_keys).distinct(), first_seen, foreign_key.name
        )
        parent_exists = holds(F.col("known_since") <= F.col("ingest_date"))
        orphan_keys = materialize(
            references.filter(~parent_exists).select(
                *join_keys, F.lit(True).alias("_unknown")
            )
        )
        is_orphan = any_of([F.isnotnull("_unknown"), *map(F.isnull, join_keys)])
        return lookup_join(df, orphan_keys, join_keys).select(
            *group_cols, is_orphan.cast("int").alias("orphans")
        )

    orphan_flags = union_all(
        flag_orphans(field) for field in entity.fields if field.gated
    )
    return orphan_flags.groupBy(*group_cols).agg(
        F.lit(entity.name).alias("entity"),
        F.lit(f"orphan_fk_{entity.name}").alias("check_name"),
        F.sum("orphans").cast("double").alias("failures"),
    )
