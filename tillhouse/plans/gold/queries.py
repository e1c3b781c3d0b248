"""Gold loads using silver rows derived from the raw tables."""

from __future__ import annotations

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, RETAIL, Entity
from tillhouse.functions.times import date_range
from tillhouse.jobs import backfill, gold
from tillhouse.jobs.gold import GoldTable
from tillhouse.jobs.silver import publish as publish_silver
from tillhouse.operators import audits, customers, marks, sales
from tillhouse.operators.frames import union_entity_reports
from tillhouse.operators.joins import filter_by_keys
from tillhouse.plans.calendar import (
    BACKFILL_FIRST,
    BACKFILL_LAST,
    HISTORY_END,
    LAST_INGEST_DATE,
    MONTH_START,
    RUN_DATE,
)
from tillhouse.plans.inputs import InputTables, is_database_batch
from tillhouse.session import map_concurrently
from tillhouse.storage.catalog import register_for_reporting
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize


def gold_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dates that pass the quality gate and summarize gold rows by source batch."""
    lake = Lake.create(spark)
    silver = InputTables(spark, data_dir).stored_silver()
    gold.load_with_quality_gate(lake, silver)

    def summarize_by_batch(df: DataFrame, entity: Entity) -> DataFrame:
        return df.groupBy("batch_id").agg(
            F.count("*").alias("gold_rows"),
            F.min(entity.key[0]).alias("min_key"),
            F.max(entity.key[0]).alias("max_key"),
        )

    return union_entity_reports(
        {entity: GoldTable(lake, entity).read() for entity in silver},
        summarize_by_batch,
    )


def backfill_to_gold(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill orders and items, adding missed batches and removing any that fail reconciliation.

    The lake is initialized from the batches that the registry shows as loaded. Returns the source
    batch of each gold key before and after the backfill.
    """
    inputs = InputTables(spark, data_dir)
    fact_entities = (ORDERS, ORDER_ITEMS)
    lake = Lake.create(spark, earlier_marks=inputs.table("registry_log"))

    def initialize_tables(entity: Entity) -> DataFrame:
        raw = inputs.raw(entity)
        if entity in fact_entities:
            backfill.BronzeTables(lake, entity).store(raw)
            loaded_batch_ids = marks.get_loaded_batch_ids(
                lake.registry.log(), entity.name
            )
            raw = filter_by_keys(raw, loaded_batch_ids, "batch_id")
        return publish_silver(lake, entity, raw)

    def get_batch_lineage(batch_column: str) -> DataFrame:
        gold_rows = {entity: GoldTable(lake, entity).read() for entity in fact_entities}
        return union_entity_reports(
            gold_rows,
            lambda df, e: df[*e.key, "batch_id"].toDF("row_key", batch_column),
        )

    entities = (CUSTOMERS, *fact_entities)
    gold.load_with_quality_gate(
        lake, dict(zip(entities, map_concurrently(spark, entities, initialize_tables)))
    )
    lineage_before = get_batch_lineage("batch_before")
    raw_tables = inputs.all_raw(fact_entities)
    reconciliation = audits.reconcile_batches(
        raw_tables, inputs.manifests(), is_database_batch()
    )
    excluded_batches = materialize(
        reconciliation.filter(F.col("status") == "mismatch").select(marks.BATCH_KEY)
    )
    backfill.replay_dates(
        lake, fact_entities, date_range(first, last), excluded_batches
    )
    return audits.full_join_states(lineage_before, get_batch_lineage("batch_after"))


def gold_load_orders(
    spark: SparkSession, data_dir: str, last_date: date = LAST_INGEST_DATE
) -> DataFrame:
    """Load historical orders, apply two daily increments, then rerun the last increment."""
    orders = InputTables(spark, data_dir).sound(ORDERS)
    table = GoldTable(Lake.create(spark), ORDERS)
    ingest_date = F.col("ingest_date")
    previous_date = last_date - timedelta(days=1)
    for date_filter in (
        ingest_date < previous_date,
        ingest_date == previous_date,
        ingest_date > previous_date,
        ingest_date > previous_date,
    ):
        table.load(orders.filter(date_filter))
    return table.read().select(*ORDERS.columns, "batch_id")


def gold_load_order_items(
    spark: SparkSession, data_dir: str, history_end: date = HISTORY_END
) -> DataFrame:
    """Simulate a failed load by staging a change without committing it, then retry the load.

    `batch_after_failure` is the batch visible to readers for each key before the retry.
    """
    lake = Lake.create(spark)
    items = InputTables(spark, data_dir).sound(ORDER_ITEMS)
    table = GoldTable(lake, ORDER_ITEMS)
    is_history = F.col("ingest_date") <= history_end
    table.upsert(items.filter(is_history))
    table.prepare_load(items.filter(~is_history))
    reader = GoldTable(Lake(spark, lake.root), ORDER_ITEMS)
    after_failure = reader.read().select(
        "order_item_id", F.col("batch_id").alias("batch_after_failure")
    )
    table.upsert(items.filter(~is_history))
    after_retry = table.read().select(*ORDER_ITEMS.columns, "batch_id")
    return after_retry.join(after_failure, "order_item_id", "left")


def gold_load_customers(
    spark: SparkSession, data_dir: str, last_date: date = LAST_INGEST_DATE
) -> DataFrame:
    """Upsert customer snapshots, retaining and flagging customers missing from the latest one."""
    snapshots = InputTables(spark, data_dir).sound(CUSTOMERS)
    table = GoldTable(Lake.create(spark), CUSTOMERS)
    ingest_date = F.col("ingest_date")
    table.upsert(snapshots.filter(ingest_date < last_date))
    table.upsert(snapshots.filter(ingest_date >= last_date))
    gold_rows = table.read()
    is_latest = ingest_date == gold_rows.agg(F.max(ingest_date)).scalar()
    return gold_rows.select(
        *CUSTOMERS.columns, "batch_id", is_latest.alias("in_latest_snapshot")
    )


def gold_key_audit(
    spark: SparkSession, data_dir: str, last_date: date = LAST_INGEST_DATE
) -> DataFrame:
    """Load every entity in two loads that overlap by one date, then audit the stored keys."""
    lake = Lake.create(spark)
    silver = InputTables(spark, data_dir).stored_silver()
    ingest_date = F.col("ingest_date")
    overlap_date = last_date - timedelta(days=1)

    def load_overlapping(entity: Entity) -> None:
        for date_filter in (ingest_date <= overlap_date, ingest_date >= overlap_date):
            GoldTable(lake, entity).upsert(silver[entity].filter(date_filter))

    map_concurrently(spark, silver, load_overlapping)
    return gold.audit_keys(lake, silver)


def gold_table_layout(
    spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = RUN_DATE
) -> DataFrame:
    """Register bucketed, sorted reporting tables and use them to report on a date range."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.create(spark)
    database = f"gold_{uuid4().hex}"
    orders, items, current_customers = map_concurrently(
        spark,
        [ORDERS, ORDER_ITEMS, CUSTOMERS],
        lambda entity: register_for_reporting(
            lake, database, entity, inputs.current(entity)
        ),
    )
    return customers.build_period_report(
        sales.order_totals(orders, items), current_customers, start, end
    )


def gold_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current values that exceed the byte limit of their warehouse column."""
    entities_with_limits = [
        entity for entity in RETAIL if any(field.max_bytes for field in entity.fields)
    ]
    return union_entity_reports(
        InputTables(spark, data_dir).all_current(entities_with_limits),
        audits.oversized_values,
    )


def gold_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each gold column's row count, null count, width and approximate distinct count."""
    summaries = union_entity_reports(
        InputTables(spark, data_dir).all_current(), audits.column_summaries
    )
    statistics = audits.compute_column_statistics(summaries, ["entity"])
    return Lake.create(spark).store("audit/columns", statistics)
