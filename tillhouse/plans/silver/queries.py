"""Queries that run the silver job and its maintenance tasks over the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL, Entity
from tillhouse.jobs import maintenance, silver
from tillhouse.operators import marks
from tillhouse.operators.frames import union_entity_reports
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import calendar
from tillhouse.plans.inputs import InputTables, is_database_batch
from tillhouse.session import map_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

# Ingest dates to process; None means all dates with raw rows.
Dates = Sequence[date] | None


def _publish_entity(
    spark: SparkSession, data_dir: str, entity: Entity, dates: Dates
) -> DataFrame:
    df = silver.publish(
        Lake.create(spark), entity, InputTables(spark, data_dir).raw(entity), dates
    )
    return df.select(*entity.columns, "batch_id", "ingest_date")


def silver_run_all(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Clean all entities and return a row count reconciliation per ingest date."""
    lake = Lake.create(spark)
    raw_tables = InputTables(spark, data_dir).all_raw()
    return silver.run(lake, raw_tables, dates, from_tables=True)


def silver_orders(spark: SparkSession, data_dir: str, dates: Dates = None) -> DataFrame:
    """Publish the latest version of each order per ingest date, with parsed timestamps."""
    return _publish_entity(spark, data_dir, ORDERS, dates)


def silver_order_items(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Publish the latest version of each order item per ingest date, with typed amounts."""
    return _publish_entity(spark, data_dir, ORDER_ITEMS, dates)


def silver_customers(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Publish customer snapshots. Emails and passwords are written only as hashes."""
    return _publish_entity(spark, data_dir, CUSTOMERS, dates)


def silver_products(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Publish product snapshots with typed prices and untruncated text."""
    return _publish_entity(spark, data_dir, PRODUCTS, dates)


def silver_rejects(
    spark: SparkSession, data_dir: str, retry_date: date = calendar.LAST_INGEST_DATE
) -> DataFrame:
    """Return the rejected order items after a full silver run and a retry of one date."""
    lake = Lake.create(spark)
    raw_df = InputTables(spark, data_dir).raw(ORDER_ITEMS)
    silver.publish(lake, ORDER_ITEMS, raw_df)
    silver.publish(lake, ORDER_ITEMS, raw_df, [retry_date])
    rejects = lake.rejects(ORDER_ITEMS).read()
    return rejects.select(
        *ORDER_ITEMS.columns, "batch_id", "ingest_date", "reject_reason"
    )


def silver_pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the ingest dates of database batches that were validated but never transformed."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.create(spark, earlier_marks=inputs.table("registry_log"))
    manifests = inputs.manifests().filter(is_database_batch())
    run_report = silver.run_batches(lake, inputs.all_raw(), manifests, from_tables=True)
    return run_report.select(
        "entity", "ingest_date", "pending_batches", "rows_in", "rows_out"
    )


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = calendar.BACKFILL_FIRST,
    end: date = calendar.BACKFILL_LAST,
) -> DataFrame:
    """Publish all orders, then backfill a date range using only batches loaded to gold."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.create(spark)
    raw_df = inputs.raw(ORDERS)
    silver.publish(lake, ORDERS, raw_df)
    loaded_ids = materialize(
        marks.get_loaded_batch_ids(inputs.table("registry_log"), ORDERS.name)
    )
    silver.backfill(
        lake,
        ORDERS,
        lookup_join(raw_df, loaded_ids, "batch_id", "left_semi"),
        start,
        end,
    )
    return lake.silver(ORDERS).read().select(*ORDERS.columns, "batch_id", "ingest_date")


def silver_business_dates(
    spark: SparkSession, data_dir: str, history_end: date = calendar.HISTORY_END
) -> DataFrame:
    """Partition orders by business date, merge later arrivals and return daily aggregates."""
    lake = Lake.create(spark)
    raw_df = InputTables(spark, data_dir).raw(ORDERS)
    is_history = F.col("ingest_date") <= history_end
    silver.publish_by_business_date(lake, ORDERS, raw_df.filter(is_history))
    orders = silver.publish_by_business_date(
        lake, ORDERS, raw_df.filter(~is_history)
    ).read()
    return orders.groupBy("business_date").agg(
        F.count("*").alias("orders"),
        F.count_distinct("order_customer_id").alias("customers"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
        F.count_if(F.datediff("ingest_date", "business_date") > 1).alias("late_orders"),
    )


def retention_silver(
    spark: SparkSession, data_dir: str, as_of: date = calendar.SILVER_RETENTION_DATE
) -> DataFrame:
    """Write silver, expire old partitions and count rows per ingest date before and after."""
    lake = Lake.create(spark)
    silver_dfs = InputTables(spark, data_dir).all_silver()
    map_concurrently(
        spark, RETAIL, lambda entity: lake.silver(entity).replace(silver_dfs[entity])
    )

    def count_partition_rows(count_col: str) -> DataFrame:
        tables = dict(
            zip(
                RETAIL, map_concurrently(spark, RETAIL, lambda e: lake.silver(e).read())
            )
        )
        dates_df = union_entity_reports(tables, lambda df, _: df.select("ingest_date"))
        return dates_df.groupBy("entity", "ingest_date").agg(
            F.count("*").alias(count_col)
        )

    counts_before = materialize(count_partition_rows("rows_before"))
    maintenance.expire(lake, RETAIL, as_of)
    return (
        counts_before.withColumn(
            "expired", F.col("ingest_date") < maintenance.retention_cutoff(as_of)
        )
        .join(count_partition_rows("rows_after"), ["entity", "ingest_date"], "left")
        .fillna(0, "rows_after")
    )
