"""Quality checks and reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, Entity
from tillhouse.jobs import gate
from tillhouse.operators import audits, quality
from tillhouse.operators.frames import union_entity_reports, union_all
from tillhouse.operators.gate import checked_columns
from tillhouse.plans.inputs import InputTables, is_database_batch
from tillhouse.session import map_concurrently
from tillhouse.storage.lake import Lake

FACT_ENTITIES = (ORDERS, ORDER_ITEMS)


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on every silver date and record which dates can be loaded into gold."""
    silver = InputTables(spark, data_dir).stored_silver(checked_columns)
    return gate.run(Lake.create(spark), silver)


def dq_bronze_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete rows and duplicate keys in the raw source data."""
    return union_entity_reports(
        InputTables(spark, data_dir).all_raw(), quality.bronze_checks
    )


def dq_row_count_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes, drops and missing days in each source's order and item row counts."""
    inputs = InputTables(spark, data_dir)
    silver = {entity: inputs.silver(entity, columns=[]) for entity in FACT_ENTITIES}
    return quality.find_row_count_anomalies(silver, inputs.manifests())


def dq_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order age at first arrival to check whether the lookback window is long enough."""
    return quality.compute_arrival_delays(
        InputTables(spark, data_dir).raw(ORDERS), ORDERS
    )


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all orphaned foreign keys and whether their parent rows were received but rejected."""
    return quality.find_orphan_keys(InputTables(spark, data_dir).all_raw())


def reject_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the columns and raw values that cause rejects, for reporting to source owners."""
    return quality.summarize_reject_causes(InputTables(spark, data_dir).all_raw())


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manifest row counts with rows that are in gold, superseded, rejected or missing."""
    inputs = InputTables(spark, data_dir)
    return audits.reconcile_batches(
        inputs.all_raw(), inputs.manifests(), is_database_batch()
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmasked emails and passwords across all columns in each layer of customer data."""
    inputs = InputTables(spark, data_dir)
    layers = {
        "bronze": inputs.raw(CUSTOMERS),
        "silver": inputs.silver(CUSTOMERS),
        "gold": inputs.current(CUSTOMERS),
    }
    return audits.scan_for_pii(layers, CUSTOMERS)


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, order and product keys that account for at least 1% of a fact table."""
    inputs = InputTables(spark, data_dir)

    def find_skewed_keys(entity: Entity) -> DataFrame:
        return quality.find_heavy_hitters(
            inputs.raw(entity), [foreign_key.name for foreign_key in entity.links]
        )

    return union_all(map_concurrently(spark, FACT_ENTITIES, find_skewed_keys))
