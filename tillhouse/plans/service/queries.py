"""SLA reports over `task_runs`, `registry_log` and `batch_manifests`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ORDERS, RETAIL
from tillhouse.operators import incidents, marks, service_levels
from tillhouse.plans.calendar import GOLD_DEADLINE
from tillhouse.plans.inputs import InputTables
from tillhouse.storage.lake import Lake


def sla_layer_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the bronze and silver deadlines, which give early warning of a gold SLA breach."""
    return service_levels.check_layer_deadlines(
        InputTables(spark, data_dir).table("task_runs"), RETAIL
    )


def sla_stage_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each task's time budget overrun and whether it ran slowly or only started late."""
    return service_levels.check_stage_budgets(
        InputTables(spark, data_dir).table("task_runs")
    )


def sla_arrival_to_gold_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = GOLD_DEADLINE
) -> DataFrame:
    """Classify each batch's gold load as on time, late or pending."""
    inputs = InputTables(spark, data_dir)
    return service_levels.compute_arrival_to_gold_latency(
        inputs.manifests(), inputs.table("registry_log"), as_of
    )


def sla_order_to_gold_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure end-to-end latency from order placement to availability in gold."""
    inputs = InputTables(spark, data_dir)
    return service_levels.compute_order_to_gold_latency(
        inputs.raw(ORDERS), inputs.table("registry_log")
    )


def sla_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run success, freshness, trend and slow backfills per source and month."""
    return service_levels.build_monthly_report(
        InputTables(spark, data_dir).table("task_runs")
    )


def sla_incident_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List nightly incidents with their severity and alert routing (page or ticket)."""
    inputs = InputTables(spark, data_dir)
    task_runs = inputs.table("task_runs")
    registry_log = inputs.table("registry_log")
    return incidents.detect_nightly_incidents(
        task_runs, inputs.manifests(), registry_log
    )


def sla_recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long gold was stale after each missed deadline and identify the recovery run."""
    return incidents.compute_recovery_times(
        InputTables(spark, data_dir).table("task_runs")
    )


def sla_excused_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute monthly SLA attainment, ignoring breaches covered by a declared exclusion."""
    inputs = InputTables(spark, data_dir)
    runs = incidents.apply_sla_exclusions(
        inputs.table("task_runs"), inputs.table("sla_exclusions")
    )
    return incidents.restated_attainment(runs)


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each quarantined batch was triaged by the next business day."""
    return marks.check_quarantine_follow_up(
        InputTables(spark, data_dir).table("registry_log")
    )


def task_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tasks that succeed only on retry and the time this costs the nightly run."""
    return service_levels.build_retry_report(
        InputTables(spark, data_dir).table("task_runs")
    )
