"""Scalability tests for scan pruning, skew handling and idempotent task retries."""

from __future__ import annotations

import contextlib
import io
import re
from collections.abc import Iterator

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import day, values
from tillhouse.entities import DEPARTMENTS, ORDERS
from tillhouse.functions.times import on_dates
from tillhouse.jobs import silver
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import find_frequent_values, lookup_join
from tillhouse.plans.index import discover_queries
from tillhouse.plans.inputs import InputTables
from tillhouse.storage.lake import Lake

ROW_COUNT = 90_000

# Reports whose returned query plan includes their joins and windows over the large tables.
REPORTS = (
    "batch_reconciliation",
    "capacity_plan",
    "category_movement",
    "customer_acquisition_cohorts",
    "customer_repeat_purchase",
    "dq_orphan_keys",
    "lineage_trace",
    "product_price_history",
    "registry_stage_durations",
    "revenue_restatements",
    "sla_incident_severity",
    "sla_recovery_time",
    "watermark_gaps",
)


@pytest.fixture(scope="module")
def cramped(spark) -> Iterator[SparkSession]:
    """Configure the session to treat small inputs as too large to broadcast or run in one task."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def facts(cramped) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return cramped.range(0, ROW_COUNT, numPartitions=12).withColumn("key", key)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_share(df: DataFrame, group_col) -> float:
    sizes = values(
        df.groupBy(group_col).agg(F.count("*").alias("n"), F.max(F.hash("*"))), "n"
    )
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_avoid_unscalable_operators(cramped, usual_tables, name):
    plan = get_query_plan(discover_queries()[name](cramped, usual_tables))
    assert not re.findall("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_scans_use_date_filter_pushdown_and_column_pruning(spark, usual_tables):
    inputs = InputTables(spark, usual_tables)
    one_day_df = inputs.silver(ORDERS).filter(
        on_dates("ingest_date", [day("2026-03-31")])
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(ingest_date,2026-03-31\)",
        get_query_plan(one_day_df),
    )
    plan = get_query_plan(discover_queries()["capacity_plan"](spark, usual_tables))
    assert "schema_fields" not in re.search("ReadSchema: .*", plan)[0]


def test_deduplication_partially_aggregates_before_single_shuffle(spark, usual_tables):
    plan = get_query_plan(InputTables(spark, usual_tables).current(ORDERS))
    steps = re.findall(r"partial_max|hashpartitioning|Window", plan)
    assert steps == ["partial_max", "hashpartitioning"]


def test_batch_reconciliation_scans_each_raw_table_once(spark, usual_tables):
    plan = get_query_plan(
        discover_queries()["batch_reconciliation"](spark, usual_tables)
    )
    scanned_tables = re.findall(r"Location: .*/(raw_\w+)\.parquet", plan)
    assert len(scanned_tables) == len(set(scanned_tables)) == 6


@pytest.mark.parametrize("salted", [True, False])
def test_skewed_join_splits_hot_key_across_tasks(facts, salted):
    hot_keys = find_frequent_values(facts, ["key"])["key"] if salted else ()
    joined_df = lookup_join(
        facts, facts.groupBy("key").count(), "key", hot=hot_keys, spread_by="id"
    )
    assert joined_df.filter("count IS NOT NULL").count() == ROW_COUNT
    assert (
        largest_share(joined_df.withColumn("task", F.spark_partition_id()), "task")
        < 0.2
    )


def departments(facts_df: DataFrame, name_col) -> DataFrame:
    return facts_df.select(
        F.col("key").alias("department_id"),
        name_col.alias("department_name"),
        F.lit("batch").alias("batch_id"),
        F.lit(day("2026-03-01")).alias("ingest_date"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
    )


def test_silver_job_splits_single_date_and_hot_key_across_tasks(cramped, facts):
    lake = Lake.create(cramped)
    raw_df = departments(facts, F.md5(F.col("id").cast("string")))
    audit_df = silver.run(lake, {DEPARTMENTS: raw_df})
    assert values(audit_df, "duplicate_pk", "rows_out") == [
        (ROW_COUNT // 3 - 1, 2 * ROW_COUNT // 3 + 1)
    ]
    for table in (lake.silver(DEPARTMENTS), lake.rejects(DEPARTMENTS)):
        assert largest_share(table.read(), "_metadata.file_path") < 0.2


def test_task_retries_do_not_duplicate_or_drop_rows(spark, lake):
    @F.udf("string")
    def flaky_name(row_id):
        if row_id % 100 == 50 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return str(row_id)

    input_df = spark.range(0, 400, numPartitions=4).withColumn("key", F.col("id") % 300)
    audit_df = silver.run(lake, {DEPARTMENTS: departments(input_df, flaky_name("id"))})
    assert values(audit_df, "rows_in", "duplicate_pk", "rows_out") == [(400, 100, 300)]


def test_connected_components_finds_giant_component(facts):
    sizes_df = (
        connected_components(facts.select("id", "key")).groupBy("component").count()
    )
    assert values(sizes_df.groupBy(F.col("count").alias("size")).count()) == [
        (1, 2 * ROW_COUNT // 3),
        (ROW_COUNT // 3, 1),
    ]


def test_only_hot_keys_are_selected_for_salting(facts):
    assert find_frequent_values(facts, ["key", "id"]) == {"key": [0], "id": []}
