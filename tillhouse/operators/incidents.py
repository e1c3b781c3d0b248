"""Nightly incident detection, recovery times and SLA exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.entities import ORDERS
from tillhouse.functions import times
from tillhouse.functions.logic import names_where, translate
from tillhouse.operators import gate, marks, service_levels
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join

SOURCE_INGEST_DATE_KEY = ["source_name", "ingest_date"]
SOURCE_DATA_DATE_KEY = ["source_name", "data_date"]

# Exclusion kinds that can waive an SLA breach. If several apply, the first listed is reported.
SLA_EXCLUSION_REASONS = (
    "late_source",
    "provider_outage",
    "force_majeure",
    "change_freeze",
)


def detect_nightly_incidents(
    task_attempts: DataFrame, manifests: DataFrame, checkpoint_log: DataFrame
) -> DataFrame:
    """Return one row per source, ingest date and cause, with its severity and alert route."""
    quarantined_keys = (
        checkpoint_log.filter(F.col("stage") == "QUARANTINED")
        .select(*marks.BATCH_KEY)
        .distinct()
    )
    quarantined_manifests = manifests.join(
        quarantined_keys, marks.BATCH_KEY, "left_semi"
    )
    causes = union_all(
        [
            _find_run_incident_causes(task_attempts),
            _find_order_count_anomalies(manifests).select(
                *SOURCE_INGEST_DATE_KEY, F.lit("row_count_delta").alias("cause")
            ),
            quarantined_manifests.select(
                *SOURCE_INGEST_DATE_KEY, F.lit("quarantine").alias("cause")
            ),
        ]
    )
    should_page = F.col("severity").isin(*policy.ON_CALL_SEVERITIES)
    return (
        causes.distinct()
        .withColumn("severity", translate(F.col("cause"), policy.SEVERITIES))
        .withColumn(
            "day_severity",
            F.min("severity").over(Window.partitionBy(*SOURCE_INGEST_DATE_KEY)),
        )
        .withColumn("route", F.when(should_page, "on_call").otherwise("ticket"))
    )


def _find_run_incident_causes(task_attempts: DataFrame) -> DataFrame:
    attempt_minutes = times.minutes_between("started_at", "ended_at")
    has_slow_attempt = F.bool_or(
        attempt_minutes > service_levels.budget_minutes(F.col("task_id"))
    )
    runs = service_levels.runs(
        task_attempts,
        has_slow_attempt.alias("slow_try"),
        F.max("ended_at").alias("ended"),
    )
    run_minutes = times.minutes_between("run_started_at", "ended")
    causes = {
        "gold_missed": ~F.col("ok"),
        "run_over_budget": run_minutes > policy.RUN_BUDGET_MINUTES,
        "stage_over_budget": F.col("slow_try"),
    }
    return service_levels.with_freshness(
        runs.filter(service_levels.is_scheduled())
    ).select(
        "source_name",
        F.date_add("data_date", 1).alias("ingest_date"),
        F.explode(names_where(causes)).alias("cause"),
    )


def _find_order_count_anomalies(manifests: DataFrame) -> DataFrame:
    return (
        manifests.filter(F.col("entity") == ORDERS.name)
        .groupBy(*SOURCE_INGEST_DATE_KEY)
        .agg(F.sum(F.zeroifnull("row_count")).alias("today"))
        .withColumn("yesterday", gate.previous_day_value("today", ["source_name"]))
        .filter(gate.exceeds_count_tolerance(F.col("today"), F.col("yesterday")))
    )


def compute_recovery_times(task_attempts: DataFrame) -> DataFrame:
    """Compute the time from each missed gold deadline to the first load of that or a later date."""
    runs = service_levels.gold_freshness(task_attempts)
    ready_at = F.col("gold_ready_at")
    load = F.struct(
        ready_at.alias("recovered_at"), F.col("run_id").alias("recovered_by")
    )
    on_or_after_window = Window.partitionBy("source_name").orderBy(F.desc("data_date"))
    recoveries = (
        runs.groupBy(*SOURCE_DATA_DATE_KEY)
        .agg(F.min(F.when(ready_at.isNotNull(), load)).alias("load"))
        .withColumn("load", F.min("load").over(on_or_after_window))
    )
    breaches = runs.filter(F.col("counted") & ~F.col("ok"))
    outage_hours = times.clamp_non_negative(
        times.hours_between("deadline_utc", "load.recovered_at")
    )
    return lookup_join(breaches, recoveries, SOURCE_DATA_DATE_KEY, "inner").select(
        "run_id",
        *SOURCE_DATA_DATE_KEY,
        "deadline_utc",
        "load.*",
        outage_hours.alias("outage_hours"),
        (outage_hours <= policy.RECOVERY_TIME_HOURS)
        .eqNullSafe(True)
        .alias("within_rto"),
    )


def apply_sla_exclusions(task_attempts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the scheduled runs, with the exclusion reason for each breach, if any, in `excuse`.

    Only a declared exclusion waives a breach, regardless of how many sources failed that night.
    It must apply to the run's source or to all sources, and overlap [scheduled start, deadline).
    A late source only defers the deadline: gold gets the usual time from when the source publishes.
    """
    runs = service_levels.gold_freshness(task_attempts).filter("counted")
    scheduled_start = times.next_day_at("data_date", policy.RUN_START_TIME)
    deadline = F.col("deadline_utc")
    overlaps_run = F.greatest("starts_at", scheduled_start) < F.least(
        "ends_at", deadline
    )
    met_deferred_deadline = times.micros_between(
        "ends_at", "gold_ready_at"
    ) <= times.micros_between(scheduled_start, deadline)
    is_applicable = overlaps_run & (
        (F.col("kind") != "late_source") | F.isnull("ends_at") | met_deferred_deadline
    )

    # Explode each exclusion into one row per data date it spans, so that equi-joins can be used.
    min_date, max_date = (
        task_attempts.agg(agg_func("data_date")).scalar() for agg_func in (F.min, F.max)
    )
    exclusion_ranges = exclusions.filter(
        F.col("kind").isin(*SLA_EXCLUSION_REASONS)
    ).withColumns(
        {
            "first": F.greatest(F.date_sub("starts_at", 1), min_date),
            "last": F.least(F.date_sub("ends_at", 1), max_date),
        }
    )
    daily_exclusions = exclusion_ranges.filter("first <= last").withColumn(
        "data_date", F.explode(F.sequence("first", "last"))
    )
    global_exclusions = daily_exclusions.filter(F.isnull("source_name")).drop(
        "source_name"
    )
    breaches = runs.filter(~F.col("ok"))
    candidates = breaches.join(daily_exclusions, SOURCE_DATA_DATE_KEY).unionByName(
        breaches.join(global_exclusions, "data_date")
    )
    reason = F.min_by(
        "kind", F.array_position(F.lit(list(SLA_EXCLUSION_REASONS)), F.col("kind"))
    )
    reasons_by_run = (
        candidates.filter(is_applicable).groupBy("run_id").agg(reason.alias("excuse"))
    )
    return runs.join(reasons_by_run, "run_id", "left").select(
        "run_id", *SOURCE_DATA_DATE_KEY, "ok", "excuse"
    )


def restated_attainment(runs: DataFrame) -> DataFrame:
    """Compute monthly freshness attainment, with and without waived breaches.

    `runs` is the output of `apply_sla_exclusions`.
    """
    run_count = F.count("*")
    on_time_count = F.count_if("ok")
    waived_count = F.count("excuse")
    return runs.groupBy(
        "source_name", times.trunc_to_month("data_date").alias("report_month")
    ).agg(
        run_count.alias("scheduled_runs"),
        (run_count - on_time_count).alias("breaches"),
        *(
            F.count_if(F.col("excuse") == reason).alias(f"excused_{reason}")
            for reason in SLA_EXCLUSION_REASONS
        ),
        (run_count - on_time_count - waived_count).alias("counted_breaches"),
        (on_time_count / run_count).alias("attainment"),
        F.try_divide(on_time_count, run_count - waived_count).alias(
            "restated_attainment"
        ),
    )
