"""Data quality gate. All checks are evaluated and stored before any pass/fail decision."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import QualityGateError
from tillhouse.functions.times import on_dates
from tillhouse.operators import gate
from tillhouse.operators.frames import EntityFrames, collect_partition_values
from tillhouse.storage.lake import Lake


def run(
    lake: Lake,
    silver_dfs: EntityFrames,
    dates: Sequence[date] | None = None,
    parents: EntityFrames | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Run quality checks on the given silver ingest dates (or all) and return the stored results.

    Outside `dates`, only the previous day's row count and the parent table keys are read.
    """
    if dates is None:
        results = gate.run_checks(silver_dfs, parents, group_cols)
    else:
        date_filter = on_dates(
            "ingest_date", [*dates, *(day - timedelta(days=1) for day in dates)]
        )
        filtered_dfs = {
            entity: df.filter(date_filter) for entity, df in silver_dfs.items()
        }
        results = gate.run_checks(filtered_dfs, parents or silver_dfs, group_cols)
        results = results.filter(on_dates("ingest_date", dates))
    audit_df = results.withColumn("checked_at", F.current_timestamp())
    return lake.table("audit/quality").append(audit_df).drop("checked_at")


def get_passed_dates(results: DataFrame) -> list[date]:
    """Return the ingest dates that passed the gate. Warnings do not block a date."""
    return collect_partition_values(results.filter("date_passed"), "ingest_date")


def record_failures(lake: Lake, results: DataFrame) -> DataFrame:
    """Append failed checks to the blocked dates audit table and return them."""
    failed_checks = results.filter(F.col("status") == "fail").drop(
        "status", "date_passed"
    )
    return lake.table("audit/blocked_dates").append(failed_checks)


def update_blocked_dates(
    lake: Lake, passed_dates: Sequence[date], failed_checks: DataFrame | None = None
) -> list[date]:
    """Update and return the ingest dates whose published silver data is blocked from loading."""
    table = lake.table("registry/blocked_dates", schema="ingest_date date")
    blocked = table.read().filter(~on_dates("ingest_date", passed_dates))
    if failed_checks is not None:
        blocked = blocked.union(failed_checks.select("ingest_date")).distinct()
    return collect_partition_values(table.replace(blocked).read(), "ingest_date")


def enforce(results: DataFrame) -> None:
    """Raise `QualityGateError` if any checks failed, listing each with its failure count."""
    failed_checks = results.filter(F.col("status") == "fail")
    totals = failed_checks.groupBy("entity", "check_name").sum("failures").collect()
    if totals:
        messages = (
            f"{entity} {check}: {failures:.0f}"
            for entity, check, failures in sorted(totals)
        )
        raise QualityGateError(f"failed checks: {', '.join(messages)}")
