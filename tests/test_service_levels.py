"""Tests for SLA deadlines, alerts and exclusions."""

from __future__ import annotations

import pytest

from tests.support import at, day, make_df, values
from tillhouse.operators import incidents, service_levels
from tillhouse.policy import GOLD_TASK
from tillhouse.sources.tables import DECLARED_SCHEMAS


def make_gold_task_attempt(
    run_id: int, ready_at: str | None, data_date="2026-12-31", run_type="scheduled"
) -> tuple:
    run_fields = run_id, f"source-{run_id}", run_type, day(data_date), at(data_date)
    return (
        *run_fields,
        GOLD_TASK,
        1,
        "success" if ready_at else "failed",
        None,
        ready_at and at(ready_at),
    )


@pytest.fixture
def tries(spark):
    return lambda *rows: make_df(spark, DECLARED_SCHEMAS["task_runs"], rows)


def test_deadline_is_inclusive_and_lag_rounds_half_to_even(tries):
    expected = {
        "03:15:00": (True, 0.0),
        "04:00:00": (True, 0.0),
        "04:00:01": (False, 0.0),
        "04:00:15": (False, 0.2),
        "04:00:21": (False, 0.4),
        "05:30:00": (False, 90.0),
    }
    runs_df = tries(
        *(
            make_gold_task_attempt(n, f"2027-01-01 {time}")
            for n, time in enumerate(expected)
        )
    )
    results = values(
        service_levels.gold_freshness(runs_df), "gold_ready_at", "ok", "lag_minutes"
    )
    assert {f"{ready_at:%T}": (ok, lag) for ready_at, ok, lag in results} == expected


def declared(spark, *rows: tuple):
    exclusions = (
        (n, *row[:2], at(row[2]), row[3] and at(row[3])) for n, row in enumerate(rows)
    )
    return make_df(spark, DECLARED_SCHEMAS["sla_exclusions"], exclusions)


def test_sla_miss_is_excluded_only_when_exclusion_covers_run(spark, tries):
    cases = [
        ("late_source", "01:00", "03:00", True),
        ("late_source", "01:00", "02:59", False),
        ("change_freeze", "00:00", None, True),
        ("change_freeze", "00:00", "02:00", False),
        ("force_majeure", "03:59", "04:00", True),
        ("provider_outage", "04:00", "09:00", False),
        ("provider_outage", "03:00", "03:00", False),
        ("Provider outage", "00:00", "09:00", False),
    ]
    runs_df = tries(
        *(make_gold_task_attempt(n, "2027-01-01 05:00") for n in range(len(cases) + 1))
    )
    exclusions = (
        (kind, f"source-{n}", f"2027-01-01 {start}", end and f"2027-01-01 {end}")
        for n, (kind, start, end, _) in enumerate(cases)
    )
    excluded_df = incidents.apply_sla_exclusions(
        runs_df, declared(spark, *exclusions)
    ).dropna(subset="excuse")
    expected = [
        (n, kind) for n, (kind, _, _, is_excluded) in enumerate(cases) if is_excluded
    ]
    assert values(excluded_df, "run_id", "excuse") == expected


def test_widespread_failures_count_against_sla_unless_outage_is_declared(spark, tries):
    data_dates = (
        ["2026-03-01"] * 4
        + ["2026-03-02"] * 5
        + ["2026-03-03"] * 500
        + ["2026-03-04"] * 7
    )
    runs_df = tries(
        *(make_gold_task_attempt(n, None, date) for n, date in enumerate(data_dates))
    )
    outage_df = declared(
        spark, ("provider_outage", None, "2026-03-04 12:00", "2026-03-05 02:30")
    )
    counted_df = incidents.apply_sla_exclusions(runs_df, outage_df).filter(
        "excuse IS NULL"
    )
    assert values(counted_df.groupBy("data_date").count(), "count") == [4, 5, 500]
