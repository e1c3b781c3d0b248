"""SLA reports that check runs and batches against the deadlines and time budgets in `policy`.

Scheduler history is passed as `attempts`, with one row per task attempt.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.entities import ORDERS, Entity
from tillhouse.functions import times
from tillhouse.functions.logic import all_of, first_match, holds
from tillhouse.operators import marks
from tillhouse.operators.conform import get_valid_rows
from tillhouse.operators.joins import find_frequent_values, lookup_join
from tillhouse.operators.versions import get_latest_rows

RUN_COLUMNS = ("source_name", "run_type", "data_date", "run_started_at")


def is_scheduled() -> Column:
    """Match scheduled runs. Manual runs and backfills are reported but do not count toward SLAs."""
    return F.col("run_type") == "scheduled"


def deadline(layer: str) -> Column:
    """Return the layer's SLA deadline for the row's `data_date`."""
    return times.next_day_at("data_date", policy.LAYER_DEADLINES[layer])


def budget_minutes(task_id: Column) -> Column:
    """Return the time budget of the first configured name found in the task ID, or the default."""
    budgets = policy.TASK_BUDGET_MINUTES.items()
    cases = ((task_id.contains(name), minutes) for name, minutes in budgets)
    return first_match(cases, policy.DEFAULT_BUDGET_MINUTES)


def first_success_time(task_id: str) -> Column:
    """Return an aggregate expression for the end time of the task's first successful attempt."""
    succeeded = (F.col("task_id") == task_id) & (F.col("task_state") == "success")
    return F.min(F.when(succeeded, F.col("ended_at")))


def runs(attempts: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate attempts to one row per run, with `gold_ready_at` and any extra `measures`."""
    return attempts.groupBy("run_id").agg(
        *(F.min(name).alias(name) for name in RUN_COLUMNS),
        first_success_time(policy.GOLD_TASK).alias("gold_ready_at"),
        *measures,
    )


def with_freshness(df: DataFrame) -> DataFrame:
    """Add the gold deadline, `ok` and `lag_minutes` to rows with data_date and gold_ready_at."""
    late_micros = times.clamp_non_negative(
        times.micros_between(deadline("gold"), "gold_ready_at")
    )
    exact_minutes = late_micros.cast("decimal(20)") / times.MICROS_PER_MINUTE
    return df.withColumns(
        {
            "deadline_utc": deadline("gold"),
            "ok": holds(late_micros == 0),
            "lag_minutes": F.bround(exact_minutes, 1).cast("double"),
        }
    )


def gold_freshness(attempts: DataFrame) -> DataFrame:
    """Report whether each run met the gold deadline and whether a miss counts as an SLA breach."""
    return with_freshness(runs(attempts)).select(
        "run_id",
        "source_name",
        "data_date",
        "deadline_utc",
        "gold_ready_at",
        "ok",
        "lag_minutes",
        is_scheduled().alias("counted"),
    )


def check_layer_deadlines(attempts: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Check scheduled runs against the bronze and silver deadlines. Bronze needs every entity."""
    landing_times = [
        first_success_time(policy.LANDING_TASK.format(entity=e.name)) for e in entities
    ]
    all_landed = all_of(landed_at.isNotNull() for landed_at in landing_times)
    ready_times = {
        "bronze": F.when(all_landed, F.array_max(F.array(*landing_times))),
        "silver": first_success_time(policy.SILVER_TASK),
    }
    scheduled_runs = runs(
        attempts, *(ts.alias(layer) for layer, ts in ready_times.items())
    ).filter(is_scheduled())
    layer_structs = (
        F.struct(F.lit(layer), deadline(layer), F.col(layer).alias("ready_at"))
        for layer in ready_times
    )
    exploded_layers = F.inline(F.array(*layer_structs)).alias(
        "layer", "deadline_utc", "ready_at"
    )
    late_minutes = times.clamp_non_negative(
        times.minutes_between("deadline_utc", "ready_at")
    )
    return scheduled_runs.select("run_id", "source_name", exploded_layers).select(
        "run_id",
        "layer",
        "source_name",
        "deadline_utc",
        "ready_at",
        holds(late_minutes == 0).alias("ok"),
        late_minutes.alias("late_minutes"),
    )


def check_stage_budgets(attempts: DataFrame) -> DataFrame:
    """Compare each task's elapsed time with its budget, from both run start and task start."""
    tasks = attempts.groupBy("run_id", "task_id").agg(
        F.count("started_at").alias("tries"),
        F.min("started_at").alias("began"),
        F.max("ended_at").alias("ended"),
    )
    budget = budget_minutes(F.col("task_id"))
    run_elapsed = times.minutes_between("run_started_at", "ended")
    task_elapsed = times.minutes_between("began", "ended")
    return lookup_join(tasks, runs(attempts), "run_id", "inner").select(
        "run_id",
        "task_id",
        budget.alias("budget_minutes"),
        "tries",
        run_elapsed.alias("elapsed_minutes"),
        times.clamp_non_negative(run_elapsed - budget).alias("overrun_minutes"),
        task_elapsed.alias("own_minutes"),
        times.clamp_non_negative(task_elapsed - budget).alias("own_overrun_minutes"),
    )


def build_retry_report(attempts: DataFrame) -> DataFrame:
    """Summarize retry counts, outcomes and time lost per task and month.

    `minutes_lost` is measured from a task's first start to the start of its successful attempt.
    """
    state = F.col("task_state")
    success_started_at = F.min(F.when(state == "success", F.col("started_at")))
    tasks = (
        attempts.filter(F.col("try_number") > 0)
        .groupBy("run_id", "task_id")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(state == "failed").alias("failures"),
            (F.count_if(state == "success") > 0).alias("succeeded"),
            times.minutes_between(F.min("started_at"), success_started_at).alias(
                "delay"
            ),
        )
    )
    return (
        lookup_join(tasks, runs(attempts), "run_id", "inner")
        .groupBy("task_id", times.trunc_to_month("data_date").alias("report_month"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("tries") > 1).alias("retried_runs"),
            F.count_if((F.col("failures") > 0) & F.col("succeeded")).alias(
                "recovered_runs"
            ),
            F.count_if(~F.col("succeeded")).alias("failed_runs"),
            F.sum("failures").alias("failed_tries"),
            F.max("tries").alias("most_tries"),
            F.zeroifnull(F.sum("delay")).alias("minutes_lost"),
        )
    )


def build_monthly_report(attempts: DataFrame) -> DataFrame:
    """Report monthly success and freshness rates per source, with the prior month's success rate."""
    scheduled = is_scheduled()
    succeeded = F.col("gold_ready_at").isNotNull()
    turnaround = times.hours_between("run_started_at", "gold_ready_at")
    is_slow_backfill = (F.col("run_type") == "backfill") & ~holds(
        turnaround <= policy.BACKFILL_HOURS
    )
    scheduled_count = F.count_if(scheduled)
    success_count = F.count_if(scheduled & succeeded)
    fresh_count = F.count_if(scheduled & F.col("ok"))
    monthly_metrics = (
        with_freshness(runs(attempts))
        .groupBy("source_name", times.trunc_to_month("data_date").alias("report_month"))
        .agg(
            scheduled_count.alias("scheduled_runs"),
            F.count_if(~scheduled).alias("other_runs"),
            success_count.alias("successful_runs"),
            fresh_count.alias("fresh_runs"),
            F.try_divide(success_count, scheduled_count).alias("success_rate"),
            F.try_divide(fresh_count, scheduled_count).alias("freshness_rate"),
            F.count_if(is_slow_backfill).alias("slow_backfills"),
        )
    )
    source_window = Window.partitionBy("source_name").orderBy("report_month")
    has_prior_month = F.lag("report_month").over(source_window) == F.add_months(
        "report_month", -1
    )
    return monthly_metrics.select(
        *monthly_metrics.columns[:-1],
        (F.col("success_rate") >= policy.SUCCESS_RATE_TARGET).alias("target_met"),
        F.when(has_prior_month, F.lag("success_rate").over(source_window)).alias(
            "previous_success_rate"
        ),
        "slow_backfills",
    )


def compute_arrival_to_gold_latency(
    manifests: DataFrame, load_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each batch's latency from first arrival to gold, or to `as_of` if not yet loaded."""
    as_of_time = times.timestamp_literal(as_of)
    loaded_batches = marks.loaded(load_log.filter(F.col("updated_at") <= as_of_time))
    end_time = F.coalesce("loaded_at", as_of_time)
    lag_minutes = times.clamp_non_negative(
        times.minutes_between("first_arrived_at", end_time)
    )
    is_loaded = F.col("loaded_at").isNotNull()
    within_sla = lag_minutes <= 60 * policy.GOLD_LAG_HOURS
    status = (
        F.when(is_loaded & within_sla, "met")
        .when(is_loaded, "late")
        .when(within_sla, "pending")
    )
    return manifests.join(loaded_batches, marks.BATCH_KEY, "left").select(
        *marks.BATCH_KEY,
        "source_name",
        "first_arrived_at",
        "loaded_at",
        lag_minutes.alias("lag_minutes"),
        status.otherwise("overdue").alias("status"),
    )


def compute_order_to_gold_latency(
    raw_orders: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Summarize latency from order placement to first availability in gold, per order day."""
    loaded_batches = marks.get_loaded_batch_ids(load_log, ORDERS.name)
    hot_batch_ids = find_frequent_values(raw_orders, ["batch_id"])["batch_id"]
    valid_orders = get_valid_rows(raw_orders, ORDERS)
    with_load_time = lookup_join(
        valid_orders,
        loaded_batches,
        "batch_id",
        hot=hot_batch_ids,
        spread_by="order_id",
    )
    orders = get_latest_rows(
        with_load_time.drop("order_customer_id", "order_status"),
        ORDERS,
        measures=[F.min("loaded_at").alias("visible_at")],
    )
    lag_hours = times.clamp_non_negative(
        times.hours_between("order_date", "visible_at")
    )
    within_sla_count = F.count_if(lag_hours <= policy.GOLD_LAG_HOURS)
    return orders.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count("*").alias("orders"),
        F.count("visible_at").alias("visible_orders"),
        within_sla_count.alias("within_target"),
        (within_sla_count / F.count("*")).alias("attainment"),
        F.avg(lag_hours).alias("mean_lag_hours"),
        F.max(lag_hours).alias("max_lag_hours"),
    )
