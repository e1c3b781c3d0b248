"""Batch state derived from the registry's checkpoint log.

Log entries (marks) can be duplicated and arrive out of order. A batch reaches a stage at its
earliest entry for that exact stage, so every query is an aggregation and needs no ordered replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.documents import parse_json_object
from tillhouse.functions.logic import holds, names_where, translate
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import exact_percentile, rank_values
from tillhouse.policy import RUN_BUDGET_MINUTES, STAGES, VALIDATOR_STATUSES

BATCH_KEY = ["batch_id", "entity"]
LAST_STAGE_INDEX = len(STAGES) - 1


def _stage_index() -> Column:
    return translate(
        F.col("stage"), {stage: index for index, stage in enumerate(STAGES)}
    )


def _stage_names() -> Column:
    return F.lit(list(STAGES))


def _stage_timestamp_name(stage: str) -> str:
    return f"{stage.lower()}_at"


def aggregate_batch_progress(checkpoint_log: DataFrame) -> DataFrame:
    """Aggregate the log into one progress row per batch. Also supports streaming DataFrames.

    `landed_at` to `loaded_at` record when each stage was reached; `stage_index` is the highest.
    """
    stage = F.col("stage")
    updated_at = F.col("updated_at")
    return checkpoint_log.groupBy(*BATCH_KEY).agg(
        *(
            F.min(F.when(stage == name, updated_at)).alias(_stage_timestamp_name(name))
            for name in STAGES
        ),
        F.max(_stage_index()).alias("stage_index"),
        F.bool_or(stage == "QUARANTINED").alias("quarantined"),
        F.max(updated_at).alias("last_marked_at"),
        F.count("*").alias("marks"),
        F.count_if(stage == "LANDED").alias("landings"),
        F.count_if(stage.isin(*STAGES)).alias("stage_marks"),
        F.count_if(stage.isin(*VALIDATOR_STATUSES)).alias("validator_marks"),
    )


def with_next_stage(batches: DataFrame, checkpoint_log: DataFrame) -> DataFrame:
    """Return the batches that are neither loaded nor quarantined, with their `next_stage`."""
    stage_position = F.array_position(
        F.lit([*STAGES, "QUARANTINED"]), F.col("stage")
    ).cast("int")
    progress = checkpoint_log.groupBy(*BATCH_KEY).agg(
        F.max(stage_position).alias("done")
    )
    next_stage = F.get(_stage_names(), F.zeroifnull("done")).alias("next_stage")
    joined = batches.join(progress, BATCH_KEY, "left").select(
        *batches.columns, next_stage
    )
    return joined.dropna(subset="next_stage")


def loaded(checkpoint_log: DataFrame) -> DataFrame:
    """Return the batches loaded into gold, with their `loaded_at`."""
    loads = checkpoint_log.filter(F.col("stage") == "LOADED")
    return loads.groupBy(*BATCH_KEY).agg(F.min("updated_at").alias("loaded_at"))


def get_loaded_batch_ids(checkpoint_log: DataFrame, entity: str) -> DataFrame:
    """Return the `loaded` batches of one entity, keyed by batch_id only."""
    return loaded(checkpoint_log.filter(F.col("entity") == entity)).drop("entity")


def get_checked_batch_ids(checkpoint_log: DataFrame) -> DataFrame:
    """Return the batch IDs that arrival validation has already processed."""
    is_checked = F.col("stage").isin("VALIDATED", *VALIDATOR_STATUSES)
    return checkpoint_log.filter(is_checked).select("batch_id").distinct()


def get_batch_state(checkpoint_log: DataFrame) -> DataFrame:
    """Return each batch's highest stage, with the time and detail of that stage's first entry."""
    stage_index = _stage_index()
    entry = F.struct((-stage_index).alias("depth"), "updated_at", "detail")
    highest_entries = checkpoint_log.groupBy(*BATCH_KEY).agg(
        F.min(F.when(stage_index.isNotNull(), entry)).alias("mark"),
        F.bool_or(F.col("stage") == "QUARANTINED").alias("quarantined"),
    )
    highest_index = -F.col("mark.depth")
    return highest_entries.filter(F.col("mark").isNotNull()).select(
        *BATCH_KEY,
        F.get(_stage_names(), highest_index).alias("stage"),
        highest_index.alias("stage_index"),
        "mark.detail",
        "mark.updated_at",
        F.slice(_stage_names(), 1, highest_index + 1).alias("stages_done"),
        "quarantined",
        ((highest_index < LAST_STAGE_INDEX) & ~F.col("quarantined")).alias("is_open"),
    )


def build_resume_plan(manifests: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Return the last updated open batch and its remaining stages, per source and entity."""
    batches = manifests.join(batch_state.filter("is_open"), BATCH_KEY, "left")
    candidate = F.struct(
        "updated_at", "batch_id", "stage", "stage_index", "first_ingest_date"
    )
    latest_open_batches = batches.groupBy("source_name", "entity").agg(
        F.count("is_open").alias("open_batches"),
        F.max(F.when(F.col("is_open"), candidate)).alias("batch"),
    )
    completed_count = F.coalesce(F.col("batch.stage_index") + 1, F.lit(0))
    return latest_open_batches.select(
        "source_name",
        "entity",
        "open_batches",
        F.when(F.col("open_batches") > 0, "resume").otherwise("new").alias("action"),
        "batch.batch_id",
        "batch.stage",
        F.col("batch.first_ingest_date").alias("ingest_date"),
        F.slice(_stage_names(), completed_count + 1, len(STAGES)).alias(
            "remaining_stages"
        ),
    )


def get_pending_silver_batches(
    manifests: DataFrame, batch_state: DataFrame
) -> DataFrame:
    """Return the manifests of batches that passed validation but have not been transformed."""
    pending = batch_state.filter(
        F.col("is_open") & F.col("stage").isin("VALIDATED", "CRAWLED")
    )
    return manifests.join(pending, BATCH_KEY, "left_semi")


def audit_checkpoints(checkpoint_log: DataFrame) -> DataFrame:
    """Count the log entries that advanced each batch, and list the stages it bypassed.

    Only the earliest entry for a stage can be applied, and it is ignored if a higher stage was
    reached strictly before it.
    """
    stage_timestamps = [F.col(_stage_timestamp_name(stage)) for stage in STAGES]
    null_timestamp = F.lit(None).cast("timestamp")
    applied_flags = [
        holds(reached_at == F.least(*stage_timestamps[index:], null_timestamp))
        for index, reached_at in enumerate(stage_timestamps)
    ]
    applied_count = sum(flag.cast("bigint") for flag in applied_flags)
    bypassed_flags = {
        stage: ~applied_flags[index] & (F.col("stage_index") > index)
        for index, stage in enumerate(STAGES)
    }
    return aggregate_batch_progress(checkpoint_log).select(
        *BATCH_KEY,
        "marks",
        applied_count.alias("applied"),
        (F.col("stage_marks") - applied_count).alias("ignored"),
        "validator_marks",
        (F.col("marks") - F.col("stage_marks") - F.col("validator_marks")).alias(
            "refused"
        ),
        names_where(bypassed_flags).alias("bypassed"),
    )


def _get_stage_transitions(checkpoint_log: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive stages a batch reached, with the elapsed time."""
    checkpoints = F.array(
        *(
            F.struct(
                F.lit(s).alias("stage"), F.col(_stage_timestamp_name(s)).alias("at")
            )
            for s in STAGES
        )
    )
    paths = aggregate_batch_progress(checkpoint_log).select(
        "entity",
        F.filter(checkpoints, lambda checkpoint: checkpoint["at"].isNotNull()).alias(
            "path"
        ),
    )
    transitions = paths.select(
        "*", F.posexplode(F.slice("path", 2, LAST_STAGE_INDEX)).alias("position", "end")
    )
    start = F.get("path", "position")
    return transitions.select(
        "entity",
        times.trunc_to_month("end.at").alias("step_month"),
        start["stage"].alias("from_stage"),
        F.col("end.stage").alias("to_stage"),
        times.micros_between(start["at"], "end.at").alias("micros"),
    )


def compute_stage_durations(checkpoint_log: DataFrame) -> DataFrame:
    """Summarise the minutes between checkpoints by entity and month, with exact percentiles."""
    group_cols = ["entity", "step_month", "from_stage", "to_stage"]
    micros_per_minute = times.MICROS_PER_MINUTE
    ranked_durations = rank_values(
        _get_stage_transitions(checkpoint_log),
        group_cols,
        "micros",
        block_width=micros_per_minute // 60,
    )
    return ranked_durations.groupBy(*group_cols).agg(
        F.sum("ties").alias("batches"),
        (
            F.sum(F.col("micros") / micros_per_minute * F.col("ties")) / F.sum("ties")
        ).alias("mean_minutes"),
        (exact_percentile("micros", 50) / micros_per_minute).alias("p50_minutes"),
        (exact_percentile("micros", 95) / micros_per_minute).alias("p95_minutes"),
        (F.max("micros") / micros_per_minute).alias("max_minutes"),
    )


def check_quarantine_follow_up(checkpoint_log: DataFrame) -> DataFrame:
    """Check whether each quarantined batch logged a new stage entry by the next business day."""
    first_quarantines = (
        checkpoint_log.filter(F.col("stage") == "QUARANTINED")
        .groupBy(*BATCH_KEY)
        .agg(
            F.min(
                F.struct(F.col("updated_at").alias("quarantined_at"), "detail")
            ).alias("mark")
        )
        .select(*BATCH_KEY, "mark.*")
    )
    is_follow_up = F.col("stage").isin(*STAGES) & (
        F.col("updated_at") > F.col("quarantined_at")
    )
    quarantined_batches = (
        lookup_join(
            checkpoint_log.drop("detail"), first_quarantines, BATCH_KEY, "inner"
        )
        .groupBy(*first_quarantines.columns)
        .agg(F.min(F.when(is_follow_up, F.col("updated_at"))).alias("triaged_at"))
    )
    deadline = times.next_business_day("quarantined_at")
    triaged_at = F.col("triaged_at")
    status = (
        F.when(triaged_at <= deadline, "on_time")
        .when(triaged_at > deadline, "late")
        .otherwise("untriaged")
    )
    return quarantined_batches.select(
        *BATCH_KEY,
        "quarantined_at",
        parse_json_object(F.col("detail"), "reason string")["reason"].alias("reason"),
        deadline.alias("due_at"),
        "triaged_at",
        status.alias("status"),
    )


def with_budget_status(batches: DataFrame, now: Column) -> DataFrame:
    """Add `stage` and `status` to the output of `aggregate_batch_progress`.

    `status` indicates whether the batch reached gold within the run's time budget.
    """
    deadline = F.timestamp_add("MINUTE", F.lit(RUN_BUDGET_MINUTES), "landed_at")
    status = (
        F.when(F.col("loaded_at") <= deadline, "loaded")
        .when(F.col("loaded_at") > deadline, "loaded_late")
        .when(F.col("quarantined"), "quarantined")
        .when(now > deadline, "stalled")
        .otherwise("running")
    )
    return batches.withColumns(
        {"stage": F.get(_stage_names(), "stage_index"), "status": status}
    )
