"""The batch registry: an append-only log of status events, aggregated into batch state on read.

Events are immutable, so a late or duplicate event cannot move a batch to an earlier stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators import marks
from tillhouse.policy import STAGES, VALIDATOR_STATUSES
from tillhouse.storage.published import PublishedTable

STATUS_SCHEMA = (
    "batch_id string, entity string, stage string, detail string, updated_at timestamp"
)


class BatchRegistry:
    """Status events stored in `table`, unioned on read with the external `earlier_marks` log."""

    def __init__(
        self, table: PublishedTable, earlier_marks: DataFrame | None = None
    ) -> None:
        self.table = table
        self._earlier_marks = earlier_marks

    def log(self) -> DataFrame:
        log_df = self.table.read()
        return (
            log_df
            if self._earlier_marks is None
            else log_df.unionByName(self._earlier_marks)
        )

    def state(self) -> DataFrame:
        return marks.get_batch_state(self.log())

    def mark(
        self, batches_df: DataFrame, stage: str, detail_columns: Sequence[str] = ()
    ) -> None:
        """Record that batches (batch_id, entity) reached `stage`, with `detail_columns` as JSON."""
        if stage not in STAGES + VALIDATOR_STATUSES:
            raise ValueError(
                f"{stage!r} is none of {', '.join(STAGES + VALIDATOR_STATUSES)}"
            )
        self._append(batches_df, F.lit(stage), detail_columns)

    def mark_verdicts(self, results_df: DataFrame) -> None:
        """Record arrival validation results as VALIDATED or QUARANTINED in a single commit."""
        stage = F.when(F.col("ok"), "VALIDATED").otherwise("QUARANTINED")
        self._append(results_df, stage, ["row_count", "reason"])

    def with_next_stage(self, batches_df: DataFrame) -> DataFrame:
        """Add each batch's next stage, aggregating only these batches' events, not the full log."""
        return marks.with_next_stage(
            batches_df, self.log().join(batches_df, marks.BATCH_KEY, "left_semi")
        )

    def get(self, batch_id: str, entity: str) -> Row | None:
        """Return the state of a batch, or None if it has not reached any stage."""
        predicate = (F.col("batch_id") == batch_id) & (F.col("entity") == entity)
        return self.state().filter(predicate).first()

    def is_done(self, batch_id: str, entity: str, stage: str) -> bool:
        """Return whether the batch is at or past `stage`; False for an unknown batch."""
        target_index = STAGES.index(stage)
        state = self.get(batch_id, entity)
        return state is not None and state.stage_index >= target_index

    def open_batch(self, entity: str) -> Row | None:
        """Return the entity's most recently updated open batch, if any."""
        open_batches_df = self.state().filter(
            F.col("is_open") & (F.col("entity") == entity)
        )
        return open_batches_df.orderBy(F.desc("updated_at"), F.desc("batch_id")).first()

    def _append(
        self, batches_df: DataFrame, stage: Column, detail_columns: Sequence[str]
    ) -> None:
        self.table.append(
            batches_df.select(
                *marks.BATCH_KEY,
                stage.alias("stage"),
                F.to_json(F.struct(*detail_columns)).alias("detail"),
                F.current_timestamp().alias("updated_at"),
            )
        )
