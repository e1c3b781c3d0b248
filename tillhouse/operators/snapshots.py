"""Change data capture (CDC) from consecutive full snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.logic import holds, names_where


def diff_snapshots(silver: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys added, changed and removed between consecutive non-empty snapshots.

    A key has one silver row per ingest date, so its window partition is bounded by the number
    of dates. The same bound applies to the list of snapshot dates, which is broadcast.
    """
    dates = silver.agg(F.sort_array(F.collect_set("ingest_date")).alias("dates"))
    adjacent_dates = dates.select(
        "dates", F.posexplode("dates").alias("place", "ingest_date")
    ).select(
        "ingest_date",
        F.get("dates", F.col("place") - 1).alias("date_before"),
        F.get("dates", F.col("place") + 1).alias("date_after"),
    )
    history_window = Window.partitionBy(*entity.key).orderBy("ingest_date")
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.lag(name).over(history_window))
        for name in entity.columns
        if name not in entity.key
    }
    row_diffs = silver.select(
        *entity.key,
        "ingest_date",
        F.lag("ingest_date").over(history_window).alias("seen_before"),
        F.lead("ingest_date").over(history_window).alias("seen_after"),
        names_where(change_flags).alias("differences"),
    ).join(F.broadcast(adjacent_dates), "ingest_date")

    def build_change(
        change_type: str, date_col: str, prev_date_col: str, columns: Column
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("ingest_date"),
            *entity.key,
            F.col(prev_date_col).alias("previous_date"),
            F.lit(change_type).alias("change"),
            columns.alias("changed_columns"),
        )

    prev_date = F.col("date_before")
    next_date = F.col("date_after")
    differences = F.col("differences")
    in_prev = holds(F.col("seen_before") == prev_date)
    in_next = holds(F.col("seen_after") == next_date)
    empty_array = F.array().cast("array<string>")
    added = build_change("added", "ingest_date", "date_before", empty_array)
    changed = build_change("changed", "ingest_date", "date_before", differences)
    removed = build_change("removed", "date_after", "ingest_date", empty_array)
    changes = F.array(
        F.when(prev_date.isNotNull() & ~in_prev, added),
        F.when(in_prev & (F.size(differences) > 0), changed),
        F.when(next_date.isNotNull() & ~in_next, removed),
    )
    return row_diffs.select(F.inline(F.array_compact(changes)))
