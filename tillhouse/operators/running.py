"""Running totals, ranks and exact percentiles for groups that are too large for one task.

A plain window sorts a whole group in one task. Here each group is split into blocks by value
range. The window function runs within each block, and only one summary row per block goes
through the group-level window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sizing import integer_divide


def _aggregate_by_block(
    df: DataFrame,
    group_keys: Sequence[str],
    order_col: str,
    block_width: int,
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Aggregate `value_col` over preceding rows in the block, preceding blocks and the group."""
    block_keys = [*group_keys, "_block"]
    preceding = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*block_keys).orderBy(order_col).rowsBetween(*preceding)
    )
    group_window = Window.partitionBy(*group_keys)
    df = df.withColumn("_block", integer_divide(F.col(order_col), block_width))
    block_summaries = df.groupBy(*block_keys).agg(agg_func(value_col).alias(value_col))
    cumulative = block_summaries.select(
        *block_keys,
        agg_func(value_col)
        .over(group_window.orderBy("_block").rowsBetween(*preceding))
        .alias("_blocks"),
        agg_func(value_col).over(group_window).alias("_group"),
    )
    return df.withColumn("_rows", agg_func(value_col).over(block_window)).join(
        cumulative, block_keys
    )


def max_before(
    df: DataFrame,
    group_keys: Sequence[str],
    order_col: str,
    value_col: str,
    block_width: int,
) -> DataFrame:
    """Add `max_before`: the maximum `value_col` among the group's rows with a smaller `order_col`.

    `order_col` must be an integer that is unique within its group, so a block has at most
    `block_width` rows on either side of zero.
    """
    aggregated = _aggregate_by_block(
        df, group_keys, order_col, block_width, F.max, value_col
    )
    return aggregated.select(
        *df.columns, F.greatest("_rows", "_blocks").alias("max_before")
    )


def rank_values(
    df: DataFrame, group_keys: Sequence[str], value_col: str, block_width: int
) -> DataFrame:
    """Return one row of rank statistics per group and distinct integer in `value_col`.

    `ties` counts rows with that value, `below` rows with a smaller value, and `total` all rows
    in the group.
    """
    counts = df.groupBy(*group_keys, value_col).agg(F.count("*").alias("ties"))
    return _aggregate_by_block(
        counts, group_keys, value_col, block_width, F.sum, "ties"
    ).select(
        *counts.columns,
        (F.zeroifnull("_rows") + F.zeroifnull("_blocks")).alias("below"),
        F.col("_group").alias("total"),
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `rank_values` output to the nearest-rank percentile given by `percent`."""
    reaches_percentile = (F.col("below") + F.col("ties")) * 100 >= F.col(
        "total"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))
