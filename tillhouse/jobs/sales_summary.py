"""A materialized sales summary by day and status, refreshed incrementally from new raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDER_ITEMS, ORDERS
from tillhouse.functions.logic import any_of
from tillhouse.functions.times import on_dates
from tillhouse.operators import sales
from tillhouse.operators.conform import get_valid_rows
from tillhouse.operators.frames import collect_partition_values
from tillhouse.session import run_concurrently
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.published import Snapshot
from tillhouse.storage.scratch import ScratchDirectory

TABLE_PREFIX = "marts/sales_summary"
SUMMARY_SCHEMA = (
    "order_day date, order_status string, orders bigint, sold_orders bigint, "
    "line_count bigint, units bigint, revenue double"
)


class SalesSummary:
    """Maintains the summary table and the current orders and items it is derived from.

    Items that arrive before their order are retained, and are counted once the order arrives.
    """

    def __init__(self, lake: Lake) -> None:
        self._spark = lake.spark
        self._orders = KeyedTable(lake, TABLE_PREFIX, ORDERS)
        self._items = KeyedTable(lake, TABLE_PREFIX, ORDER_ITEMS)
        self.table = lake.table(
            f"{TABLE_PREFIX}/days",
            partition_by=["order_day"],
            schema=SUMMARY_SCHEMA,
            summary=True,
        )

    def refresh(self, raw_orders: DataFrame, raw_items: DataFrame) -> None:
        """Upsert raw rows, which may arrive out of order, and rewrite the affected partitions."""
        orders = get_valid_rows(raw_orders, ORDERS)
        items = get_valid_rows(raw_items, ORDER_ITEMS)
        if self._orders.table.is_empty() and self._items.table.is_empty():
            self._build(orders, items)
        else:
            self._update(orders, items)

    def _build(self, orders: DataFrame, items: DataFrame) -> None:
        orders_snapshot, items_snapshot = run_concurrently(
            self._spark,
            lambda: self._orders.prepare_rebuild(orders),
            lambda: self._items.prepare_rebuild(items),
        )
        self._publish(orders_snapshot, items_snapshot)

    def _update(self, orders: DataFrame, items: DataFrame) -> None:
        with ScratchDirectory(self._spark) as scratch:
            changed_orders, changed_items = run_concurrently(
                self._spark,
                lambda: scratch.keep(self._orders.changes(orders)),
                lambda: scratch.keep(self._items.changes(items)),
            )
            orders_snapshot, items_snapshot, days = run_concurrently(
                self._spark,
                lambda: self._orders.prepare_upsert(changed_orders),
                lambda: self._items.prepare_upsert(changed_items),
                lambda: self._affected_days(changed_orders, changed_items),
            )
        self._publish(orders_snapshot, items_snapshot, days)

    def _affected_days(
        self, changed_orders: DataFrame, changed_items: DataFrame
    ) -> list[date]:
        """Return the old and new order dates of changed orders and of changed items."""
        parent_ids = _select_new_and_old_values(
            changed_items, "order_item_order_id"
        ).toDF("order_id")
        candidate_orders = _filter_by_order_id_ranges(
            self._orders.read(), "order_id", parent_ids
        )
        parent_dates = candidate_orders.join(
            parent_ids.distinct(), "order_id", "left_semi"
        ).select("order_date")
        order_dates = parent_dates.union(
            _select_new_and_old_values(changed_orders, "order_date")
        )
        return collect_partition_values(order_dates, F.to_date("order_date"))

    def _publish(
        self,
        orders_snapshot: Snapshot,
        items_snapshot: Snapshot,
        days: Sequence[date] | None = None,
    ) -> None:
        """Publish the summary first, then the underlying orders and items.

        If a refresh fails in between, a retry still detects every day that a row moved out of.
        """
        orders = self._orders.read(orders_snapshot)
        items = self._items.read(items_snapshot)
        if days is not None:
            orders = orders.filter(on_dates("order_date", days))
            items = _filter_by_order_id_ranges(items, "order_item_order_id", orders)
        self.table.replace(
            sales.summarize_by_status(sales.order_totals(orders, items)), days
        )
        self._orders.publish(orders_snapshot)
        self._items.publish(items_snapshot)


def _select_new_and_old_values(changes: DataFrame, column: str) -> DataFrame:
    return changes.select(F.explode(F.array(column, f"former.{column}")).alias(column))


def _filter_by_order_id_ranges(
    df: DataFrame, column: str, orders: DataFrame
) -> DataFrame:
    """Filter to the ID ranges of `orders`. The predicates are pushed down for file skipping.

    IDs are bucketed by the log2 of their distance from the maximum ID. This gives at most 65
    ranges, and a single correction to an old order only adds its own narrow range.
    """
    max_id = orders.agg(F.max("order_id")).scalar().cast("double")
    bucketed_ids = orders.select(
        "order_id", F.floor(F.log2(max_id - F.col("order_id") + 1)).alias("age")
    )
    ranges = (
        bucketed_ids.dropna()
        .groupBy("age")
        .agg(F.min("order_id"), F.max("order_id"))
        .collect()
    )
    return df.filter(
        any_of(F.col(column).between(low, high) for _, low, high in ranges)
    )
