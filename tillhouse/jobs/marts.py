"""Build the reporting marts used by dashboards, reading only from the gold layer."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.entities import (
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillhouse.jobs.gold import GoldTable
from tillhouse.operators import customers, products, sales
from tillhouse.operators.joins import HotKeys, find_hot_foreign_keys
from tillhouse.session import map_concurrently
from tillhouse.storage.lake import Lake


class GoldSnapshot:
    """A snapshot of the gold retail tables, taken at construction to keep all marts consistent."""

    def __init__(self, lake: Lake, as_of: date) -> None:
        self.as_of = as_of
        (
            self.orders,
            self.items,
            self.customers,
            self.products,
            categories,
            departments,
        ) = (
            GoldTable(lake, entity).read()
            for entity in (
                ORDERS,
                ORDER_ITEMS,
                CUSTOMERS,
                PRODUCTS,
                CATEGORIES,
                DEPARTMENTS,
            )
        )
        self.tree = sales.build_product_hierarchy(
            self.products, categories, departments
        )
        self.totals = sales.order_totals(self.orders, self.items)

    @cached_property
    def hot(self) -> HotKeys:
        return find_hot_foreign_keys({ORDERS: self.orders, ORDER_ITEMS: self.items})

    def lines(self) -> DataFrame:
        return sales.sold_lines(self.orders, self.items, self.hot)


def _build_customer_segments(gold: GoldSnapshot) -> DataFrame:
    profiles = customers.purchase_profiles(gold.totals, gold.as_of)
    return customers.segments(profiles.join(gold.customers, "customer_id", "left_semi"))


def _build_product_movement(gold: GoldSnapshot) -> DataFrame:
    return products.product_movement(
        gold.lines(), gold.products, gold.as_of - timedelta(days=1)
    )


def _build_category_movement(gold: GoldSnapshot) -> DataFrame:
    return products.category_movement(gold.orders, gold.items, gold.tree, gold.hot)


MARTS: dict[str, Callable[[GoldSnapshot], DataFrame]] = {
    "sales_fact": lambda gold: sales.sales_fact(
        gold.lines(), gold.customers, gold.tree, gold.hot
    ),
    "daily_sales": lambda gold: sales.daily_sales(gold.totals),
    "billing_findings": lambda gold: sales.billing_findings(gold.orders, gold.items),
    "acquisition_cohorts": lambda gold: customers.acquisition_cohorts(gold.totals),
    "repeat_purchases": lambda gold: customers.repeat_purchases(
        gold.totals, gold.customers
    ),
    "customer_segments": _build_customer_segments,
    "product_movement": _build_product_movement,
    "category_movement": _build_category_movement,
}
LAYOUTS = {"sales_fact": {"partition_by": ["order_day"]}}


def publish(
    lake: Lake, as_of: date, names: Collection[str] = tuple(MARTS)
) -> dict[str, DataFrame]:
    """Overwrite each named table under `marts/` and return the stored tables by name."""
    gold = GoldSnapshot(lake, as_of)

    def write_mart(name: str) -> DataFrame:
        return lake.store(f"marts/{name}", MARTS[name](gold), **LAYOUTS.get(name, {}))

    return dict(zip(names, map_concurrently(lake.spark, names, write_mart)))
