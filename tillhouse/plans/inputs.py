"""Input tables and shared derived views for the named queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDER_ITEMS, ORDERS, RETAIL, Entity
from tillhouse.operators import conform, sales, versions
from tillhouse.operators.joins import HotKeys, find_hot_foreign_keys
from tillhouse.operators.manifests import get_latest_manifests
from tillhouse.session import configure_session, map_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize


def is_database_batch() -> Column:
    """Match batches from the retailer's internal databases, whose rows are in the raw tables."""
    return F.col("source_name").startswith("db-")


def is_supplier_batch() -> Column:
    """Match supplier batches, whose rows are in the landed files."""
    return F.col("source_name").startswith("sftp-")


class InputTables:
    """Provides access to the tables in `data_dir`, opening each at most once."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = configure_session(spark)
        self._data_dir = str(data_dir)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._data_dir, name)
        return self._tables[name]

    def manifests(self) -> DataFrame:
        """Return the latest manifest for each batch."""
        return get_latest_manifests(self.table("batch_manifests"))

    def raw(self, entity: Entity) -> DataFrame:
        return self.table(f"raw_{entity.name}")

    def all_raw(self, entities: Sequence[Entity] = RETAIL) -> dict[Entity, DataFrame]:
        return dict(zip(entities, map_concurrently(self._spark, entities, self.raw)))

    def sound(self, entity: Entity) -> DataFrame:
        """Return all valid, typed row versions. The latest per key is the same as in silver."""
        return conform.get_valid_rows(self.raw(entity), entity)

    def silver(self, entity: Entity, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the rows silver would contain after processing all raw rows."""
        return versions.silver_rows(self.raw(entity), entity, columns)

    def all_silver(self) -> dict[Entity, DataFrame]:
        return {entity: self.silver(entity) for entity in self.all_raw()}

    def stored_silver(
        self, columns: Callable[[Entity], Sequence[str]] | None = None
    ) -> dict[Entity, DataFrame]:
        """Return `all_silver` materialized for reuse, with at least each entity's `columns`."""

        def materialize_silver(entity: Entity) -> DataFrame:
            required_columns = columns(entity) if columns else None
            return materialize(
                versions.silver_rows(
                    self.raw(entity), entity, required_columns, by_date=True
                )
            )

        return dict(
            zip(RETAIL, map_concurrently(self._spark, RETAIL, materialize_silver))
        )

    def current(
        self, entity: Entity, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows gold would contain after loading all of silver."""
        return versions.get_current_rows(self.raw(entity), entity, columns)

    def all_current(
        self, entities: Sequence[Entity] = RETAIL
    ) -> dict[Entity, DataFrame]:
        return {entity: self.current(entity) for entity in self.all_raw(entities)}

    def order_totals(self) -> DataFrame:
        items = self.current(ORDER_ITEMS, ["order_item_subtotal"])
        return sales.order_totals(self.current(ORDERS), items)

    def sold_lines(self, hot_keys: HotKeys | None = None) -> DataFrame:
        hot_keys = self.hot_keys(ORDER_ITEMS) if hot_keys is None else hot_keys
        return sales.sold_lines(
            self.current(ORDERS), self.current(ORDER_ITEMS), hot_keys
        )

    def hot_keys(self, *entities: Entity) -> HotKeys:
        """Find skewed foreign key values. Raw rows suffice, so no deduplication is needed."""
        return find_hot_foreign_keys(self.all_raw(entities))
