"""Entity definitions: the source table metadata shared by every pipeline stage.

To add a table, define an `Entity` here or in a file read by `load_entities`. Ingestion,
cleaning, the quality gate and the gold load need no other configuration.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NAME = re.compile("[A-Za-z][A-Za-z0-9_]{0,127}")

# Maps declared column types to the Spark types they are stored as.
SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": DoubleType(),
    "timestamp": TimestampType(),
}

# Allowed type widenings, as (source type, target type) pairs.
TYPE_WIDENINGS = (("int", "bigint"), ("int", "float"), ("bigint", "float"))

# Metadata columns on every row from bronze to gold, used for lineage and version ordering.
BATCH_FIELDS = (
    StructField("batch_id", StringType()),
    StructField("ingest_date", DateType()),
    StructField("arrived_at", TimestampType()),
)
BATCH_COLUMNS = tuple(field.name for field in BATCH_FIELDS)


@dataclass(frozen=True)
class Field:
    """A column definition for an entity.

    Attributes:
        required: whether rows missing this value are rejected.
        personal: whether the column is PII. Only its SHA-256 hash is stored downstream of bronze.
        max_bytes: the maximum length of the warehouse column, in bytes.
        parent: the entity that this column references as a foreign key.
        gated: whether an orphaned foreign key blocks the gold load instead of only being reported.
    """

    name: str
    type: str = "string"
    required: bool = False
    personal: bool = False
    max_bytes: int | None = None
    parent: str | None = None
    gated: bool = False

    def __post_init__(self) -> None:
        if self.type not in SPARK_TYPES:
            raise ValueError(
                f"{self.name}: type must be one of {', '.join(SPARK_TYPES)}"
            )
        if self.personal and self.type != "string":
            raise ValueError(
                f"{self.name}: a personal column is hashed, so it must be a string"
            )


@dataclass(frozen=True)
class Entity:
    """A source table definition with its extraction and storage settings.

    Attributes:
        key: the business key columns.
        event_time: the timestamp column used for extraction windows and freshness checks.
        lookback_days: the number of days before the watermark to scan for late-arriving rows.
        windowed_by: for a child table with no event time, the foreign key to the parent whose
            extraction window it uses.
        delimiter, encoding, header: the format of the export files.
        location: the path of the export files within a source folder; defaults to the entity name.
        bucket_by, sort_by: the join and filter columns used to bucket and sort reporting tables.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    event_time: str | None = None
    lookback_days: int = 0
    windowed_by: str | None = None
    delimiter: str = ","
    encoding: str = "utf-8"
    header: bool = False
    location: str | None = None
    bucket_by: str | None = None
    sort_by: str | None = None

    def __post_init__(self) -> None:
        if invalid := [
            name for name in (self.name, *self.columns) if not NAME.fullmatch(name)
        ]:
            raise ValueError(f"{invalid} cannot be used as a folder or column name")
        referenced = {
            *self.key,
            self.event_time,
            self.windowed_by,
            self.bucket_by,
            self.sort_by,
        }
        if unknown := referenced - {None, *self.columns}:
            raise ValueError(f"{self.name}: unknown columns {sorted(unknown)}")
        if not self.key or not all(self.field(name).required for name in self.key):
            raise ValueError(
                f"{self.name}: the key must be one or more required columns"
            )
        if any(self.field(name).personal for name in self.key):
            raise ValueError(
                f"{self.name}: a key appears in reports, so it cannot be personal"
            )
        if self.windowed_by and not self.field(self.windowed_by).parent:
            raise ValueError(f"{self.name}: {self.windowed_by} names no parent entity")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def links(self) -> list[Field]:
        """The foreign key fields."""
        return [field for field in self.fields if field.parent]

    @property
    def masked(self) -> list[str]:
        """The names of the PII columns, which are hashed downstream of bronze."""
        return [field.name for field in self.fields if field.personal]

    @property
    def is_personal(self) -> bool:
        return any(field.personal for field in self.fields)

    @property
    def load_type(self) -> str:
        return "incremental" if self.event_time or self.windowed_by else "full_snapshot"

    @property
    def schema(self) -> StructType:
        """The Spark schema: the entity's columns followed by the batch metadata columns."""
        data_fields = [
            StructField(field.name, SPARK_TYPES[field.type]) for field in self.fields
        ]
        return StructType([*data_fields, *BATCH_FIELDS])

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def window_parent(self, candidates: Iterable[Entity]) -> Entity:
        """Return the parent in `candidates` whose extraction window this entity uses."""
        name = self.field(self.windowed_by).parent
        if parent := index_by_name(candidates).get(name):
            return parent
        raise ValueError(
            f"{self.name} is extracted by the window of {name}, which must come first"
        )

    def extended(self, *new_fields: Field) -> Entity:
        """Return a copy of this entity with new source columns appended."""
        return replace(self, fields=(*self.fields, *new_fields))


# The retail data model: column names, order, types and warehouse length limits.
DEPARTMENTS = Entity(
    "departments",
    key=("department_id",),
    fields=(
        Field("department_id", "bigint", required=True),
        Field("department_name", required=True, max_bytes=256),
    ),
)
CATEGORIES = Entity(
    "categories",
    key=("category_id",),
    fields=(
        Field("category_id", "bigint", required=True),
        Field("category_department_id", "bigint", required=True, parent="departments"),
        Field("category_name", required=True, max_bytes=256),
    ),
)
CUSTOMERS = Entity(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", "bigint", required=True),
        Field("customer_fname", required=True, max_bytes=64),
        Field("customer_lname", required=True, max_bytes=64),
        Field("customer_email", required=True, personal=True),
        Field("customer_password", personal=True),
        Field("customer_street", max_bytes=256),
        Field("customer_city", max_bytes=64),
        Field("customer_state", max_bytes=8),
        Field("customer_zipcode", max_bytes=16),
    ),
    bucket_by="customer_id",
    sort_by="customer_id",
)
PRODUCTS = Entity(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", "bigint", required=True),
        Field("product_category_id", "bigint", required=True, parent="categories"),
        Field("product_name", required=True, max_bytes=512),
        Field("product_description", max_bytes=65535),
        Field("product_price", "float"),
        Field("product_image", max_bytes=65535),
    ),
    bucket_by="product_id",
    sort_by="product_id",
)
ORDERS = Entity(
    "orders",
    key=("order_id",),
    fields=(
        Field("order_id", "bigint", required=True),
        Field("order_date", "timestamp", required=True),
        Field(
            "order_customer_id", "bigint", required=True, parent="customers", gated=True
        ),
        Field("order_status", required=True, max_bytes=64),
    ),
    event_time="order_date",
    lookback_days=1,
    bucket_by="order_customer_id",
    sort_by="order_date",
)
ORDER_ITEMS = Entity(
    "order_items",
    key=("order_item_id",),
    fields=(
        Field("order_item_id", "bigint", required=True),
        Field("order_item_order_id", "bigint", required=True, parent="orders"),
        Field("order_item_product_id", "bigint", required=True, parent="products"),
        Field("order_item_quantity", "int", required=True),
        Field("order_item_subtotal", "float", required=True),
        Field("order_item_product_price", "float"),
    ),
    windowed_by="order_item_order_id",
    bucket_by="order_item_order_id",
    sort_by="order_item_order_id",
)
RETAIL = (DEPARTMENTS, CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# An optional column that some suppliers add to their product feeds.
PRODUCT_BRAND = Field("product_brand")


def index_by_name(entities: Iterable[Entity]) -> dict[str, Entity]:
    return {entity.name: entity for entity in entities}


def load_entities(path: str | Path) -> tuple[Entity, ...]:
    """Load entity definitions from a TOML file.

    The `entities` table maps entity names to `Entity` attributes. Attributes under
    `defaults` apply to every entity that doesn't override them.
    """
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    entities = []
    for name, overrides in config["entities"].items():
        settings = config.get("defaults", {}) | overrides
        settings["key"] = tuple(settings["key"])
        settings["fields"] = tuple(Field(**field) for field in settings["fields"])
        entities.append(Entity(name, **settings))
    return tuple(entities)
