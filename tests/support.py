"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from hashlib import md5
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.entities import BATCH_FIELDS, Entity
from tillhouse.sources.tables import DECLARED_SCHEMAS

Record = dict[str, Any]


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, matching the output of `records`."""
    return datetime.fromisoformat(text)


def make_arrow_table(
    schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Omitted columns are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_schema(entity: Entity) -> StructType:
    """Build the raw schema: bigint IDs as longs, other fields as strings, then batch columns."""
    entity_fields = [
        StructField(field.name, LongType() if field.type == "bigint" else StringType())
        for field in entity.fields
    ]
    return StructType([*entity_fields, *BATCH_FIELDS])


def make_raw_df(
    spark: SparkSession, entity: Entity, rows: Iterable[Sequence]
) -> DataFrame:
    return make_df(spark, make_raw_schema(entity), rows)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def make_objects_df(
    spark: SparkSession, bodies: Mapping[str, str], modified_at: str
) -> DataFrame:
    rows = ((key, at(modified_at), body) for key, body in bodies.items())
    return make_df(spark, DECLARED_SCHEMAS["landed_files"], rows)


def claim(key: str, body: str) -> Record:
    """Build a manifest entry with the file's correct size and checksum."""
    content = body.encode()
    return {
        "object_key": key,
        "byte_count": len(content),
        "checksum": md5(content).hexdigest(),
    }


def write_exports(root: Path, files: Mapping[str, str], encoding: str = "utf-8") -> str:
    """Write each export as a single part file in its SOURCE/ENTITY folder."""
    for folder, text in files.items():
        (root / folder).mkdir(parents=True, exist_ok=True)
        (root / folder / "part-00000").write_bytes(text.encode(encoding))
    return str(root)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(result: DataFrame | pa.Table) -> list[Record]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Nulls sort first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or ["*"]))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def run_sql(statement: str, data_dir: str | Path) -> list[Record]:
    """Run DuckDB SQL with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return records(conn.sql(statement).to_arrow_table())


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Sequence[Record], expected: Sequence[Record], may_be_empty: bool = False
) -> None:
    """Assert rows match as multisets on the expected columns, tolerating float rounding error."""
    assert expected or may_be_empty, "comparing no rows proves nothing"
    columns = list(expected[0]) if expected else []

    def sort_rows(rows: Sequence[Record]) -> list[list]:
        def sort_key(row: list) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [value for value in row if isinstance(value, float)]

        return sorted(([row[name] for name in columns] for row in rows), key=sort_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
