"""Fuzzed copies of the input tables with nulls, ties, duplicates and parsing edge cases.

All values are synthetic test data, and the corruption is deliberate.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.entities import RETAIL


class TableConstraints(NamedTuple):
    """A table's non-null columns, its key columns and whether it allows exact duplicate rows."""

    filled: tuple[str, ...]
    identity: tuple[str, ...] = ()
    repeats: bool = True


TABLE_CONSTRAINTS = {
    f"raw_{entity.name}": TableConstraints(("batch_id", "ingest_date"))
    for entity in RETAIL
} | {
    "source_lines": TableConstraints(
        ("line_text",), ("source_name", "entity", "line_no"), repeats=False
    ),
    "landed_files": TableConstraints(
        ("modified_at", "body"), ("object_key",), repeats=False
    ),
    "batch_manifests": TableConstraints(
        ("entity", "source_name", "ingest_date", "s3_prefix"),
        ("batch_id", "arrived_at"),
    ),
    "registry_log": TableConstraints(("batch_id", "entity", "stage", "updated_at")),
    "task_runs": TableConstraints(
        ("source_name", "run_type", "data_date", "run_started_at"),
        ("run_id", "task_id", "try_number"),
        repeats=False,
    ),
    "api_pages": TableConstraints(
        ("pull_id", "fetched_at"), ("request_id",), repeats=False
    ),
    "sla_exclusions": TableConstraints(
        ("kind", "starts_at"), ("exclusion_id",), repeats=False
    ),
}

EDGE_CASE_NAMES = [
    "",
    " ",
    "007",
    "_x",
    "a/b",
    "..",
    "50%+1",
    "k=v",
    "[*]",
    "Ærø",
    "😀",
    "NULL",
    "x" * 300,
]
EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
EDGE_CASES_BY_TYPE = {
    "int": [
        " 3 ",
        "+3",
        "-0",
        "03",
        "2.5",
        "2147483647",
        "2147483648",
        "\t3",
        "3\n",
        "٣",
        "",
        " ",
    ],
    "float": [
        "NaN",
        "1e3",
        ".5",
        "5.",
        "1,299.00",
        "-4.25",
        "+1.50",
        "1.5f",
        "0.125",
        "2\n",
        "",
    ],
    "timestamp": [
        "2026-02-30 10:00:00",
        "2026-03-01",
        "2026-03-01T10:00:00",
        "2026-03-01 24:00:00",
        "2026-03-01 23:59:60",
        "2026-03-01 10:00:00.1234567",
        " 2026-03-01 00:00:00 ",
        "2026-03-25 00:00:00.000001",
        "2026-03-31 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59.5",
        "2999-12-31 23:59:59",
        "",
    ],
}
EDGE_CASE_LINES = [
    "",
    " ",
    ",",
    '""',
    '"",""',
    "#1,not a comment",
    "\ufeff2,byte order mark",
    '3,"say ""hi"", twice",back\\slash\\',
    "4,carriage\rreturn,\x00,\\N,NULL\r",
    "5,6,7,8,9,10,11,12,13,14",
    " +6 , 2026-03-31 00:00:00 ,7,\ttab",
]
EDGE_CASE_JSON = [
    "",
    "{}",
    " {}\n",
    "null",
    "[]",
    "[{}]",
    "{} {}",
    "{}x",
    "{'next': null}",
    '"text"',
]

EDGE_CASE_VALUES: dict[str, list] = {
    **{
        f.name: EDGE_CASES_BY_TYPE[f.type]
        for e in RETAIL
        for f in e.fields
        if f.type in EDGE_CASES_BY_TYPE
    },
    **{f.name: EXTREME_IDS for e in RETAIL for f in e.fields if f.type == "bigint"},
    "watermark_used": EDGE_CASES_BY_TYPE["timestamp"],
    "ceiling_used": EDGE_CASES_BY_TYPE["timestamp"],
    "line_text": EDGE_CASE_LINES,
    "line_no": [0, -5, 10**12],
    "body": EDGE_CASE_JSON,
    "detail": [*EDGE_CASE_JSON, '{"reason": ""}', '{"reason": "cut'],
    "row_count": [0, -1],
    "field_type": ["int", "bigint", "float", "String", ""],
    "stage": ["QUARANTINED", "COMPLETED", "LOADED", "LANDED", "loaded", ""],
    "run_type": ["manual", "backfill", "Scheduled"],
}
OPTIONAL_JSON_FIELDS = {
    "batch_id",
    "entity",
    "row_count",
    "files",
    "key",
    "bytes",
    "checksum",
} | {
    "next",
    "events",
    "event_id",
    "at",
    "kind",
    "customer_id",
}
MUTATION_RATE = 0.02


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int) -> None:
    for name, constraints in TABLE_CONSTRAINTS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = _fuzz_rows(table.to_pylist(), constraints, Random(f"{name}{seed}"))
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _fuzz_rows(
    rows: list[dict], constraints: TableConstraints, rng: Random
) -> list[dict]:
    def mutate(column: str, value: Any) -> Any:
        if rng.random() < 2 * MUTATION_RATE:
            return rng.choice(rows)[column]
        nullable = column not in constraints.filled + constraints.identity
        return _fuzz_value(column, value, nullable, rng)

    oversampled_rows = rows + rng.choices(rows, k=len(rows) // 4)
    fuzzed_rows = [
        {column: mutate(column, value) for column, value in row.items()}
        for row in oversampled_rows
    ]
    if constraints.identity:
        fuzzed_rows = list(
            {
                tuple(row[column] for column in constraints.identity): row
                for row in fuzzed_rows
            }.values()
        )
    if constraints.repeats:
        fuzzed_rows += rng.choices(fuzzed_rows, k=len(fuzzed_rows) // 10)
    rng.shuffle(fuzzed_rows)
    return fuzzed_rows


def _fuzz_value(column: str, value: Any, nullable: bool, rng: Random) -> Any:
    if nullable and rng.random() < MUTATION_RATE:
        return None
    if isinstance(value, list):
        if rng.random() > 10 * MUTATION_RATE:
            return value
        return [_fuzz_value(column, item, True, rng) for item in value + value[:1]]
    if isinstance(value, dict):
        return {
            name: _fuzz_value(name, field_value, True, rng)
            for name, field_value in value.items()
        }
    if rng.random() < MUTATION_RATE:
        return rng.choice(
            EDGE_CASE_VALUES.get(
                column, EDGE_CASE_NAMES if isinstance(value, str) else [value]
            )
        )
    if column == "body" and value and rng.random() < 10 * MUTATION_RATE:
        return _drop_random_json_fields(value, rng)
    return value


def _drop_random_json_fields(document: str, rng: Random) -> str:
    """Randomly drop optional fields from a JSON document. Return invalid JSON unchanged."""

    def drop_fields(fields: dict) -> dict:
        dropped_names = {
            name
            for name in sorted(OPTIONAL_JSON_FIELDS)
            if rng.random() < 5 * MUTATION_RATE
        }
        return {
            name: value for name, value in fields.items() if name not in dropped_names
        }

    try:
        return json.dumps(json.loads(document, object_hook=drop_fields))
    except ValueError:
        return document
