"""Strict JSON validation and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.logic import holds

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object.

    `from_json` returns partial results for malformed documents and ignores trailing content.
    To detect both, the text is wrapped in an array with a trailing sentinel, which parses as the
    second element only if the text is a single complete value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end_of_document":true}]'))
    parsed = F.from_json(
        wrapped, "array<struct<_end_of_document:boolean>>", STRICT_JSON_OPTIONS
    )
    sentinel_position = F.array_position(parsed["_end_of_document"], True)
    return holds(text.rlike(r"\A\s*\{") & (sentinel_position == 2))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct with the given schema; return null for any other input."""
    return F.when(is_json_object(text), F.from_json(text, schema, STRICT_JSON_OPTIONS))
