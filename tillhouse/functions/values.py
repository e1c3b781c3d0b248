"""Parse typed values from strings and mask PII."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.entities import SPARK_TYPES

# Spark's casts also accept 'NaN', '1e3', date-only strings and time zone offsets. These are
# invalid in an export, so values must match their type's pattern before being cast.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "float": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def _matches_type_pattern(text: Column, declared_type: str) -> Column:
    """Check whether `text` matches the pattern for its declared type.

    Floats must also be finite. Only strings long enough to overflow are cast to check this.
    """
    matches = text.rlike(rf"\A *{TYPE_PATTERNS[declared_type]} *\z")
    if declared_type != "float":
        return matches
    is_finite = F.abs(text.try_cast("double")) <= sys.float_info.max
    return matches & ((F.octet_length(text) <= sys.float_info.max_10_exp) | is_finite)


def parse(text: Column, declared_type: str) -> Column:
    """Parse `text` as the declared type, allowing surrounding spaces.

    Strings are returned unchanged. For other types, blank or invalid input yields null.
    """
    if declared_type == "string":
        return text
    return F.when(
        _matches_type_pattern(text, declared_type),
        text.try_cast(SPARK_TYPES[declared_type]),
    )


def is_parseable(text: Column, declared_type: str) -> Column:
    """Check whether `parse` returns non-null. Floats use only the pattern check to avoid a cast."""
    if declared_type == "float":
        return text.isNotNull() & _matches_type_pattern(text, declared_type)
    return parse(text, declared_type).isNotNull()


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def mask(text: Column) -> Column:
    """Return the SHA-256 hex digest. Equal values remain joinable and nulls are preserved."""
    return F.sha2(text, 256)


def looks_masked(text: Column) -> Column:
    return text.rlike(r"\A[0-9a-f]{64}\z")


def contains_email(text: Column) -> Column:
    return text.contains("@") & text.rlike("[A-Za-z0-9]@[A-Za-z0-9]")
