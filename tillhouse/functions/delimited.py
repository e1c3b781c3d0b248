"""Parse and serialize delimited records with a variable number of fields.

`from_csv` requires a fixed schema and does not expose a line's actual field count. That count
determines whether a record is padded or rejected, and feeds declare their columns per batch.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
NEEDS_QUOTES_PATTERN = r'[,"\r\n]'


def split_record(line: Column, delimiter: str = ",") -> Column:
    """Split a line into fields. In quoted fields, delimiters are literal and `""` is one quote."""
    sep = re.escape(delimiter)
    field_pattern = rf'("(?:[^"]++|"")*+"|[^{sep}]*+){sep}'
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(field_pattern), 1
    )
    plain_fields = F.split(line, sep, -1)
    return F.when(line.contains(QUOTE), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(field.like(f"{QUOTE}%{QUOTE}"), unescaped).otherwise(field)


def count_fields(line: Column, delimiter: str = ",") -> Column:
    """Count the fields that `split_record` would return, without building the array."""
    sep = re.escape(delimiter)
    quoted_re = rf'(?<![^{sep}])"(?:[^"]++|"")*+"(?![^{sep}])'
    stripped = F.when(
        line.contains(QUOTE), F.regexp_replace(line, quoted_re, "")
    ).otherwise(line)
    return F.length(stripped) - F.length(F.replace(stripped, F.lit(delimiter))) + 1


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a zero-based position, or '' if the record is too short."""
    return F.coalesce(F.get(fields, position), F.lit(""))


def fields_at(fields: Column, positions: Column, names: Sequence[str]) -> list[Column]:
    """Extract the fields at `positions` as named columns. A null position yields null."""
    return [
        F.when(positions[index].isNotNull(), field_at(fields, positions[index])).alias(
            name
        )
        for index, name in enumerate(names)
    ]


def join_record(fields: Sequence[Column]) -> Column:
    """Serialize the non-null fields as a CSV line with minimal quoting.

    Also quotes a field starting with U+FEFF, which a reader would treat as a byte order mark, and
    a single empty field, which would otherwise produce an empty line.
    """

    def quote_if_needed(field: Column) -> Column:
        quote = F.lit(QUOTE)
        needs_quotes = field.rlike(NEEDS_QUOTES_PATTERN) | field.startswith("\ufeff")
        quoted = F.concat(quote, F.replace(field, quote, F.lit(QUOTE * 2)), quote)
        return F.when(needs_quotes, quoted).otherwise(field)

    line = F.concat_ws(",", *map(quote_if_needed, fields))
    return line if len(fields) > 1 else F.when(line == "", QUOTE * 2).otherwise(line)


def record_size_bytes(fields: Column, num_columns: Column) -> Column:
    """Return a record's size in bytes with `num_columns` fields, minimal quoting and a newline."""

    def add_field_size(acc: Column, field: Column) -> Column:
        escaped_bytes = F.octet_length(F.replace(field, F.lit(QUOTE), F.lit(QUOTE * 2)))
        return (
            acc
            + escaped_bytes
            + F.when(field.rlike(NEEDS_QUOTES_PATTERN), 2).otherwise(0)
        )

    return F.aggregate(fields, num_columns, add_field_size)


def split_lines(body: Column) -> Column:
    """Split file contents into an array of non-empty lines."""
    return F.array_remove(F.split(body.cast("string"), "\n"), "")
