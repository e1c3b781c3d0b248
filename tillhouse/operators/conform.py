"""Conform raw rows to their entity's schema: schema checks, casting, masking and validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import BATCH_COLUMNS, SPARK_TYPES, TYPE_WIDENINGS, Entity, Field
from tillhouse.errors import SchemaChangeError
from tillhouse.functions import values
from tillhouse.functions.logic import all_of, any_of

DECLARED_TYPES = {
    spark_type.simpleString(): name for name, spark_type in SPARK_TYPES.items()
}


class FieldMapping(NamedTuple):
    """Maps a raw column to a field. `delivered` is the column's type, or None if it is missing."""

    field: Field
    delivered: str | None

    @property
    def is_parsed(self) -> bool:
        return self.delivered == "string" != self.field.type

    @property
    def source(self) -> Column:
        return F.col(self.field.name) if self.delivered else F.lit(None)

    def value(self, checked: bool = False) -> Column:
        """Return the value converted to the field's type, masked if it is PII.

        If `checked` is true, strings are already validated and are cast instead of parsed.
        """
        value = self.source
        target_type = SPARK_TYPES[self.field.type]
        if self.is_parsed and not checked:
            value = values.parse(value, self.field.type)
        elif self.is_parsed and not self.field.required:
            value = F.when(~values.is_blank(value), value.try_cast(target_type))
        elif self.delivered != self.field.type:
            value = value.try_cast(target_type)
        return values.mask(value) if self.field.personal else value

    def has_value(self) -> Column:
        if self.is_parsed:
            return values.is_parseable(self.source, self.field.type)
        return F.isnotnull(self.source)

    def is_unreadable(self) -> Column:
        return ~(self.has_value() | values.is_blank(self.source))


def resolve_field_mappings(raw: DataFrame, entity: Entity) -> tuple[FieldMapping, ...]:
    """Map raw columns to the entity's fields, allowing only lossless schema changes.

    Strings are parsed, narrower numeric types are widened and missing optional columns are null.
    """
    source_types = {
        name: DECLARED_TYPES.get(dtype, dtype.upper()) for name, dtype in raw.dtypes
    }
    mappings = tuple(
        FieldMapping(field, source_types.get(field.name)) for field in entity.fields
    )
    for field, source_type in mappings:
        is_compatible = (
            source_type in (field.type, "string")
            or (source_type, field.type) in TYPE_WIDENINGS
        )
        if not is_compatible and (source_type or field.required):
            problem = f"arrives as {source_type}" if source_type else "is missing"
            raise SchemaChangeError(
                f"{entity.name}.{field.name} ({field.type}) {problem}"
            )
    return mappings


def evolve_entity_schema(entity: Entity, raw: DataFrame) -> Entity:
    """Return the entity extended with any new columns in the source data."""
    known_columns = {*entity.columns, *BATCH_COLUMNS}
    new_columns = [
        (name, dtype) for name, dtype in raw.dtypes if name not in known_columns
    ]
    return entity.extended(
        *(Field(name, DECLARED_TYPES.get(dtype, dtype)) for name, dtype in new_columns)
    )


def with_typed_key(raw: DataFrame, entity: Entity) -> DataFrame:
    """Cast only the key columns, so rows can be matched before the other columns are parsed."""
    key_mappings = (
        mapping
        for mapping in resolve_field_mappings(raw, entity)
        if mapping.field.name in entity.key
    )
    return raw.withColumns(
        {mapping.field.name: mapping.value() for mapping in key_mappings}
    )


def prepare_for_size_estimate(raw: DataFrame, entity: Entity) -> DataFrame:
    """Apply `with_typed_key` and replace each PII value with a constant the length of a hash."""
    placeholders = {
        field.name: values.mask(F.lit("")) for field in entity.fields if field.personal
    }
    return with_typed_key(raw, entity).withColumns(placeholders)


def has_required_fields(mappings: Sequence[FieldMapping]) -> Column:
    """Check that every required field has a value."""
    return all_of(mapping.has_value() for mapping in mappings if mapping.field.required)


@cache
def is_sound(mappings: tuple[FieldMapping, ...]) -> Column:
    """Check that no required value is missing and no optional value fails to parse."""
    optional_mappings = (
        mapping
        for mapping in mappings
        if mapping.is_parsed and not mapping.field.required
    )
    return all_of(
        [
            has_required_fields(mappings),
            *(~mapping.is_unreadable() for mapping in optional_mappings),
        ]
    )


@cache
def _cast_fields(
    mappings: tuple[FieldMapping, ...], checked: bool
) -> tuple[Column, ...]:
    return tuple(
        mapping.value(checked).alias(mapping.field.name) for mapping in mappings
    )


def get_valid_rows(
    raw: DataFrame, entity: Entity, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows, cast and masked for silver, passing through `extra_columns`."""
    mappings = resolve_field_mappings(raw, entity)
    return raw.filter(is_sound(mappings)).select(
        *_cast_fields(mappings, checked=True), *BATCH_COLUMNS, *extra_columns
    )


def get_rejected_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return invalid rows, cast and masked, with `reject_reason` bad_cast or null_mandatory."""
    mappings = resolve_field_mappings(raw, entity)
    typed_columns = _cast_fields(mappings, checked=False)
    has_parse_error = any_of(
        mapping.is_unreadable() for mapping in mappings if mapping.is_parsed
    )
    reason = (
        F.when(has_parse_error, "bad_cast")
        .otherwise("null_mandatory")
        .alias("reject_reason")
    )
    return raw.filter(~is_sound(mappings)).select(
        *typed_columns, *BATCH_COLUMNS, reason
    )


def validate_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Combine `get_valid_rows` and `get_rejected_rows` in one pass, parsing each value once.

    `reject_reason` is null for valid rows.
    """
    mappings = resolve_field_mappings(raw, entity)
    parsed_mappings = [mapping for mapping in mappings if mapping.is_parsed]
    blank_flags = (
        values.is_blank(mapping.source).alias(f"_{n}")
        for n, mapping in enumerate(parsed_mappings)
    )
    typed_df = raw.select(
        *_cast_fields(mappings, checked=False), *BATCH_COLUMNS, *blank_flags
    )
    has_parse_error = any_of(
        F.isnull(mapping.field.name) & ~F.col(f"_{n}")
        for n, mapping in enumerate(parsed_mappings)
    )
    is_missing_required = any_of(
        F.isnull(field.name) for field in entity.fields if field.required
    )
    reason = F.when(has_parse_error, "bad_cast").when(
        is_missing_required, "null_mandatory"
    )
    return typed_df.select(
        *entity.columns, *BATCH_COLUMNS, reason.alias("reject_reason")
    )
