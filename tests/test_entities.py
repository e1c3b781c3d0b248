"""Tests for entity definitions."""

from __future__ import annotations

import pytest

from tillhouse.entities import ORDER_ITEMS, ORDERS, RETAIL, Entity, Field, load_entities

ID = Field("id", "bigint", required=True)


def test_load_types_are_derived_from_definitions():
    assert [e for e in RETAIL if e.load_type == "incremental"] == [ORDERS, ORDER_ITEMS]
    assert ORDER_ITEMS.window_parent(RETAIL) == ORDERS


@pytest.mark.parametrize(
    ("define", "complaint"),
    [
        (lambda: Field("a", "money"), "type must be"),
        (lambda: Field("a", "int", personal=True), "must be a string"),
        (lambda: Entity("../e", ("id",), (ID,)), "folder or column name"),
        (lambda: Entity("e", ("other",), (ID,)), "unknown columns"),
        (lambda: Entity("e", ("a",), (Field("a"),)), "required columns"),
        (
            lambda: Entity("e", ("a",), (Field("a", required=True, personal=True),)),
            "personal",
        ),
        (lambda: Entity("e", ("id",), (ID,), windowed_by="id"), "names no parent"),
        (lambda: ORDER_ITEMS.window_parent([]), "must come first"),
    ],
)
def test_invalid_definitions_raise_value_error(define, complaint):
    with pytest.raises(ValueError, match=complaint):
        define()


def test_entity_config_overrides_defaults(tmp_path):
    path = tmp_path / "entities.toml"
    path.write_text("""
        defaults = { delimiter = ";", header = true }

        [entities.stores]
        key = ["id"]
        delimiter = "|"
        fields = [{ name = "id", type = "bigint", required = true }, { name = "town" }]
        """)
    stores = Entity("stores", ("id",), (ID, Field("town")), delimiter="|", header=True)
    assert load_entities(path) == (stores,)
