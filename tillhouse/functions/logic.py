"""Boolean and conditional expressions generated from collections when the query plan is built."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    first, *rest = cases
    case_expr = F.when(*first)
    for case in rest:
        case_expr = case_expr.when(*case)
    return case_expr.otherwise(default)


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small literal map, returning null for missing keys."""
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def coalesce_to_zero(*columns: str) -> list[Column]:
    """Return the given columns with nulls replaced by 0."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in columns]
