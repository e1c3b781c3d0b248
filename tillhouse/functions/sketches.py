"""Approximate distinct counts using HyperLogLog sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
HLL_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type, including empty strings, into a HyperLogLog sketch."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def distinct_estimate(sketch: Column) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))
