"""Estimate rows per file, file counts and worker capacity from data volume."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse import policy
from tillhouse.functions.logic import first_match


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without the precision loss of double division."""
    return F.call_function("div", dividend.cast("bigint"), F.lit(divisor))


def parts_needed(total: Column, part_size: Column | int) -> Column:
    """Return `total / part_size` rounded up, with a minimum of 1."""
    return F.greatest(integer_divide(total + part_size - 1, part_size), F.lit(1))


def rows_per_file(avg_row_bytes: Column) -> Column:
    """Return rows per bronze file, clamped to the allowed range; null input yields the minimum."""
    target_rows = F.floor(policy.TARGET_FILE_BYTES / avg_row_bytes)
    lower_bounded = F.greatest(target_rows, F.lit(policy.MIN_ROWS_PER_FILE))
    return F.least(lower_bounded, F.lit(policy.MAX_ROWS_PER_FILE)).cast("int")


def estimate_silver_files(raw_bytes: Column) -> Column:
    """Estimate the number of silver files needed for the raw text after compression."""
    return parts_needed(
        integer_divide(raw_bytes, policy.COMPRESSION_FACTOR), policy.TARGET_FILE_BYTES
    )


def capacity_tier(size_gb: Column) -> Column:
    """Return the smallest `policy.CapacityTier` that fits the data volume, as a struct."""

    def to_struct(tier: policy.CapacityTier) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in zip(tier._fields, tier))
        )

    return first_match(
        (size_gb <= tier.max_gb, to_struct(tier)) for tier in policy.CAPACITY_TIERS
    )
