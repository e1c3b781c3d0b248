"""Test column expressions against expected results from plain Python."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, day, make_df, records, values
from tillhouse.functions import delimited, sizing, times
from tillhouse.functions.documents import is_json_object
from tillhouse.functions.values import is_parseable, parse

PARSE_CASES = {
    "int": {" 3 ": 3, "03": 3, "+4": 4, "-2147483648": -(2**31)}
    | dict.fromkeys(
        ["2.5", "2147483648", "\t3", "3\n", "٣", "1 2", "-", "", " ", None]
    ),
    "bigint": {"9223372036854775807": 2**63 - 1}
    | dict.fromkeys(["9223372036854775808", "1L"]),
    "float": {"1.50": 1.5, " -4 ": -4.0, "1" + "0" * 308: 1e308, "-2" + "0" * 308: None}
    | dict.fromkeys(
        ["NaN", "Infinity", "1e3", ".5", "5.", "1,299.00", "1.5f", "9" * 400, None]
    ),
    "timestamp": {
        "2024-02-29 23:59:59.5": at("2024-02-29 23:59:59.500"),
        " 2013-07-25 00:00:00.0 ": at("2013-07-25"),
    }
    | dict.fromkeys(["2026-02-29 10:00:00", "2026-03-01", "2026-03-01 24:00:00", "now"])
    | dict.fromkeys(
        ["2026-03-01T10:00:00", "2026-03-01 10:00:00Z", "2026-03-01 10:00:00.1234567"]
    ),
}


def applied(spark, data_type: str, inputs, column_fn) -> dict:
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(values(df.withColumn("result", column_fn(F.col("given")))))


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_accepts_only_strictly_formatted_values(spark, kind):
    expected = PARSE_CASES[kind]
    assert (
        applied(spark, "string", expected, lambda text: parse(text, kind)) == expected
    )
    parseable = applied(
        spark, "string", expected, lambda text: is_parseable(text, kind)
    )
    assert parseable == {text: value is not None for text, value in expected.items()}


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text(',"\\ #aé😀\r'), min_size=3, max_size=3), min_size=30))
def test_record_splitting_and_size_match_csv_module(spark, rows):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    df = make_df(
        spark, "fields array<string>, line string", [(r, to_csv_line(r)) for r in rows]
    )
    fields, line = F.col("fields"), F.col("line")
    derived_columns = {
        "split": delimited.split_record(line),
        "count": delimited.count_fields(line),
        "bytes": delimited.record_size_bytes(fields, F.lit(3)),
    }
    for row in records(df.withColumns(derived_columns)):
        assert (row["split"], row["count"]) == (row["fields"], 3)
        assert row["bytes"] == len(row["line"].encode()) + 1


def test_long_quoted_field_is_not_truncated(spark):
    line = F.concat(F.lit('1,"'), F.repeat(F.lit('a,""'), 300_000), F.lit('",z'))
    lengths = F.transform(delimited.split_record(line), F.length)
    result_df = spark.range(1).select(
        lengths.alias("a"), delimited.count_fields(line).alias("b")
    )
    assert values(result_df) == [([1, 900_000, 1], 3)]


def test_is_json_object_requires_exactly_one_object(spark):
    # Synthetic documents that are deliberately invalid.
    invalid = [
        '{"a": 1',
        "{} {}",
        "{},{}",
        "{}x",
        "{}]",
        "[{}]",
        "null",
        "{'a': 1}",
        "",
        None,
    ]
    expected = dict.fromkeys(invalid, False) | dict.fromkeys(
        ["{}", ' {"a": [1,\n2]}\n'], True
    )
    assert applied(spark, "string", expected, is_json_object) == expected


def test_rows_per_file_is_clamped_to_bounds(spark):
    expected = {None: 50_000, 10.0: 500_000, 1024.0: 131_072, 1e6: 50_000}
    assert applied(spark, "double", expected, sizing.rows_per_file) == expected


def test_selects_smallest_sufficient_capacity_tier(spark):
    expected = {
        0.5: 4,
        1.0: 4,
        1.001: 10,
        20.0: 20,
        40.0: 40,
        80.0: 80,
        120.0: 80,
        1e5: 120,
    }
    workers = applied(
        spark,
        "double",
        expected,
        lambda gb: sizing.capacity_tier(gb)["number_of_workers"],
    )
    assert workers == expected


def test_next_business_day_skips_weekend(spark):
    days = {5: 6, 6: 9, 7: 9, 8: 9}
    expected = {
        at(f"2026-03-0{a} 13:30"): at(f"2026-03-0{b} 13:30") for a, b in days.items()
    }
    assert applied(spark, "timestamp", expected, times.next_business_day) == expected


def test_on_dates_matches_timestamps_across_full_days(spark):
    included = ["2026-03-01 00:00", "2026-03-03 23:59:59.999999"]
    excluded = ["2026-02-28 23:59:59", "2026-03-02 12:00", "2026-03-04 00:00"]
    expected = {
        at(timestamp): timestamp in included for timestamp in included + excluded
    }
    predicate = times.on_dates("given", [day("2026-03-03"), day("2026-03-01")])
    assert applied(spark, "timestamp", expected, lambda _: predicate) == expected
