"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import WHITESPACE_RULE, TokenizationRule
from tillhouse.operators.joins import lookup_join

# Spans are zero-based, half-open word ranges: [start, end).
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
NULL_ID_SENTINEL = 2**63 - 1

_STATE_BATCH_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Compute a running `aggregate`, returning the initial state and the state after each value.

    Appending to an array copies it, so states are accumulated in small batches.
    """

    def append_state(states: Column, value: Column) -> Column:
        return F.array_append(states, merge(F.element_at(states, -1), value))

    def scan_in_batches(values: Column) -> Column:
        def append_batch(batches: Column, start: Column) -> Column:
            last_state = F.slice(F.element_at(batches, -1), -1, 1)
            states = F.aggregate(
                F.slice(values, start + 1, _STATE_BATCH_SIZE), last_state, append_state
            )
            return F.array_append(batches, F.slice(states, 2, _STATE_BATCH_SIZE))

        batch_starts = F.sequence(F.lit(0), F.size(values), F.lit(_STATE_BATCH_SIZE))
        return F.flatten(
            F.aggregate(batch_starts, F.array(F.array(initial)), append_batch)
        )

    return let(values, scan_in_batches)


def word_count(rule: TokenizationRule = WHITESPACE_RULE) -> Column:
    n_words = F.regexp_count("text", F.lit(f"[^{rule.separators}]+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def identity() -> list[Column]:
    """Return the composite key that identifies and sorts documents: `id` (nulls last), `variant`.

    `variant` is a hash of the text that distinguishes different texts with the same id. Rows with
    the same id and text are the same document. The hash needs 64 bits because a large part of a
    corpus may share one id or have a null id.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), F.xxhash64("text").alias("variant")]


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    df: DataFrame, join_keys: list[Column], results_df: DataFrame
) -> DataFrame:
    """Add the columns of `results_df` with a null-safe join. Its join keys must be unique."""
    key_names = df.select(*join_keys).columns
    key_col = temp_column_name()
    result_col = temp_column_name()
    value_names = [column for column in results_df.columns if column not in key_names]
    lookup_df = results_df.select(
        F.struct(*key_names).alias(key_col), F.struct(*value_names).alias(result_col)
    )
    joined_df = lookup_join(
        df.withColumn(key_col, F.struct(*join_keys)), lookup_df, key_col
    )
    return with_struct_fields(joined_df, F.col(result_col)).drop(key_col, result_col)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """

    def merge_spans(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(ends, index - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge_spans(bounds[0], bounds[1]))


def count_span_words(spans: Column) -> Column:
    """Count the words covered by `spans`, which must already be `merged`."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(spans: Column, rule: TokenizationRule) -> Column:
    """Remove the words covered by `merged` spans, and their trailing separators, from `text`."""
    leading_separators = F.regexp_extract("text", f"^[{rule.separators}]*", 0)
    words = F.regexp_extract_all(
        "text", F.lit(f"[^{rule.separators}]+[{rule.separators}]*"), 0
    )

    def get_remaining_segments(words: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"].cast("array<int>"), 0),
            F.array_append(spans["start"].cast("array<int>"), F.size(words)),
            lambda start, end: F.array_join(F.slice(words, start + 1, end - start), ""),
        )

    cleaned_text = F.concat(
        leading_separators, F.array_join(let(words, get_remaining_segments), "")
    )
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(F.col("text"))
