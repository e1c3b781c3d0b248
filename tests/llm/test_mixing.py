"""Tests for weighted source targets and copy allocation by pivotal sampling."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    spaced_words,
    with_extra_columns,
)
from tests.support import make_df, records, values
from tillhouse.llm import mixing


def make_sized_docs_df(spark, rows):
    return make_df(spark, "doc_id bigint, source string, size bigint", rows)


def make_weights_df(spark, weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_size_counts_whitespace_delimited_words(spark):
    texts = [*EDGE_CASE_TEXTS, "a\x0bb c " * 50_000]
    expected = [(doc_id, len(spaced_words(text))) for doc_id, text in enumerate(texts)]
    assert (
        values(mixing.measured(documents(spark, texts)), "doc_id", "size") == expected
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    docs = make_sized_docs_df(
        spark, [(0, source, 1) for source in reversed(sources * 2)]
    )
    assert dict(values(mixing.assign_cyclic_weights(docs, (1, 2, 3)))) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_docs_df(
        spark, [(1, "a", 10), (2, "b", 100), (3, "c", 800), (4, None, 90), (5, "x", 0)]
    )
    targets_df = mixing.source_targets(
        docs, make_weights_df(spark, {"a": 6, "b": 2, "c": 1, "x": 1})
    )
    assert values(targets_df) == [
        (None, 90, 0),
        ("a", 10, 30),
        ("b", 100, 300),
        ("c", 800, 670),
        ("x", 0, 0),
    ]


def test_allocation_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = Random(4)
    sources = rng.choices(["hot", "b", None, "tiny"], [70, 20, 9, 1], k=12_000)
    docs = make_sized_docs_df(
        spark, [(i, source, rng.randrange(200)) for i, source in enumerate(sources)]
    )
    weights_df = make_weights_df(spark, {"hot": 2, "b": 3, None: 1, "tiny": 3})
    allocated_df = mixing.allocate_copies(docs, weights_df)
    allocated_sizes, targets = Counter(), {}
    for row in records(allocated_df):
        allocated_sizes[row["source"]] += row["copies"] * row["size"]
        targets[row["source"]] = row["target"]
        sampling_rate = row["target"] / row["source_size"] if row["size"] else 0
        assert abs(row["copies"] - sampling_rate) < 1 and row["copies"] <= 3
    assert allocated_sizes == pytest.approx(targets, abs=100)
    assert values(mixing.allocate_copies(docs.repartition(5), weights_df)) == values(
        allocated_df
    )


def test_small_documents_offset_rounding_error_of_large_document(spark):
    docs = make_sized_docs_df(
        spark, [(-1, "a", 3000), *((i, "a", 10) for i in range(700))]
    )
    allocated_df = mixing.allocate_copies(
        docs, make_weights_df(spark, {"a": 1}), share=1.4
    )
    assert allocated_df.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == 14_000


def test_sampling_probability_is_independent_of_document_size(spark):
    docs = make_sized_docs_df(spark, [(i, "a", 1 + 40 * (i % 3)) for i in range(9000)])
    allocated_df = mixing.allocate_copies(
        docs, make_weights_df(spark, {"a": 1}), share=0.3, seed=1
    )
    mean_copies = values(
        allocated_df.groupBy("size").agg(F.avg("copies").alias("mean")), "mean"
    )
    assert mean_copies == pytest.approx([0.3] * 3, abs=0.025)


def test_mix_upsamples_documents_and_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 10),
        (2, "a", 0),
        (3, "a", None),
        (4, "b", 20),
    ]
    docs = with_extra_columns(
        make_sized_docs_df(spark, rows), "target", "stratum", "unit"
    )
    mix_df = mixing.explode_copies(
        mixing.allocate_copies(docs, make_weights_df(spark, {"a": 1}))
    )
    expected = [(None, 1), (None, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert values(mix_df, "doc_id", "copy", "unit") == [
        (*row, "extra") for row in expected
    ]


def test_empty_input_produces_empty_mix(spark):
    docs = make_sized_docs_df(spark, [])
    assert mixing.allocate_copies(
        docs, mixing.assign_cyclic_weights(docs, (1, 2))
    ).isEmpty()
