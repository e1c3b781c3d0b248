"""Tests for corpus queries on the standard dataset, using reference SQL or held-out accuracy."""

from __future__ import annotations

from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, records, run_sql, values
from tillhouse.llm import queries

SPEC_NAME_BY_QUERY = {
    queries.benchmark_overlap: "benchmark_overlap",
    queries.license_findings: "license_family_mentions",
    queries.near_duplicate_groups: "near_duplicate_groups",
    queries.source_mix: "source_targets",
    queries.repeated_passages: "repeated_word_counts",
}


@pytest.mark.parametrize("query", SPEC_NAME_BY_QUERY)
def test_query_matches_reference_sql(spark, usual_tables, query):
    reference_sql = queries.read_reference_sql(SPEC_NAME_BY_QUERY[query])
    assert_same_rows(
        records(query(spark, usual_tables)), run_sql(reference_sql, usual_tables)
    )


def test_similarity_search_results_include_query_document(spark, usual_tables):
    results_df = queries.similar_documents(spark, usual_tables)
    query_ids = values(
        queries.read_corpus_table(spark, usual_tables).filter("doc_id % 100 = 0"),
        "doc_id",
    )
    assert values(results_df.filter("doc_id = query_id"), "doc_id") == query_ids
    assert results_df.count() == 10 * len(query_ids)


def test_language_identification_is_accurate_on_held_out_set(spark, usual_tables):
    docs = queries.read_corpus_table(spark, usual_tables)
    rows = records(
        queries.predicted_languages(spark, usual_tables).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_toxicity_model_beats_all_negative_baseline_on_held_out_set(
    spark, usual_tables
):
    labels_df = queries.read_corpus_table(spark, usual_tables, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, usual_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = values(held_out_df, "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 3 and outcomes.count((0, 1)) <= 1


def test_pseudonymizes_all_emails_phone_numbers_and_ip_addresses(spark, usual_tables):
    pii_pattern = F.lit(r"\S+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    pii_matches = F.explode(F.regexp_extract_all("text", pii_pattern, 0))
    before = values(queries.read_corpus_table(spark, usual_tables).select(pii_matches))
    after = values(
        queries.pseudonymized_documents(spark, usual_tables).select(pii_matches)
    )
    assert len(before) == len(after) > 0 and set(before).isdisjoint(after)
