"""End-to-end corpus pipeline tests on injected cases. The toxic word and email are synthetic."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import replace_random_words, generate_words, with_extra_columns
from tests.support import make_df, records, values
from tillhouse.storage.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = " ".join(f"q{i}" for i in range(15))
EMAIL_ADDRESS = "pat@example.com"


def write_tables(spark, output_dir, texts, labels):
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": make_df(spark, DOCUMENTS_SCHEMA, rows),
        "labels": make_df(spark, "doc_id bigint, toxic int", labels.items()),
        "benchmark": make_df(spark, "item_id bigint, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark, tmp_path):
    rng = Random(11)
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(200)}
    texts = {
        doc_id: " ".join(generate_words(rng, 100) + ["grok"] * 3 * toxic)
        for doc_id, toxic in labels.items()
    }
    filler = " ".join(generate_words(rng, 400))
    injected_texts = {
        200: "grok and grok again",
        201: texts[1],
        202: " ".join(replace_random_words(rng, texts[2].split(), 1)),
        203: f"Exercise: {QUESTION}",
        204: f"{filler} {QUESTION}. End",
        205: f"Write to {EMAIL_ADDRESS} today",
        206: None,
    }
    input_dir = write_tables(spark, tmp_path, texts | injected_texts, labels)
    output_rows = records(corpus_pipeline.run(spark, input_dir))
    assert all(
        row["copy"] == 1 and row["n_chars"] == len(row["text"]) for row in output_rows
    )
    output_texts = {row["doc_id"]: row["text"] for row in output_rows}
    masked_text = output_texts.pop(205)
    assert EMAIL_ADDRESS not in masked_text and masked_text.endswith(".com today")
    assert output_texts.pop(204) == f"{filler} End"
    assert output_texts == {
        doc_id: texts[doc_id] for doc_id, toxic in labels.items() if not toxic
    }


@pytest.mark.parametrize("count", [0, 1])
def test_stages_preserve_schema_for_edge_case_rows_and_empty_input(
    spark, tmp_path, count
):
    input_dir = write_tables(spark, tmp_path, {}, {1: 0})
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        *[(2, "x " * 50_000, None, None, None)] * 2,
    ]
    colliding_columns = [
        "score",
        "predicted",
        "row",
        "kept",
        "spans",
        "contaminated",
        "findings",
        "a.b",
    ]
    docs = input_df = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows * count).coalesce(1), *colliding_columns
    )
    *cleaning_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == input_df.dtypes
    assert values(docs) == values(input_df.distinct())
    assert (
        values(mixing_stage(spark, docs, input_dir), "doc_id", "copy")
        == [(2, 1)] * count
    )
