"""Tests for license detection."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_docs_df,
    unpunctuated_words,
    with_extra_columns,
)
from tests.support import values
from tillhouse.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tillhouse.llm.licenses import scan

BSD = (
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met"
)


def test_finds_license_names_at_exact_word_offsets(spark):
    rng = Random(3)
    vocabulary = "MIT license Apache general Public the é".split()
    texts = ["-".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "mit license " * 30_000]
    rows_by_id = collect_by_id(scan(documents(spark, texts), FAMILY_NAMES))
    phrases = [unpunctuated_words(template.wording) for template in FAMILY_NAMES]
    for doc_id, words in enumerate(map(unpunctuated_words, texts)):
        assert rows_by_id[doc_id]["n_words"] == len(words)
        assert [
            (match["first_word"], match["template"])
            for match in rows_by_id[doc_id]["matches"]
        ] == [
            (offset, template_id)
            for offset in range(len(words))
            for template_id, phrase in enumerate(phrases)
            if words[offset : offset + len(phrase)] == phrase
        ]


def test_every_template_fully_matches_its_own_text(spark):
    rows_by_id = collect_by_id(
        scan(
            documents(
                spark, [f"/* my file {template.wording} */" for template in TEMPLATES]
            )
        )
    )
    for template_id, template in enumerate(TEMPLATES):
        expected_match = {
            "template": template_id,
            "label": template.label,
            "first_word": 2,
        }
        assert (
            expected_match | {"score": template.certainty}
            in rows_by_id[template_id]["matches"]
        )


def test_fuzzy_matching_allows_edits_only_outside_key_phrases(spark):
    texts = [
        BSD.replace("modification,", "any kind of modification,"),
        BSD.replace("following", "next").replace("provided", "given"),
        BSD.replace("are permitted", "are not permitted"),
        " ".join(sorted(BSD.split())),
    ]
    actual = values(scan(documents(spark, texts)), "doc_id", "labels", "score")
    fuzzy_match = (1, ["bsd"], pytest.approx(0.85, abs=0.1))
    assert actual == [(0, ["bsd"], 1.0), fuzzy_match, (2, [], 0.0), (3, [], 0.0)]


def test_distinguishes_creative_commons_variants(spark):
    docs = documents(
        spark, ["Licensed under CC BY-NC 4.0.", "CC BY 4.0", "sent cc by mail"]
    )
    assert values(scan(docs), "doc_id", "labels") == [
        (0, ["cc-by-nc"]),
        (1, ["cc-by"]),
        (2, []),
    ]


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = make_docs_df(
        spark, [(None, "MIT License"), (1, "MIT License"), (1, "MIT License")]
    )
    scanned_df = scan(with_extra_columns(docs, "matches", "score", "word"))
    assert (
        values(scanned_df, "labels", "score", "word") == [(["mit"], 0.5, "extra")] * 3
    )
    assert scan(documents(spark, [])).isEmpty()
