"""Tests for repeated passage detection, checked against a brute-force n-gram search."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_colliding_texts,
    documents,
    replace_random_words,
    make_docs_df,
    generate_words,
    settings,
    spaced_words,
    with_extra_columns,
)
from tests.support import values
from tillhouse.llm.repeats import mark_repeats, remove_copied_spans

PASSAGE = " ".join(f"p{i}" for i in range(50))


def expand_spans(spans):
    return [i for span in spans for i in range(span["start"], span["end"])]


@pytest.mark.parametrize(
    "length, vocabulary, batch", [(50, 5000, 10_000), (50, 2, 70), (6, 5, 300)]
)
def test_repeated_spans_match_brute_force_ngram_search(
    spark, length, vocabulary, batch
):
    rng = Random(9)
    base_words = generate_words(rng, 130, vocabulary)
    long_words = generate_words(rng, 8000, vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c " * 100,
        " ".join(long_words),
        " ".join(replace_random_words(rng, long_words, 90)).upper(),
    ]
    for _ in range(150):
        excerpt = base_words[rng.randrange(60) :][: rng.randrange(45, 90)]
        padding = (
            generate_words(rng, rng.choice([0, 1, 20]), vocabulary) for _ in "lr"
        )
        texts.append(" ".join([*next(padding), *excerpt, *next(padding)]))

    occurrences_by_ngram = defaultdict(list)
    for doc_id, words in enumerate(map(spaced_words, texts)):
        for start in range(len(words) - length + 1):
            occurrences_by_ngram[tuple(words[start : start + length])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    copied = defaultdict(set)
    for group in (group for group in occurrences_by_ngram.values() if len(group) > 1):
        for positions_by_doc, occurrences in ((repeated, group), (copied, group[1:])):
            for doc_id, start in occurrences:
                positions_by_doc[doc_id].update(range(start, start + length))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch}):
        rows_by_id = collect_by_id(mark_repeats(documents(spark, texts), length))
    assert len(rows_by_id) == len(texts)
    for doc_id, row in rows_by_id.items():
        assert expand_spans(row["repeated_spans"]) == sorted(repeated[doc_id])
        assert expand_spans(row["copied_spans"]) == sorted(copied[doc_id])
        assert (row["n_repeated"], row["n_copied"]) == (
            len(repeated[doc_id]),
            len(copied[doc_id]),
        )


def test_keeps_first_occurrence_and_ignores_repeats_below_min_length(spark):
    short_passage = PASSAGE.removesuffix(" p49")
    texts = [
        f"first {PASSAGE}",
        f"\tÉ {PASSAGE}\nmid {PASSAGE}  end",
        PASSAGE,
        short_passage,
        None,
    ]
    cleaned_rows = values(
        remove_copied_spans(mark_repeats(documents(spark, texts))), "doc_id", "text"
    )
    assert cleaned_rows == list(
        enumerate([texts[0], "\tÉ mid end", "", short_passage, None])
    )


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = make_docs_df(
        spark, [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (1, "other")]
    )
    repeats_df = mark_repeats(with_extra_columns(docs, "id", "variant", "n_copied"))
    expected = [(None, 50, 50), (1, 0, 0), (1, 50, 0), (1, 50, 0)]
    assert values(repeats_df, "doc_id", "n_repeated", "n_copied", "id") == [
        (*row, "extra") for row in expected
    ]
    assert mark_repeats(documents(spark, [])).isEmpty()


def test_hash_collision_does_not_merge_texts_with_null_ids(spark):
    docs = make_docs_df(
        spark, [(None, text) for text in find_colliding_texts(spark, f" {PASSAGE}")]
    )
    assert values(mark_repeats(docs), "n_repeated", "n_copied") == [(50, 0), (50, 50)]
