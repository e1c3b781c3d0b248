"""Tests for the FM-index and benchmark overlap, checked against a brute-force n-gram search."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_docs_df,
    generate_words,
    unpunctuated_words,
    with_extra_columns,
)
from tests.support import make_df, values
from tillhouse.llm.decontamination import mark_overlap, remove_overlap
from tillhouse.llm.fm_index import FmIndex, suffix_array

SYMBOLS = st.sampled_from([1, 1, 1, 2, 5, 2**20])
PASSAGE = " ".join(f"q{i}" for i in range(13))


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows).coalesce(1)


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=150), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_sorts_suffixes_and_locates_all_occurrences(text, pattern):
    sorted_suffixes = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert suffix_array(np.array([*text, 0])).tolist() == sorted_suffixes
    index = FmIndex(np.array(text))
    length = np.array([len(pattern)])
    (low,), (high,) = index.search(
        np.array([s if s in text else -1 for s in pattern]), length, length
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 5000])
def test_overlap_matches_brute_force_ngram_search(spark, block_bytes):
    rng = Random(2)
    questions = [
        generate_words(rng, rng.choice([2, 12, 13, 14, 40]), 30) for _ in range(25)
    ]
    benchmark_texts = [
        *map(" ".join, [*questions, questions[3], ["w0"] * 20]),
        None,
        "",
        "...",
        "漢字",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "w0 " * 30_000,
        " ".join(questions[0][:7]),
        " ".join(questions[0][7:]),
    ]
    for _ in range(120):
        excerpts = (
            rng.choice(questions)[rng.randrange(3) :] for _ in range(rng.randrange(3))
        )
        words = [
            word
            for excerpt in excerpts
            for word in generate_words(rng, rng.randrange(9), 30) + excerpt
        ]
        texts.append(rng.choice([" ", ", ", "_"]).join(words).upper())

    item_ids_by_ngram = {}
    for item_id, words in enumerate(map(unpunctuated_words, benchmark_texts)):
        for i in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[i : i + 13]), set()).add(
                str(item_id)
            )
    benchmark_df = items(spark, enumerate(benchmark_texts))
    rows_by_id = collect_by_id(
        mark_overlap(documents(spark, texts), benchmark_df, block_bytes=block_bytes)
    )
    for doc_id, words in enumerate(map(unpunctuated_words, texts)):
        matched_positions, matched_item_ids = set(), set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + ngram_size])):
                    matched_positions.update(range(i, i + ngram_size))
                    matched_item_ids |= item_ids
        row = rows_by_id[doc_id]
        assert (row["n_words"], row["n_hit"]) == (len(words), len(matched_positions))
        assert row["item_ids"] == sorted(matched_item_ids)
        assert {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        } == matched_positions


def test_drops_documents_at_five_percent_overlap_and_strips_smaller_overlaps(spark):
    texts = [
        f"{PASSAGE} {'x ' * 247}",
        f" Ä, {PASSAGE.upper()}! {'x ' * 247}",
        "clean",
        None,
    ]
    overlap_df = mark_overlap(documents(spark, texts), items(spark, [(7, PASSAGE)]))
    cleaned_rows = values(remove_overlap(overlap_df), "doc_id", "text")
    assert cleaned_rows == [(1, f" Ä, {'x ' * 247}"), (2, "clean"), (3, None)]


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs = with_extra_columns(
        make_docs_df(spark, [(None, "a b"), (1, "a b"), (1, "a b")]), "spans", "x"
    )
    overlap_df = mark_overlap(
        docs, items(spark, [(None, "b"), (10, "a"), (9, "a"), (9, "a")])
    )
    assert (
        values(overlap_df, "n_hit", "item_ids", "x")
        == [(2, ["", "10", "9"], "extra")] * 3
    )


def test_handles_empty_tables(spark):
    assert mark_overlap(documents(spark, []), items(spark, [(1, "a")])).isEmpty()
    overlap_df = mark_overlap(documents(spark, ["a", None]), items(spark, []))
    assert values(overlap_df, "n_words", "n_hit", "contaminated") == [
        (0, 0, False),
        (1, 0, False),
    ]
