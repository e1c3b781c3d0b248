"""Tests for MinHash signatures, and for near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_colliding_texts,
    documents,
    replace_random_words,
    make_docs_df,
    generate_words,
    spaced_words,
    with_extra_columns,
)
from tests.support import make_df, values
from tillhouse.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups


def brute_force_groups(texts, width):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(spaced_words, texts)
    ]
    labels = np.arange(len(texts))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * (n_common := len(left & right)) >= 80 * (
            len(left) + len(right) - n_common
        ):
            labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(labels.tolist())
    ]


@pytest.mark.parametrize("size", [2, 20, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + size))
        for pair in range(200)
        for start in (0, size // 2)
    ]
    signatures = compute_signatures(*compute_shingle_sets(pa.array(texts), 1), 228)
    assert signatures.all() and (
        signatures[::2] == signatures[1::2]
    ).mean() == pytest.approx(1 / 3, abs=0.015)


@pytest.mark.parametrize("width, block_shingles", [(5, 10**6), (4, 60_000)])
def test_groups_match_brute_force_pairwise_comparison(spark, width, block_shingles):
    rng = Random(10)
    base_words = generate_words(rng, 120)
    long_words = generate_words(rng, 30_000)
    edit_chain = [generate_words(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    variants = [
        replace_random_words(rng, base_words, rng.randrange(1, 8)) for _ in range(200)
    ]
    edited_variants = [replace_random_words(rng, words, 1) for words in variants[:50]]
    shared_prefix_docs = [base_words[:70] + generate_words(rng, 25) for _ in range(40)]
    length_outliers = [
        long_words,
        replace_random_words(rng, long_words, 300),
        long_words[:15_000],
        ["a", "b"],
        ["A", "B"],
        ["b", "a"],
    ]
    texts = [
        *map(
            " ".join,
            variants
            + edited_variants
            + edit_chain
            + shared_prefix_docs
            + length_outliers
            + [base_words[:9]] * 99,
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilarityConfig(width), block_shingles
    )
    assert values(groups_df.drop("variant")) == brute_force_groups(texts, width)


def test_eighty_percent_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{pair}-{word}" for word in range(n_shingles + 4))
        for pair in range(100)
        for n_shingles in (100, 80 - pair % 2)
    ]
    duplicates_df = find_duplicate_groups(documents(spark, texts)).filter("NOT kept")
    assert values(duplicates_df, "doc_id") == list(range(1, 200, 4))


def test_keeps_one_row_per_group_regardless_of_ids_and_extra_columns(spark):
    rows = [
        (None, "a"),
        (7, "A"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (None, "d"),
        (4, None),
        (5, None),
    ]
    docs = with_extra_columns(
        make_docs_df(spark, rows), "id", "kept", "variant", "node"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "d"), (3, "b"), (3, "c"), (4, None), (5, None), (7, "A")]
    assert values(deduplicated_df, "doc_id", "text", "kept") == [
        (*row, "extra") for row in expected
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_hash_collision_does_not_merge_texts_with_null_ids(spark):
    texts = find_colliding_texts(spark)
    docs = make_docs_df(spark, [(None, text) for text in texts])
    assert values(drop_near_duplicates(docs), "text") == texts


@pytest.mark.parametrize("sources", [("books", "web"), ("web", "books")])
def test_deduplication_is_independent_of_row_order(spark, sources):
    rows = [(1, "same", source) for source in sources]
    docs = make_df(spark, "doc_id bigint, text string, source string", rows).coalesce(1)
    assert values(drop_near_duplicates(docs)) == [(1, "same", "books")]
