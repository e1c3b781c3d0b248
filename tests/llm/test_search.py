"""Tests for BM25 search against a brute-force reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import documents, make_docs_df, with_extra_columns
from tests.support import make_df, values
from tillhouse.llm.search import build_index, search


def make_queries_df(spark, texts):
    return make_df(spark, "query_id bigint, text string", enumerate(texts)).coalesce(1)


def compute_bm25_scores(texts):
    term_freqs = [Counter((text or "").split()) for text in texts]
    doc_freqs = Counter(term for freqs in term_freqs for term in freqs)
    total_tokens = sum(map(Counter.total, term_freqs))
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for freqs in term_freqs:
        length_norm = 1.2 * (
            0.25 + 0.75 * freqs.total() * len(term_freqs) / total_tokens
        )
        yield {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in freqs.items()
        }


def brute_force_top_k(doc_scores, query, k):
    terms = set((query or "").split())
    totals = (
        math.fsum(map(scores.get, terms.intersection(scores))) for scores in doc_scores
    )
    ranked = sorted((-total, doc_id) for doc_id, total in enumerate(totals))
    return [(doc_id, -neg_score) for neg_score, doc_id in ranked[:k] if neg_score]


@pytest.mark.parametrize(
    "k, shard_bytes, block_bytes", [(10, 10**6, 10**6), (3, 40_000, 6000)]
)
def test_pruned_search_matches_brute_force_top_k(spark, k, shard_bytes, block_bytes):
    rng = Random(1)

    def generate_zipf_text(length):
        return " ".join(f"t{int(2000 ** rng.random())}" for _ in range(length))

    texts = [generate_zipf_text(rng.choice([3, 30, 100])) for _ in range(900)]
    texts += [texts[5]] * 300 + [None, "", generate_zipf_text(70_000) + " t1" * 70_000]
    queries = [
        *map(generate_zipf_text, [1, 1, 2, 3, 5, 8, 300]),
        *texts[:12],
        texts[-1],
        None,
        "",
        "absent",
    ]
    index = build_index(documents(spark, texts), shard_bytes)
    doc_scores = list(compute_bm25_scores(texts))
    actual = values(
        search(index, make_queries_df(spark, queries), k, block_bytes=block_bytes)
    )
    assert actual == [
        (query_id, rank, doc_id, pytest.approx(score, abs=1e-5))
        for query_id, query in enumerate(queries)
        for rank, (doc_id, score) in enumerate(
            brute_force_top_k(doc_scores, query, k), 1
        )
    ]


def test_index_keeps_duplicate_rows_and_drops_null_ids(spark):
    docs_df = make_docs_df(
        spark, [(2, "Tea!"), (2, "Tea!"), (None, "tea"), (1, "coffee"), (3, None)]
    )
    index = build_index(with_extra_columns(docs_df, "terms", "score"))
    assert values(search(index, make_queries_df(spark, ["TEA"])), "rank", "doc_id") == [
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize(
    "texts, queries", [([], ["tea"]), (["tea"], []), ([None, ""], ["tea"])]
)
def test_empty_corpus_or_queries_return_no_results(spark, texts, queries):
    assert search(
        build_index(documents(spark, texts)), make_queries_df(spark, queries)
    ).isEmpty()
