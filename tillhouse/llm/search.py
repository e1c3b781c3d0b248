"""Exact top-k BM25 search over sharded inverted indexes, pruned by block-max WAND.

Each task indexes its own documents, so no text is shuffled. Document frequencies are summed over
all shards, which makes a document's score independent of its shard; merging the per-task top k
therefore gives the exact global top k. Queries are broadcast in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    flatten,
    lists,
    lengths_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.batches import (
    Batches,
    blocks,
    map_arrow_partitions,
    apply_text_udf,
    rebatch_by_size,
    valid_utf8_text,
)
from tillhouse.llm.words import ALPHANUMERIC_RULE, TokenizedTexts
from tillhouse.operators.frames import union_all
from tillhouse.policy import MB
from tillhouse.storage.scratch import ScratchDirectory, materialize

SHARD_BYTES = 12 * MB
QUERY_BLOCK_BYTES = 8 * MB
BLOCK_DOCS = 32
# A posting list is long enough to benefit from skipping if it covers 1 in N documents of its shard.
LONG_POSTING_LIST_LENGTH = 8
# Maximum share of the threshold that skipped lists may contribute. Higher skips more, prunes less.
TRAILING_SHARE = 0.6
# Term scores are quantised to this step, so sums and ties are exact in any summation order.
SCORE_STEP = 2.0**-30

SHARD_SCHEMA = (
    "n_docs bigint, n_words bigint, doc_ids array<bigint>, lengths array<int>, "
    "terms array<bigint>, list_lengths array<int>, postings binary, frequencies binary"
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (`k1`) and length normalisation (`b`)."""

    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_freqs: np.ndarray, docs: int) -> np.ndarray:
        return np.log1p((docs - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturated(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build a materialised index with one row per shard: its documents, terms and posting lists.

    Terms are lower-cased runs of letters and digits. Every row with a non-null `doc_id` is
    indexed, including duplicates. Null text is treated as empty.
    """
    valid_docs = docs.select(F.col("doc_id").cast("long"), valid_utf8_text()).where(
        "doc_id IS NOT NULL"
    )
    return materialize(
        map_arrow_partitions(
            valid_docs, partial(_index_shards, shard_bytes), SHARD_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` documents per (query_id, text) row, as (query_id, rank, doc_id, score).

    Each distinct query term counts once. Documents with no matching term are not returned, so a
    null or empty query produces no rows. Ties are broken by ascending `doc_id`.
    """
    spark = index.sparkSession
    n_docs, n_words = (
        total or 1 for total in index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    )
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    results = []
    with ScratchDirectory(spark) as scratch:
        shard_doc_freqs = index.select(
            F.inline(F.arrays_zip("terms", "list_lengths"))
        ).toDF("term", "docs")
        doc_freqs = scratch.keep(
            shard_doc_freqs.groupBy("term").agg(F.sum("docs").alias("docs"))
        )
        terms = apply_text_udf(_distinct_terms, "array<bigint>").alias("terms")
        query_terms = scratch.keep(
            queries.select(F.col("query_id").cast("long"), terms)
        )
        for block in blocks(query_terms, "terms", block_bytes):
            weighted_queries = _apply_idf_weights(
                block, doc_freqs, partial(bm25.idf, docs=n_docs)
            )
            broadcast_queries = spark.sparkContext.broadcast(weighted_queries)
            search_partition = partial(
                _search_shards, broadcast_queries, bm25, n_words / n_docs, k
            )
            hits = map_arrow_partitions(
                index,
                search_partition,
                "query int, query_id long, doc_id long, score double",
            )
            ranked = hits.withColumn("rank", F.row_number().over(rank_window)).where(
                f"rank <= {k}"
            )
            results.append(
                materialize(ranked.select("query_id", "rank", "doc_id", "score"))
            )
            broadcast_queries.destroy()
    return union_all(results)


def _pack_ints(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _unpack_ints(packed: pa.Scalar, count: int) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, f"u{len(data) // count}")


def _index_shards(shard_bytes: int, batches: Batches) -> Iterator[dict]:
    for shard in rebatch_by_size(batches, shard_bytes):
        chunks = (
            TokenizedTexts(batch["text"], ALPHANUMERIC_RULE)
            for batch in rebatch_by_size([shard])
        )
        hashes, lengths = map(
            np.concatenate, zip(*((chunk.hashes, chunk.counts) for chunk in chunks))
        )
        term_indices, terms = pd.factorize(hashes.view(np.int64))
        term_indices, postings, term_freqs = count_pairs(
            term_indices, lengths_to_row_indices(lengths)
        )
        yield {
            "n_docs": [len(shard)],
            "n_words": [len(hashes)],
            "doc_ids": [shard["doc_id"].to_numpy()],
            "lengths": [lengths],
            "terms": [terms],
            "list_lengths": [np.bincount(term_indices)],
            "postings": [_pack_ints(postings)],
            "frequencies": [_pack_ints(term_freqs)],
        }


def _distinct_terms(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(texts, ALPHANUMERIC_RULE)
    term_indices, terms = pd.factorize(tokens.hashes.view(np.int64))
    text_indices, term_indices, _ = count_pairs(tokens.owners, term_indices)
    return lists(terms[term_indices], text_indices, len(texts))


def _apply_idf_weights(
    block: pa.RecordBatch, doc_freqs: DataFrame, idf: partial
) -> SimpleNamespace:
    """Return a block of queries with the corpus-wide IDF weight of each distinct term."""
    terms, query_lengths = flatten(block["terms"])
    term_indices, terms = pd.factorize(terms)
    query_terms = doc_freqs.sparkSession.createDataFrame(pa.table({"term": terms}))
    matched = doc_freqs.join(F.broadcast(query_terms), "term").toArrow()
    counts = pd.Series(matched["docs"].to_numpy(), matched["term"].to_numpy())
    return SimpleNamespace(
        ids=block["query_id"],
        bounds=lengths_to_offsets(query_lengths),
        numbers=term_indices.astype(np.int32),
        terms=terms,
        weights=idf(counts.reindex(terms, fill_value=0).to_numpy()),
    )


class _Shard:
    """A shard's posting lists with their scores, list maxima and, for long lists, block maxima."""

    def __init__(
        self,
        row: pa.RecordBatch,
        queries: SimpleNamespace,
        bm25: Bm25Params,
        avg_doc_length: float,
    ) -> None:
        self.doc_ids, lengths, terms, self._sizes = (
            flatten(row[name])[0]
            for name in ("doc_ids", "lengths", "terms", "list_lengths")
        )
        self.lists = pd.Index(terms).get_indexer(queries.terms)
        weights = np.zeros(len(terms))
        weights[self.lists[self.lists >= 0]] = queries.weights[self.lists >= 0]

        self._bounds = lengths_to_offsets(self._sizes)
        self._docs = _unpack_ints(row["postings"][0], self._bounds[-1])
        term_freqs = _unpack_ints(row["frequencies"][0], self._bounds[-1])
        scores = bm25.saturated(term_freqs, (lengths / avg_doc_length)[self._docs])
        self._scores = (
            np.ceil(scores * np.repeat(weights / SCORE_STEP, self._sizes)) * SCORE_STEP
        )
        self._maxima = np.maximum.reduceat(self._scores, self._bounds[:-1])

        # Store long posting lists as dense arrays for constant-time lookup by document.
        long_lists = np.flatnonzero(
            (self._sizes * LONG_POSTING_LIST_LENGTH >= len(lengths)) & (weights > 0)
        )
        self._long_rows = np.full(len(terms), -1)
        self._long_rows[long_lists] = np.arange(len(long_lists))
        block_count = -(-len(lengths) // BLOCK_DOCS)
        self._long = np.zeros((len(long_lists), block_count * BLOCK_DOCS))
        postings = self._postings(long_lists)
        self._long[
            lengths_to_row_indices(self._sizes[long_lists]), self._docs[postings]
        ] = self._scores[postings]
        self._block_maxima = self._long.reshape(
            len(long_lists), block_count, BLOCK_DOCS
        ).max(axis=2)

    def _postings(self, list_indices: np.ndarray) -> np.ndarray:
        return concat_ranges(self._bounds[list_indices], self._sizes[list_indices])

    def reaching(
        self, list_indices: np.ndarray, threshold: float, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of top-k candidates that score at least `threshold`.

        This is block-max WAND (Ding and Suel, SIGIR 2011), with each check vectorised over all
        documents instead of applied to one cursor position at a time.
        """
        if self._maxima[list_indices].sum() < threshold:
            return self.doc_ids[:0], self._scores[:0]
        is_long = self._long_rows[list_indices] >= 0
        long_lists = list_indices[is_long]
        postings = self._postings(list_indices[~is_long])
        long_lists = long_lists[np.argsort(self._maxima[long_lists])]
        rows = self._long_rows[long_lists]
        upper_bounds = np.cumsum(self._maxima[long_lists])
        partial_scores = np.bincount(
            self._docs[postings], self._scores[postings], self._long.shape[1]
        )

        # Scoring the most promising documents first raises the threshold for all others.
        if len(partial_scores) > 2 * k:
            candidates = np.argpartition(partial_scores, -2 * k)[-2 * k :]
            scores = partial_scores[candidates] + self._long[
                rows[:, None], candidates
            ].sum(axis=0)
            threshold = max(threshold, np.partition(scores, -k)[-k])

        # Lists whose maxima sum to less than the threshold cannot supply a pivot, so defer them.
        n_trailing = np.searchsorted(upper_bounds, threshold * TRAILING_SHARE)
        trailing = rows[:n_trailing]
        partial_scores = partial_scores + self._long[rows[n_trailing:]].sum(axis=0)
        pivots = np.flatnonzero(
            partial_scores >= threshold - self._maxima[long_lists[:n_trailing]].sum()
        )

        # Check the trailing lists' block maxima before scoring in full. This prunes most pivots.
        block_upper_bounds = self._block_maxima[trailing].sum(axis=0)
        pivots = pivots[
            partial_scores[pivots] + block_upper_bounds[pivots // BLOCK_DOCS]
            >= threshold
        ]
        scores = partial_scores[pivots] + self._long[trailing[:, None], pivots].sum(
            axis=0
        )
        return self.doc_ids[pivots[scores >= threshold]], scores[scores >= threshold]


def _search_shards(
    block: Broadcast, bm25: Bm25Params, avg_doc_length: float, k: int, batches: Batches
) -> Iterator[dict]:
    """Yield each query's top k over a task's shards, carrying its threshold across shards."""
    queries = block.value
    top_ids = np.zeros((len(queries.ids), k), int)
    top_scores = np.zeros((len(queries.ids), k))
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        if not row["n_words"][0].as_py():
            continue
        shard = _Shard(row, queries, bm25, avg_doc_length)
        for query, (start, end) in enumerate(zip(queries.bounds, queries.bounds[1:])):
            list_indices = shard.lists[queries.numbers[start:end]]
            threshold = max(top_scores[query, -1], SCORE_STEP)
            ids, scores = shard.reaching(list_indices[list_indices >= 0], threshold, k)
            ids = np.append(top_ids[query], ids)
            scores = np.append(top_scores[query], scores)
            top_k = np.lexsort((ids, -scores))[:k]
            top_ids[query], top_scores[query] = ids[top_k], scores[top_k]
    query_indices, ranks = np.nonzero(top_scores)
    yield {
        "query": query_indices,
        "query_id": queries.ids.take(query_indices),
        "doc_id": top_ids[query_indices, ranks],
        "score": top_scores[query_indices, ranks],
    }
