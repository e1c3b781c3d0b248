"""Benchmark contamination detection for training documents, using one FM-index per shard.

Each task indexes its documents one shard at a time, runs a backward search for every benchmark
n-gram, and locates the matches. The corpus is never shuffled, so no document, source or passage
can become a hot key. The benchmark is broadcast in size-limited blocks, with one pass per block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    flatten,
    lists,
    lengths_to_row_indices,
    concat_ranges,
    make_struct_array,
)
from tillhouse.llm.batches import blocks, apply_text_udf
from tillhouse.llm.columns import (
    SPANS_SCHEMA,
    count_span_words,
    merged,
    temp_column_name,
    remove_spans,
    with_struct_fields,
)
from tillhouse.llm.fm_index import FmIndex
from tillhouse.llm.words import PUNCTUATION_RULE, TokenizedTexts
from tillhouse.policy import MB
from tillhouse.storage.scratch import ScratchDirectory, materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

SHARD_BYTES = 2 * MB
BENCHMARK_BLOCK_BYTES = 8 * MB

# Document separator symbol. Word symbols start at the next value.
_BOUNDARY = 1


def mark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with benchmark items (`item_id`, `text`).

    Matching ignores ASCII case and punctuation. Items are split into n-grams of `ngram_size`
    words. Shorter items are matched whole, and items with no words are skipped. Added columns:

    - `n_words`: word count, or 0 for null text
    - `spans`: merged word ranges covered by matching n-grams
    - `item_ids`: ids of matching items as distinct sorted strings; a null id becomes ''
    - `n_hit`: number of words covered by `spans`
    - `contaminated`: whether `n_hit` is positive and at least `threshold_percent` of `n_words`
    """
    spark = docs.sparkSession
    overlap_col = temp_column_name()
    block_overlap_col = temp_column_name()
    result_schema = f"n_words bigint, spans {SPANS_SCHEMA}, item_ids array<string>"
    with ScratchDirectory(spark) as scratch:
        item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias(
            "item_id"
        )
        items_df = benchmark.select(
            item_id, apply_text_udf(_hash_words, "array<bigint>").alias("words")
        )
        for block_index, block in enumerate(
            blocks(scratch.keep(items_df), "words", block_bytes)
        ):
            search_fn = partial(
                _search_shard, spark.sparkContext.broadcast(block), ngram_size
            )
            overlap = apply_text_udf(search_fn, result_schema, SHARD_BYTES)
            if block_index:
                docs = materialize(docs).withColumn(block_overlap_col, overlap)
                overlap = _combine_overlaps(
                    F.col(overlap_col), F.col(block_overlap_col)
                )
            docs = docs.withColumn(overlap_col, overlap).drop(block_overlap_col)

    marked_df = with_struct_fields(docs, F.col(overlap_col)).drop(overlap_col)
    marked_df = marked_df.withColumn("n_hit", count_span_words(F.col("spans")))
    meets_threshold = 100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    return marked_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def remove_overlap(marked_df: DataFrame) -> DataFrame:
    """Drop documents `mark_overlap` flagged as contaminated and remove the spans from the rest."""
    cleaned_text = remove_spans(F.col("spans"), PUNCTUATION_RULE)
    return marked_df.where(~F.col("contaminated")).withColumn("text", cleaned_text)


def _combine_overlaps(left: Column, right: Column) -> Column:
    return F.struct(
        left.n_words.alias("n_words"),
        merged(F.concat(left.spans, right.spans)).alias("spans"),
        F.sort_array(F.array_union(left.item_ids, right.item_ids)).alias("item_ids"),
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, PUNCTUATION_RULE)
    return pa.ListArray.from_arrays(words.bounds, words.hashes.view(np.int64))


def _search_shard(block: Broadcast, ngram_size: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, PUNCTUATION_RULE)
    symbols, vocabulary = pd.factorize(words.hashes.view(np.int64))
    index = FmIndex(np.insert(symbols + _BOUNDARY + 1, words.bounds[1:], _BOUNDARY))

    item_words, item_lengths = flatten(block.value["words"])
    ngram_lengths = np.minimum(item_lengths, ngram_size)
    ngram_counts = np.where(item_lengths > 0, item_lengths - ngram_lengths + 1, 0)
    item_indices = lengths_to_row_indices(ngram_counts)
    ends = concat_ranges(
        lengths_to_offsets(item_lengths)[:-1] + ngram_lengths, ngram_counts
    )
    vocab_ids = pd.Index(vocabulary).get_indexer(item_words)
    low, high = index.search(
        np.where(vocab_ids < 0, -1, vocab_ids + _BOUNDARY + 1),
        ends,
        ngram_lengths[item_indices],
    )

    # Identical n-grams share a suffix array range and length. Deduplicate to locate each only once.
    matched = np.flatnonzero(low < high)
    item_indices = item_indices[matched]
    low = low[matched]
    high = high[matched]
    ngram_keys = low * (ngram_size + 1) + ngram_lengths[item_indices]
    _, first_indices, item_ngram_ids = np.unique(
        ngram_keys, return_index=True, return_inverse=True
    )
    match_counts = (high - low)[first_indices]
    positions = index.locate(concat_ranges(low[first_indices], match_counts))
    doc_ngram_ids = lengths_to_row_indices(match_counts)
    docs = np.searchsorted(words.bounds[1:] + np.arange(len(texts)), positions)
    starts = positions - words.bounds[docs] - docs

    item_ids, item_indices = np.unique(
        block.value["item_id"].take(item_indices).to_pylist(), return_inverse=True
    )
    matched_docs, item_indices = _find_doc_item_pairs(
        docs, doc_ngram_ids, item_ngram_ids, item_indices
    )
    return make_struct_array(
        n_words=words.counts,
        spans=_merge_occurrences(
            docs,
            starts,
            starts + (ngram_keys[first_indices] % (ngram_size + 1))[doc_ngram_ids],
            len(texts),
        ),
        item_ids=lists(
            pa.array(item_ids.tolist(), pa.string()).take(item_indices),
            matched_docs,
            len(texts),
        ),
    )


def _find_doc_item_pairs(
    docs: np.ndarray,
    doc_ngram_ids: np.ndarray,
    item_ngram_ids: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document, benchmark item) pairs that share an n-gram."""
    docs, doc_ngram_ids, _ = count_pairs(docs, doc_ngram_ids)
    item_ngram_ids, item_indices, _ = count_pairs(item_ngram_ids, item_indices)
    items_per_ngram = np.bincount(item_ngram_ids)
    join_indices = concat_ranges(
        lengths_to_offsets(items_per_ngram)[doc_ngram_ids],
        items_per_ngram[doc_ngram_ids],
    )
    return count_pairs(
        np.repeat(docs, items_per_ngram[doc_ngram_ids]), item_indices[join_indices]
    )[:2]


def _merge_occurrences(
    docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_docs: int
) -> pa.Array:
    """Merge overlapping or adjacent matches into spans for each document."""
    starts = np.sort(docs << 32 | starts)
    ends = np.sort(docs << 32 | ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    return lists(
        make_struct_array(start=starts & 0xFFFFFFFF, end=ends & 0xFFFFFFFF),
        starts >> 32,
        n_docs,
    )
