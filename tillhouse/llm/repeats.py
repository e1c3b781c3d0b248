"""Detect repeated passages across a corpus using a sparse word-level suffix array.

Suffixes are sampled by minimiser: each window of `min_words` words selects the suffix whose
leading n-gram (its head) has the smallest hash. Selection depends only on content, so identical
windows select the same suffix at the same offset (Grabowski and Raniszewski, SPIRE 2015). About
one suffix in 16 is sampled.

Suffixes are sorted by head. Only those that share a head with a neighbour are joined to their
context words, fully sorted, and extended to the right and left. The sort is range-partitioned
with the location as the last key, which spreads a frequent passage over many tasks to avoid skew.
Runs split by a batch boundary are merged afterwards, using one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import flatten, mix64, is_run_start
from tillhouse.llm.batches import (
    Batches,
    map_arrow_partitions,
    rebatch_by_size,
    valid_utf8_text,
)
from tillhouse.llm.columns import (
    SPANS_SCHEMA,
    join_results,
    count_span_words,
    identity,
    merged,
    remove_spans,
)
from tillhouse.llm.words import WHITESPACE_RULE, TokenizedTexts, hash_ngrams
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import ScratchDirectory, materialize

MIN_WORDS = 50

_DOC_KEY = ["id", "variant"]
_SUFFIX_SCHEMA = "head bigint, id bigint, variant bigint, position int"
_MATCH_SCHEMA = "id bigint, variant bigint, start bigint, end bigint, is_copy boolean, cut_run bigint"


@dataclass(frozen=True)
class _MatchWindow:
    """A window size, split into a head n-gram and flank words that may lie on either side of it."""

    words: int

    @property
    def flank(self) -> int:
        return self.words * 3 // 5

    @property
    def head(self) -> int:
        return self.words - self.flank


def mark_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Annotate each document with its passages of at least `min_words` that also occur elsewhere.

    `repeated_spans` covers all such passages, and `copied_spans` those with an earlier occurrence:
    under a smaller `doc_id`, or earlier in the same text. `n_repeated` and `n_copied` are their
    word counts. Text is split on whitespace, and A to Z are lower-cased. Null ids sort last. Rows
    with the same id and text count as one document, not copies. Short and null texts have no spans.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    stretch = _MatchWindow(min_words)
    texts = docs.select(*identity(), valid_utf8_text())
    with ScratchDirectory(docs.sparkSession) as scratch:
        sampled = scratch.keep(
            map_arrow_partitions(
                texts, partial(_sample_suffixes, stretch), _SUFFIX_SCHEMA
            )
        )
        candidates = map_arrow_partitions(
            _sort_suffixes(sampled), _filter_candidate_suffixes, _SUFFIX_SCHEMA
        )
        positions_by_doc = candidates.groupBy(*_DOC_KEY).agg(
            F.collect_set("position").alias("positions")
        )
        texts = lookup_join(texts, positions_by_doc, _DOC_KEY, "inner")
        suffixes = map_arrow_partitions(
            texts,
            partial(_with_context_hashes, stretch),
            f"{_SUFFIX_SCHEMA}, flanks binary",
        )
        matches = scratch.keep(
            map_arrow_partitions(
                _sort_suffixes(suffixes),
                partial(_extend_matches, stretch),
                _MATCH_SCHEMA,
            )
        )
        marked = join_results(docs, identity(), materialize(_spans(matches)))
    for kind in ("repeated", "copied"):
        spans = F.coalesce(f"{kind}_spans", F.array().cast(SPANS_SCHEMA))
        marked = marked.withColumns(
            {f"{kind}_spans": spans, f"n_{kind}": count_span_words(spans)}
        )
    return marked


def remove_copied_spans(marked: DataFrame) -> DataFrame:
    """Remove `copied_spans` from each text, keeping only the first occurrence of each passage."""
    return marked.withColumn(
        "text", remove_spans(F.col("copied_spans"), WHITESPACE_RULE)
    )


def _sort_suffixes(suffixes: DataFrame) -> DataFrame:
    sort_keys = ["head", *_DOC_KEY, "position"]
    return suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _spans(matches: DataFrame) -> DataFrame:
    location = F.struct(*_DOC_KEY, "start")
    run_window = Window.partitionBy("cut_run")
    boundary_matches = (
        matches.filter("cut_run IS NOT NULL")
        .withColumns(
            {
                "first": F.min(location).over(run_window),
                "last": F.max(location).over(run_window),
            }
        )
        .filter("first != last")
        .withColumn("is_copy", location != F.col("first"))
    )

    def collect_spans(condition: Column) -> Column:
        return merged(F.collect_set(F.when(condition, F.struct("start", "end"))))

    all_matches = matches.filter("cut_run IS NULL").union(
        boundary_matches.select(*matches.columns)
    )
    return all_matches.groupBy(*_DOC_KEY).agg(
        collect_spans(F.lit(True)).alias("repeated_spans"),
        collect_spans(F.col("is_copy")).alias("copied_spans"),
    )


def _find_minimisers(
    tokens: TokenizedTexts, stretch: _MatchWindow
) -> tuple[np.ndarray, ...]:
    """Return each minimiser's head hash, its word index, and the word range its windows cover."""
    heads = hash_ngrams(tokens.hashes, stretch.head)
    minima = heads >> 32 << 32 | np.arange(len(heads), dtype=np.uint64)
    width = 1
    while width <= stretch.flank:
        step = min(width, stretch.flank + 1 - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = np.flatnonzero(
        tokens.owners[: len(minima)] == tokens.owners[stretch.words - 1 :]
    )
    word_indices = (minima[starts] & 0xFFFFFFFF).view(np.int64)
    is_first = is_run_start(word_indices)
    is_last = is_run_start(word_indices[::-1])[::-1]
    word_indices = word_indices[is_first]
    return (
        heads[word_indices].view(np.int64),
        word_indices,
        starts[is_first],
        starts[is_last] + stretch.words,
    )


def _build_suffix_rows(
    docs: pa.RecordBatch,
    tokens: TokenizedTexts,
    heads: np.ndarray,
    word_indices: np.ndarray,
) -> dict:
    doc_indices = tokens.owners[word_indices]
    doc_keys = {name: docs[name].take(doc_indices) for name in _DOC_KEY}
    return doc_keys | {
        "head": heads,
        "position": word_indices - tokens.bounds[doc_indices],
    }


def _sample_suffixes(stretch: _MatchWindow, batches: Batches) -> Iterator[dict]:
    for docs in rebatch_by_size(batches):
        tokens = TokenizedTexts(docs["text"], WHITESPACE_RULE)
        yield _build_suffix_rows(docs, tokens, *_find_minimisers(tokens, stretch)[:2])


def _filter_candidate_suffixes(batches: Batches) -> Iterator[dict]:
    """Keep suffixes that share a head with an adjacent row.

    A batch's first and last rows are always kept, since they may match a row in another batch.
    """
    for suffixes in filter(len, batches):
        heads = suffixes["head"].to_numpy()
        same_head = np.concatenate([[True], heads[1:] == heads[:-1], [True]])
        yield dict(
            zip(
                suffixes.column_names,
                suffixes.filter(same_head[1:] | same_head[:-1]).columns,
            )
        )


def _with_context_hashes(stretch: _MatchWindow, batches: Batches) -> Iterator[dict]:
    """Add 32-bit hashes of the words around each head, with 0 for words outside its windows."""
    offsets = np.r_[-stretch.flank : 0, stretch.head : stretch.words]
    for docs in rebatch_by_size(batches):
        tokens = TokenizedTexts(docs["text"], WHITESPACE_RULE)
        positions, counts = flatten(docs["positions"])
        minimisers = _find_minimisers(tokens, stretch)
        candidates = np.searchsorted(
            minimisers[1], positions + np.repeat(tokens.bounds[:-1], counts)
        )
        word_hashes = np.maximum(tokens.hashes.astype(np.uint32), 1)
        for chunk in np.array_split(candidates, len(candidates) // 20_000 + 1):
            heads, word_indices, starts, ends = (column[chunk] for column in minimisers)
            context_indices = word_indices[:, None] + offsets
            in_window = (context_indices >= starts[:, None]) & (
                context_indices < ends[:, None]
            )
            flanks = (word_hashes.take(context_indices, mode="clip") * in_window).view(
                f"S{4 * len(offsets)}"
            )
            packed = pa.array(flanks.ravel(), pa.binary(flanks.itemsize))
            yield _build_suffix_rows(docs, tokens, heads, word_indices) | {
                "flanks": packed
            }


def _find_equal_runs(
    heads: np.ndarray, flanks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix order and a run-start mask of identical windows for each left extension.

    Adjacent suffixes are first extended right to their longest common prefix (LCP). Starting from
    no left context, each step prepends one word with a stable sort and requires one fewer matching
    word on the right.
    """
    width = flanks.shape[1] // 2
    order = np.lexsort((*flanks[:, : width - 1 : -1].T, heads))
    right = flanks[order, width:]
    lcp = np.append(
        0, np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
    )
    ranks = np.arange(len(order))
    prefix_groups = heads[order]
    for n_left in range(width + 1):
        if n_left:
            permutation = np.argsort(
                left_words := flanks[order, width - n_left], kind="stable"
            )
            order = order[permutation]
            ranks = ranks[permutation]
            prefix_groups = np.cumsum(
                is_run_start(left_words[permutation], prefix_groups[permutation])
            )
        yield order, is_run_start(prefix_groups, np.cumsum(lcp < width - n_left)[ranks])


def _extend_matches(stretch: _MatchWindow, batches: Batches) -> Iterator[dict]:
    """Yield each suffix's extended match, and the first window of runs that may span batches."""
    width = stretch.flank
    hash_factors = mix64(np.arange(1, 2 * width + 1, dtype=np.uint64)).view(np.int64)
    for suffixes in filter(len, batches):
        heads, *location_columns = (
            suffixes[name].to_numpy() for name in ("head", *_DOC_KEY, "position")
        )
        flanks = np.frombuffer(b"".join(suffixes["flanks"].to_pylist()), np.uint32)
        flanks = flanks.reshape(-1, 2 * width)
        location_ranks = np.cumsum(is_run_start(heads, *location_columns))
        at_boundary = (heads == heads[0]) | (heads == heads[-1])

        def build_match_rows(
            rows: np.ndarray, max_left: np.ndarray | int, min_left: np.ndarray | int
        ) -> dict:
            ids, variants, positions = (column[rows] for column in location_columns)
            span = {
                "start": positions - max_left,
                "end": positions - min_left + stretch.words,
            }
            return span | {"id": ids, "variant": variants}

        repeated, copied = np.zeros((2, len(heads), width + 1), bool)
        for n_left, (order, start_mask) in enumerate(_find_equal_runs(heads, flanks)):
            run_ids = np.cumsum(start_mask) - 1
            run_starts = np.flatnonzero(start_mask)
            ranks = location_ranks[order]
            is_complete = (flanks[order, width - n_left] != 0) & (
                flanks[order, 2 * width - n_left - 1] != 0
            )
            first_ranks = np.minimum.reduceat(ranks, run_starts)[run_ids]
            repeated[order, n_left] = is_complete & (
                first_ranks < np.maximum.reduceat(ranks, run_starts)[run_ids]
            )
            copied[order, n_left] = is_complete & (first_ranks < ranks)
            if len(
                boundary_rows := order[
                    is_complete & (first_ranks == ranks) & at_boundary[order]
                ]
            ):
                context = slice(width - n_left, 2 * width - n_left)
                window_hashes = (
                    flanks[boundary_rows, context] @ hash_factors[context]
                    + heads[boundary_rows]
                )
                flags = {
                    "is_copy": pa.nulls(len(boundary_rows)),
                    "cut_run": window_hashes,
                }
                yield build_match_rows(boundary_rows, n_left, n_left) | flags

        for is_copy, mask in ((False, repeated & ~copied), (True, copied)):
            rows = np.flatnonzero(mask.any(axis=1))
            max_left, min_left = width - mask[rows, ::-1].argmax(axis=1), mask[
                rows
            ].argmax(axis=1)
            flags = {
                "is_copy": np.full(len(rows), is_copy),
                "cut_run": pa.nulls(len(rows)),
            }
            yield build_match_rows(rows, max_left, min_left) | flags
