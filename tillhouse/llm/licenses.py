"""License detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of each template word. The highest-IDF words are
then indexed with the templates and offsets where they occur. The second pass looks up each text's
words in that index. Each posting votes for a start position of its template; candidates with
enough votes are verified by aligning the template with the text and checking its required phrases.
The texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    lists,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    make_struct_array,
)
from tillhouse.llm.batches import (
    Batches,
    map_arrow_partitions,
    apply_text_udf,
    rebatch_by_size,
    valid_utf8_text,
)
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tillhouse.llm.words import PUNCTUATION_RULE, TokenizedTexts

MIN_MATCH_RATIO = 0.7
SLACK_WORDS = 4

_RESULT_SCHEMA = "n_words bigint, matches array<struct<template: int, first_word: bigint, share: double>>"
_CANDIDATE_BATCH_SIZE = 10_000


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match_ratio: float = MIN_MATCH_RATIO,
    slack: int = SLACK_WORDS,
) -> DataFrame:
    """Detect licenses, adding `n_words`, `matches`, distinct sorted `labels` and the top `score`.

    A template matches when its required phrases are present and the words found within `slack`
    words of their expected position make up at least `min_match_ratio` of its total IDF. A
    template consisting of a single required phrase needs an exact match.

    Each match has a `template` index, a `label`, a zero-based `first_word` and a `score` (the match
    ratio times the template's certainty). Documents without matches score 0. Matching ignores
    ASCII case and punctuation. Null text is treated as empty.
    """
    layouts = [
        _TemplateLayout(template, min_match_ratio, slack) for template in templates
    ]
    vocabulary = pd.Index(
        np.unique(np.concatenate([layout.hashes for layout in layouts]))
    )
    idf = _compute_idf(docs, vocabulary)
    for layout in layouts:
        layout.weigh(idf[vocabulary.get_indexer(layout.hashes)])
    scanned_df = with_struct_fields(
        docs, apply_text_udf(_RareWordIndex(layouts).scan, _RESULT_SCHEMA)
    )

    labels = F.lit([template.label for template in templates])
    certainties = F.lit([template.certainty for template in templates])
    matches = F.transform(
        "matches",
        lambda match: F.struct(
            match.template.alias("template"),
            F.get(labels, match.template).alias("label"),
            match.first_word.alias("first_word"),
            (match.share * F.get(certainties, match.template)).alias("score"),
        ),
    )
    summary_cols = {
        "labels": F.sort_array(F.array_distinct("matches.label")),
        "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
    }
    return scanned_df.withColumn("matches", matches).withColumns(summary_cols)


def _count_document_frequencies(
    vocabulary: pd.Index, batches: Batches
) -> Iterator[dict]:
    """Count each word's document frequency in a partition. The last entry is the document total."""
    doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in rebatch_by_size(batches):
        words = TokenizedTexts(batch["text"], PUNCTUATION_RULE)
        vocab_ids = vocabulary.get_indexer(words.hashes)
        doc_vocab_ids = count_pairs(
            words.owners[vocab_ids >= 0], vocab_ids[vocab_ids >= 0]
        )[1]
        doc_counts += np.append(
            np.bincount(doc_vocab_ids, minlength=len(vocabulary)), len(batch)
        )
    yield {"word": np.arange(len(doc_counts)), "docs": doc_counts}


def _compute_idf(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    texts_df = docs.select(valid_utf8_text())
    doc_counts = np.zeros(len(vocabulary) + 1)
    partial_counts_df = map_arrow_partitions(
        texts_df,
        partial(_count_document_frequencies, vocabulary),
        "word int, docs bigint",
    )
    for vocab_id, doc_count in partial_counts_df.groupBy("word").sum("docs").collect():
        doc_counts[vocab_id] = doc_count
    return np.log1p((doc_counts[-1] + 1) / (doc_counts[:-1] + 1))


class _TemplateLayout:
    """A tokenized template with its required phrases and match tolerances."""

    def __init__(
        self, template: LicenseTemplate, min_match_ratio: float, slack: int
    ) -> None:
        segments = TokenizedTexts(
            pa.array(re.split("[{}]", template.wording)), PUNCTUATION_RULE
        )
        if not len(segments.hashes):
            raise ValueError(f"a template for {template.label} has no words")
        self.hashes = segments.hashes
        self._key_phrases = list(zip(segments.bounds[1::2], segments.bounds[2::2]))
        is_exact = not segments.counts[::2].any()
        self._slack, self._may_miss = (
            (0, 0.0) if is_exact else (slack, 1 - min_match_ratio)
        )

    def weigh(self, idf: np.ndarray) -> None:
        """Set IDF weights and select enough rare words that any match must include some of them."""
        self.weights = idf / idf.sum()
        idf_order = np.argsort(-idf, kind="stable")
        self.rare = idf_order[
            : np.searchsorted(np.cumsum(self.weights[idf_order]), self._may_miss) + 2
        ]
        self._quorum = self.weights[self.rare].sum() - self._may_miss - 1e-9

    def find(
        self, words: TokenizedTexts, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, start position and match ratio of each match.

        `positions` locates the rare words in `words`, and `offsets` locates them in the template.
        """
        order = np.lexsort((words.owners[positions], positions - offsets))
        starts = (positions - offsets)[order]
        doc_indices = words.owners[positions[order]]
        cumulative_votes = np.append(0, np.cumsum(self.weights[offsets[order]]))
        low, high = np.searchsorted(
            starts, [starts - self._slack, starts + self._slack + 1]
        )
        is_candidate = cumulative_votes[high] - cumulative_votes[low] >= self._quorum
        candidates, vote_counts = np.unique(
            [doc_indices[is_candidate], starts[is_candidate]],
            return_counts=True,
            axis=1,
        )

        candidate_batches = np.array_split(
            candidates, len(vote_counts) // _CANDIDATE_BATCH_SIZE + 1, axis=1
        )
        ratios = np.concatenate(
            [self._verify(words, *batch) for batch in candidate_batches]
        )
        doc_indices, starts, vote_counts, ratios = (
            values[ratios > 0] for values in (*candidates, vote_counts, ratios)
        )

        # Starts within the slack of one another are duplicates of one match. Keep the best.
        is_group_start = (
            np.diff(starts, prepend=-np.inf) > self._slack
        ) | is_run_start(doc_indices)
        best = np.lexsort((-vote_counts, -ratios, np.cumsum(is_group_start)))[
            is_group_start
        ]
        return doc_indices[best], starts[best], ratios[best]

    def _verify(
        self, words: TokenizedTexts, doc_indices: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's IDF-weighted match ratio, or 0 if it does not match."""
        word_matched = np.zeros((len(starts), len(self.hashes)), bool)
        phrase_matched = np.zeros((len(self._key_phrases), len(starts)), bool)
        for shift in range(-self._slack, self._slack + 1):
            positions = starts[:, None] + shift + np.arange(len(self.hashes))
            in_bounds = (positions >= words.bounds[doc_indices, None]) & (
                positions < words.bounds[doc_indices + 1, None]
            )
            word_matched |= (
                is_equal := in_bounds
                & (words.hashes.take(positions, mode="clip") == self.hashes)
            )
            for has_phrase, (start, end) in zip(phrase_matched, self._key_phrases):
                has_phrase |= is_equal[:, start:end].all(axis=1)
        missing_weight = ~word_matched @ self.weights
        return (1 - missing_weight) * (
            phrase_matched.all(axis=0) & (missing_weight <= self._may_miss)
        )


class _RareWordIndex:
    """An inverted index mapping each rare word to its (template, word offset) postings."""

    def __init__(self, layouts: list[_TemplateLayout]) -> None:
        hashes = np.concatenate([layout.hashes[layout.rare] for layout in layouts])
        order = np.argsort(hashes, kind="stable")
        unique_hashes, self._sizes = np.unique(hashes, return_counts=True)
        self._layouts = layouts
        self._rare = pd.Index(unique_hashes)
        self._templates = lengths_to_row_indices(
            [len(layout.rare) for layout in layouts]
        )[order]
        self._offsets = np.concatenate([layout.rare for layout in layouts])[order]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, PUNCTUATION_RULE)
        vocab_ids = self._rare.get_indexer(words.hashes)
        positions = np.flatnonzero(vocab_ids >= 0)
        posting_counts = self._sizes[vocab_ids[positions]]
        postings = concat_ranges(
            lengths_to_offsets(self._sizes)[vocab_ids[positions]], posting_counts
        )
        positions = np.repeat(positions, posting_counts)
        template_ids = self._templates[postings]
        offsets = self._offsets[postings]

        results = [(positions[:0], positions[:0], np.zeros(0), positions[:0])]
        for template in np.unique(template_ids):
            template_mask = template_ids == template
            matches = self._layouts[template].find(
                words, positions[template_mask], offsets[template_mask]
            )
            results.append((*matches, np.full(len(matches[0]), template)))
        doc_indices, starts, ratios, template_ids = map(np.concatenate, zip(*results))
        starts = np.maximum(starts - words.bounds[doc_indices], 0)
        matches = make_struct_array(
            template=template_ids, first_word=starts, share=ratios
        )
        matches = matches.take(np.lexsort((template_ids, starts, doc_indices)))
        return make_struct_array(
            n_words=words.counts, matches=lists(matches, doc_indices, len(texts))
        )
