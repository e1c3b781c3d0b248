"""Tests for tokenization, token hashing and rebatching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import spaced_words, unpunctuated_words
from tillhouse.llm.batches import ROW_BYTES, rebatch_by_size
from tillhouse.llm.words import (
    ALPHABETIC_RULE,
    WHITESPACE_RULE,
    PUNCTUATION_RULE,
    TokenizedTexts,
    hash_ngrams,
)

TEXTS = st.lists(st.none() | st.text("aAbZ09_é漢\x00\t .`{", max_size=40), max_size=6)
examples = settings(deadline=None, database=None)


@pytest.mark.parametrize(
    "rule, split",
    [(WHITESPACE_RULE, spaced_words), (PUNCTUATION_RULE, unpunctuated_words)],
)
@examples
@given(texts=TEXTS)
def test_tokens_match_reference_tokenizer_and_hash_consistently(rule, split, texts):
    tokens = TokenizedTexts(pa.array(texts, pa.string()), rule)
    expected = [token for text in texts for token in split(text)]
    assert tokens.spelled(np.arange(len(expected))).to_pylist() == expected
    assert tokens.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, tokens.hashes)))
        == len(set(expected))
        == len(set(tokens.hashes))
    )


def test_alphabetic_rule_lowercases_and_splits_on_unicode_punctuation():
    tokens = TokenizedTexts(pa.array(["ÉTÉ—été «ÉtÉ» 42"]), ALPHABETIC_RULE)
    assert tokens.spelled(np.arange(tokens.counts[0])).to_pylist() == ["été"] * 3


@examples
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 21))
def test_ngram_hashes_match_iff_ngrams_are_equal(tokens, n):
    hashes = hash_ngrams(
        TokenizedTexts(pa.array([" ".join(tokens)]), WHITESPACE_RULE).hashes, n
    )
    ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@examples
@given(st.lists(TEXTS, max_size=5), st.integers(1, 1500))
def test_rebatch_preserves_rows_in_order_and_bounds_batch_size(batches, max_bytes):
    input_batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    output_batches = [
        batch["text"].to_pylist() for batch in rebatch_by_size(input_batches, max_bytes)
    ]
    assert sum(output_batches, []) == sum(batches, [])
    for batch in output_batches:
        assert (
            sum(len((text or "").encode()) + ROW_BYTES for text in batch[:-1])
            < max_bytes
        )
