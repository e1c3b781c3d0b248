"""Vectorised tokenisation and word hashing for batches of texts.

Operators compare words and n-grams by 64-bit hashes, which are the same on every machine.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizationRule:
    """Word separators, given as the body of an ASCII regex character class.

    A to Z are always lower-cased. If Unicode `categories` are set, other letters are lower-cased
    too, and non-ASCII characters outside those categories are treated as separators.
    """

    separators: str
    categories: str | None = None

    @cached_property
    def folding(self) -> bytes:
        return re.sub(f"[{self.separators}]".encode(), b" ", bytes(range(256)).lower())


WHITESPACE_RULE = TokenizationRule(r"\x20\x09-\x0D")
PUNCTUATION_RULE = TokenizationRule(r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F")
ALPHANUMERIC_RULE = TokenizationRule(PUNCTUATION_RULE.separators, r"\pL\pM\pN")
ALPHABETIC_RULE = TokenizationRule(PUNCTUATION_RULE.separators + "0-9", r"\pL\pM")


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across texts. Null texts have no words.

    `data` holds the lower-cased bytes of all texts, with separators replaced by spaces and a space
    around each text. Word i is `data[starts[i]:ends[i]]`, and text t has the words from
    `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, rule: TokenizationRule) -> None:
        if rule.categories:
            separator_pattern = rf"[^\x00-\x7F{rule.categories}]+"
            texts = pc.replace_substring_regex(
                pc.utf8_lower(texts), separator_pattern, " "
            )
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b" ".join([b"", *encoded_texts, b" " * 8])
        self.data = np.frombuffer(joined.translate(rule.folding), np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != SPACE))
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in encoded_texts])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_row_indices(self.counts)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        lengths = self.ends[word_indices] - self.starts[word_indices]
        buffers = (
            lengths_to_offsets(lengths),
            self.data[concat_ranges(self.starts[word_indices], lengths)],
        )
        return pa.LargeStringArray.from_buffers(
            len(word_indices), *map(pa.py_buffer, buffers)
        )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in eight-byte chunks. `data` must end with eight bytes of padding."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    range_indices = np.repeat(long_ranges, tail_counts)
    tail_chunks = (
        chunks[starts[range_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - offsets, 8)]
    )
    tail_chunks = mix64(tail_chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_ranges] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every complete n-gram of `length` words, indexed by start position.

    N-grams can cross text boundaries; callers must select the positions they need.
    """

    def polynomial_hash(n: int) -> np.ndarray:
        if n == 1:
            return hashes
        if n % 2:
            return polynomial_hash(n - 1)[:-1] * GOLDEN_GAMMA + hashes[n - 1 :]
        half_hashes = polynomial_hash(step := n // 2)
        return half_hashes[:-step] * pow(GOLDEN_GAMMA, step, 2**64) + half_hashes[step:]

    return mix64(polynomial_hash(length))
