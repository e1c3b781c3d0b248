"""Word shingling and MinHash sketches.

Uses one permutation hashing: the hash space is split into bins and each bin keeps its minimum
shingle hash (Li, Owen and Zhang, NIPS 2012). Empty bins are filled by optimal densification
(Shrivastava, ICML 2017), where each copies a non-empty bin chosen by its own probe sequence.
Each shingle is therefore hashed only once, regardless of the signature length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    make_struct_array,
)
from tillhouse.llm.words import WHITESPACE_RULE, TokenizedTexts, hash_ngrams

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint struct<a: bigint, b: bigint>, buckets array<bigint>"
)
_PROBE_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their Jaccard similarity is at least `percent` percent.

    The number of bands, each with `band_bins` bins, is chosen so that a pair at the threshold has
    a false negative probability of at most `miss`. It is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_bins: int = 6
    miss: float = 1e-5

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_bins
        return (
            math.ceil(math.log(self.miss) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes.

    A text shorter than `shingle_words` yields a single shingle. A text with no words yields none.
    """
    tokens = TokenizedTexts(texts, WHITESPACE_RULE)
    pad_width = shingle_words - 1
    padded = np.insert(tokens.hashes, np.repeat(tokens.bounds[1:], pad_width), 0)
    counts = np.minimum(np.maximum(tokens.counts - pad_width, 1), tokens.counts)
    starts = concat_ranges(
        tokens.bounds[:-1] + pad_width * np.arange(len(texts)), counts
    )
    shingles = hash_ngrams(padded, shingle_words)[starts]
    row_indices = lengths_to_row_indices(counts)
    for row_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        row_shingles.sort()
    is_distinct = is_run_start(row_indices, shingles)
    return shingles[is_distinct], np.bincount(
        row_indices[is_distinct], minlength=len(texts)
    )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a MinHash signature of `n_bins` values for each shingle set.

    The probability that two signatures agree in a bin equals the Jaccard similarity of the sets.
    """
    bin_indices = lengths_to_row_indices(sizes) * n_bins + (
        (shingles >> 32) * n_bins >> 32
    ).view(np.int64)
    is_bin_min = is_run_start(bin_indices)
    signatures = np.zeros(len(sizes) * n_bins, np.uint64)
    is_filled = np.zeros(len(sizes) * n_bins, bool)
    signatures[bin_indices[is_bin_min]], is_filled[bin_indices[is_bin_min]] = (
        shingles[is_bin_min],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(sizes > 0, n_bins))
    n_attempts = 0
    while len(empty_bins):
        attempts = np.arange(
            n_attempts,
            n_attempts := n_attempts
            + min(n_bins, _PROBE_BATCH_SIZE // len(empty_bins) + 1),
        )
        probes = (
            mix64((np.arange(n_bins)[:, None] + n_bins * attempts + 1).view(np.uint64))
            % n_bins
        )
        source_bins = (empty_bins - empty_bins % n_bins)[:, None] + probes.view(
            np.int64
        )[empty_bins % n_bins]
        source_bins = source_bins[
            np.arange(len(empty_bins)), is_filled[source_bins].argmax(axis=1)
        ]
        signatures[empty_bins] = signatures[source_bins]
        empty_bins = empty_bins[~is_filled[source_bins]]
    return signatures.reshape(len(sizes), n_bins)


def sketch(config: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return each text's shingle count, 128-bit shingle set fingerprint and LSH bucket per band."""
    shingles, sizes = compute_shingle_sets(texts, config.shingle_words)
    signatures = compute_signatures(shingles, sizes, config.bands * config.band_bins)
    buckets = np.arange(config.bands, dtype=np.uint64)
    for band_values in np.split(signatures, config.band_bins, axis=1):
        buckets = mix64(buckets * GOLDEN_GAMMA + band_values)

    def sum_per_text(hashes: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(hashes.view(np.int64))[lengths_to_offsets(sizes)]
        )

    return make_struct_array(
        n_shingles=sizes,
        fingerprint=make_struct_array(
            a=sum_per_text(shingles), b=sum_per_text(mix64(shingles))
        ),
        buckets=pa.FixedSizeListArray.from_arrays(
            buckets.view(np.int64).ravel(), config.bands
        ),
    )
