"""An FM-index over one shard's words (Ferragina and Manzini, FOCS 2000).

All operations are vectorized, so benchmark phrases are searched together as a batch.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, is_run_start

# Suffix array sampling interval, in words. Any position reaches a sample in fewer steps than this.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `symbols` must end with a unique 0 sentinel.

    Suffixes are first ranked by as many symbols as fit in an int64 key. Each iteration then sorts
    only the tied suffixes, by the rank of the suffix that follows their known common prefix.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]

    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = is_run_start(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        prefix_masks = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & prefix_masks
        )

    def child(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros precede ones. `bits` selects the branch."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """A wavelet tree with one bit vector per level, partitioned by least significant bit first.

    Leaves are sorted by symbol, so descending from a position yields the number of smaller
    symbols plus the symbol's rank at that position. This is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def leaf_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in enumerate(self._levels):
            positions = level.child(positions, symbols & (1 << bit) != 0)
        return positions

    def own_leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the `leaf_rank` of the symbol stored at each position."""
        for level in self._levels:
            positions = level.child(positions, level[positions])
        return positions


class FmIndex:
    """A phrase search index over a sequence of positive symbols. Rows are suffix array indices."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range matching each phrase `symbols[end - length : end]`.

        The range is empty if there is no match. Negative symbols are treated as out of vocabulary.
        """
        rows = np.zeros((2, len(ends)), np.int64)
        rows[1] = self._rows
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            query_symbols = symbols[ends[active] - step]
            low, high = rows[:, active] = self._preceding.leaf_rank(
                query_symbols, rows[:, active]
            ) * (query_symbols >= 0)
            active = active[(low < high) & (lengths[active] > step)]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.own_leaf_rank(rows[~is_sampled])
        return positions
