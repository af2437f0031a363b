"""An FM-index over one shard of word ids (Ferragina and Manzini, 2000). All queries are vectorized."""

import numpy as np

from duewatch.llm.arrays import sizes_to_offsets
from duewatch.llm.bits import RankedBits
from duewatch.llm.suffixes import TERMINATOR, build_suffix_array, add_terminators


class WaveletTree:
    """Supports rank queries over a symbol sequence. All nodes on a level share one bit vector."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = symbols & (1 << bit) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((bit, RankedBits.of(is_set), len(left)))
            symbols = np.concatenate([left, right])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Every symbol must occur in the tree."""
        for bit, bit_vector, n_zeros in self._levels:
            n_ones = bit_vector.ones_before(positions)
            positions = np.where(
                symbols >> bit & 1, n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for _, bit_vector, n_zeros in self._levels:
            is_set = bit_vector[positions]
            n_ones = bit_vector.ones_before(positions)
            symbols = 2 * symbols + is_set
            positions = np.where(is_set, n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


class FmIndex:
    """Indexes texts encoded as dense, zero-based word ids. Matches never cross text boundaries."""

    def __init__(
        self, word_ids: np.ndarray, offsets: np.ndarray, sample_interval: int = 16
    ):
        text, text_offsets = add_terminators(word_ids, offsets)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._size = len(text)
        self._tree = WaveletTree(bwt)
        self._smaller = sizes_to_offsets(np.bincount(text))
        is_sampled = (suffix_array % sample_interval == 0) | (bwt == TERMINATOR)
        self._is_sampled = RankedBits.of(is_sampled)
        samples = suffix_array[is_sampled]
        self._samples = samples - (
            np.searchsorted(text_offsets, samples, side="right") - 1
        )

    def search(
        self, word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the range of index rows matching each pattern ``word_ids[start : start + size]`` by backward search.

        Words missing from the shard's vocabulary must be encoded as -1.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        for n_matched in range(sizes.max(initial=0)):
            active = active[(low[active] < high[active]) & (sizes[active] > n_matched)]
            symbols = word_ids[starts[active] + sizes[active] - 1 - n_matched] + 1
            low[active] = self._smaller[symbols] + self._tree.rank(symbols, low[active])
            ends = self._smaller[symbols] + self._tree.rank(symbols, high[active])
            high[active] = np.where(symbols == TERMINATOR, low[active], ends)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the word position of each index row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.ones_before(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
