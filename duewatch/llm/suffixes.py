"""Suffix array construction for a single shard of strings."""

import numpy as np

from duewatch.llm.arrays import duplicate_run_mask, run_start_mask, stable_argsort

TERMINATOR = 0


def add_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment every symbol and append ``TERMINATOR`` to each string, returning the new symbols and offsets."""
    return np.insert(symbols + 1, offsets[1:], TERMINATOR), offsets + np.arange(
        len(offsets)
    )


def _pack_leading_symbols(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key, returning the keys and the prefix length.

    A key holds as many symbols as fit in 64 bits alongside the suffix index. Symbols after a ``TERMINATOR`` are zeroed.
    """
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = min(
        max((63 - len(text).bit_length()) // bits_per_symbol, 1), len(text)
    )
    keys, symbols = text.astype(np.int64), text.copy()
    for offset in range(1, prefix_length):
        symbols[:-offset] = text[offset:] * (symbols[:-offset] != TERMINATOR)
        keys <<= bits_per_symbol
        keys |= symbols
    return keys, prefix_length


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of strings prepared by ``add_terminators``. Equal suffixes keep their input order.

    Uses prefix doubling, where each iteration sorts only the suffixes that are still tied.
    """
    keys, prefix_length = _pack_leading_symbols(text)
    suffix_array = stable_argsort(keys)
    is_terminated = np.zeros(len(text), bool)
    is_terminated[
        np.maximum(
            np.flatnonzero(text == TERMINATOR)[:, None] - np.arange(prefix_length), 0
        )
    ] = True
    is_group_start = run_start_mask(keys[suffix_array]) | is_terminated[suffix_array]
    rank = np.empty(len(text), np.int64)
    positions = np.arange(len(text))
    suffixes = suffix_array
    while True:
        group_rank = np.maximum.accumulate(positions * is_group_start)
        rank[suffixes] = group_rank
        tied = np.flatnonzero(duplicate_run_mask(is_group_start))
        if not len(tied):
            return suffix_array
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_rank[tied] * len(text) + rank[suffixes + prefix_length]
        sort_order = stable_argsort(keys)
        suffix_array[positions] = suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        prefix_length = 2 * prefix_length
