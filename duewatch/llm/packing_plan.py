"""Bin packing on a length histogram, so the cost depends on bin capacity rather than the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` bins with identical ``contents``, given as (length, item count) pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def _find_dominant_items(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return a dominant set of at most two item lengths to fill a bin's ``free_space``, or None if none is found.

    Set A dominates set B if B can be partitioned into groups that each fit in the space of a separate item of A.
    Swapping the two sets in an optimal packing keeps it feasible, so fixing the dominant set preserves optimality.
    """
    if counts[free_space]:
        return [free_space]
    lengths = np.flatnonzero(counts[:free_space])
    candidates = np.repeat(lengths, np.minimum(counts[lengths], 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    rest = candidates[:-1]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the largest earlier one that fits in the remaining space.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_idx])[pair_idx >= 0].max(initial=0) <= largest:
        return [largest]
    second_candidates = rest[rest <= free_space - largest]
    if len(second_candidates):
        second = int(second_candidates[-1])
        larger = candidates[candidates > second]
        if len(larger) < 2 or larger[:2].sum() > free_space:
            return [largest, second]
    return None


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return bins that belong to some optimal packing, and the remaining item counts.

    ``counts[n]`` is the number of items of length n, up to the bin capacity. Removing items only removes
    alternatives, so a dominant set is reused until its items run out.
    """
    capacity = len(counts) - 1
    remaining = counts.copy()
    patterns = []
    while True:
        n_patterns_before = len(patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length]:
                remaining[length] -= 1
                dominant_items = _find_dominant_items(remaining, capacity - length)
                remaining[length] += 1
                if dominant_items is None:
                    break
                contents = Counter([length, *dominant_items])
                n_bins = min(
                    int(remaining[size]) // per_bin
                    for size, per_bin in contents.items()
                )
                for size, per_bin in contents.items():
                    remaining[size] -= n_bins * per_bin
                patterns.append(BinPattern(tuple(contents.items()), n_bins))
        if len(patterns) == n_patterns_before:
            return patterns, remaining


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin with enough space. Identical bins are filled as a batch."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, BinPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(open_bins, (length,))
            free_space, (contents, n_bins) = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (capacity, BinPattern((), remaining))
            )
            per_bin = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            insort(
                open_bins,
                (
                    free_space - per_bin * length,
                    BinPattern((*contents, (length, per_bin)), n_filled),
                ),
            )
            if contents and n_filled < n_bins:
                insort(open_bins, (free_space, BinPattern(contents, n_bins - n_filled)))
            remaining -= n_filled * per_bin
    return [pattern for _, pattern in open_bins]


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    fixed_patterns, remaining = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining)


def iter_placements(patterns: list[BinPattern]) -> Iterator[dict[str, int]]:
    """Yield bin and offset assignments for ranges of items, identified by length and rank within that length."""
    next_rank, first_bin = Counter(), 0
    for contents, n_bins in patterns:
        offset = 0
        for length, per_bin in contents:
            ranks = {
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + n_bins * per_bin,
            }
            yield {
                "length": length,
                **ranks,
                "first_bin": first_bin,
                "per_bin": per_bin,
                "first_offset": offset,
            }
            next_rank[length] += n_bins * per_bin
            offset += per_bin * length
        first_bin += n_bins
