"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it tracks common prefixes while merging
and skips rows whose position has converged.
"""

from collections.abc import Sequence

import numpy as np

from duewatch.llm.arrays import sizes_to_offsets, duplicate_run_mask, run_start_mask
from duewatch.llm.suffixes import TERMINATOR, build_suffix_array, add_terminators
from duewatch.llm.texts import Texts

# Pruning converged rows costs about as much as a pass, and few rows converge in any single pass.
_CONVERGENCE_CHECK_INTERVAL = 5


def transform(strings: Texts) -> np.ndarray:
    """Compute the BWT of a collection of UTF-8 fragments. UTF-8 leaves a byte value free for ``TERMINATOR``."""
    text, _ = add_terminators(strings.data, strings.bounds)
    return text[build_suffix_array(text) - 1]


class ShardTransforms:
    """Concatenated per-shard BWTs. Each row represents one suffix of one shard; no text or suffix array is needed."""

    def __init__(self, bwts: Sequence[np.ndarray]):
        self._before = np.concatenate(bwts)
        self._extended = np.empty(len(self._before), np.int64)
        terminator_rows = []
        for offset, symbols in zip(
            sizes_to_offsets(np.array([len(bwt) for bwt in bwts])), bwts
        ):
            self._extended[offset + np.argsort(symbols, kind="stable")] = (
                offset + np.arange(len(symbols))
            )
            terminator_rows.append(
                offset + np.arange(np.count_nonzero(symbols == TERMINATOR))
            )
        self._string_ends = np.concatenate(terminator_rows)

    def repeated_intervals(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sharing ``prefix_length`` leading symbols with a neighbour, and a mask of interval starts.

        Rows are returned in merged order. The interleave starts as the concatenated shards. Each pass stably sorts
        the rows by their preceding symbol, then applies the LF mapping to extend each suffix by that symbol. After h
        passes the rows are sorted by their first h symbols, and adjacent rows share that prefix if no pass has
        separated them. A row in a singleton interval has converged, as have all its extensions, and is pruned.
        """
        rows = np.arange(len(self._before))
        interval_ids = np.zeros(len(self._before), np.int32)
        for passes_left in reversed(range(prefix_length)):
            symbols = self._before.take(rows)
            order = np.argsort(symbols, kind="stable")[
                len(symbols) - np.count_nonzero(symbols) :
            ]
            is_start = run_start_mask(symbols.take(order), interval_ids.take(order))
            if passes_left % _CONVERGENCE_CHECK_INTERVAL == 0:
                active = np.flatnonzero(duplicate_run_mask(is_start))
                order = order.take(active)
                is_start = is_start.take(active)
            rows = self._extended.take(rows).take(order)
            interval_ids = np.cumsum(is_start, dtype=np.int32)
        return rows, is_start

    def positions(self, offsets: np.ndarray) -> np.ndarray:
        """Recover each row's suffix position in the strings delimited by ``offsets``, by LF mapping from their ends."""
        positions = np.empty(len(self._before), np.int64)
        longest_first = np.argsort(-np.diff(offsets))
        rows = self._string_ends[longest_first]
        ends = offsets[1:][longest_first]
        sizes = np.diff(offsets)[longest_first]
        for steps, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes[0] + 1), side="right").tolist()
        ):
            rows = rows[:n_active]
            positions[rows] = ends[:n_active] - steps
            rows = self._extended[rows]
        return positions
