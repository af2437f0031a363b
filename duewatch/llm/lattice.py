"""Forward-backward computation over all segmentations of words under a unigram vocabulary (Kudo, 2018)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from duewatch.llm.arrays import offsets_to_group_ids, run_offsets, stable_argsort
from duewatch.llm.texts import Texts


class PieceTrie:
    """Byte trie for vectorised matching of all vocabulary pieces against a batch of strings."""

    def __init__(self, pieces: Sequence[bytes]):
        # Edges are keyed by a packed (node, byte). The child's id is the edge's index plus one, as 0 is the root.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of each match in ``data`` that ends at or before ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        matches = []
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[starts + depth]) + 1
            piece_ids = self._piece_at[nodes]
            depth = depth + 1
            match_idx = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[match_idx], starts[match_idx] + depth, piece_ids[match_idx])
            )
            active_idx = np.flatnonzero((nodes > 0) & (starts + depth < limits[starts]))
            starts = starts[active_idx]
            nodes = nodes[active_idx]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for a batch of non-empty words, with a node per byte boundary and an edge per piece match."""

    def __init__(self, words: Texts, trie: PieceTrie, log_probabilities: np.ndarray):
        word_ids = offsets_to_group_ids(words.bounds)
        starts, ends, self._pieces = trie.occurrences(
            words.data, words.bounds[1:][word_ids]
        )
        self._words, self._scores = word_ids[starts], log_probabilities[self._pieces]
        self._tails, self._heads = starts + self._words, ends + self._words
        node_offsets = words.bounds + np.arange(len(words.bounds))
        self._first_nodes = node_offsets[:-1]
        self._last_nodes = node_offsets[1:] - 1
        self._n_pieces = len(log_probabilities)

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log total weight of all paths from a word's origin to each node, computed in distance order."""
        log_sums = np.full(self._last_nodes[-1] + 1, -np.inf)
        log_sums[origins] = 0
        distance = np.abs(sources - origins[self._words])
        order = stable_argsort(distance)
        sources = sources[order]
        targets = targets[order]
        scores = self._scores[order]
        for start, end in pairwise(run_offsets(distance[order]).tolist()):
            next_nodes = targets[start:end]
            log_sums[next_nodes] = np.logaddexp(
                log_sums[next_nodes], log_sums[sources[start:end]] + scores[start:end]
            )
        return log_sums

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations by the forward pass."""
        return self._sweep(self._first_nodes, self._tails, self._heads)[
            self._last_nodes
        ]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under the segmentation posterior, weighted by ``word_counts``."""
        forward = self._sweep(self._first_nodes, self._tails, self._heads)
        backward = self._sweep(self._last_nodes, self._heads, self._tails)
        log_posteriors = (
            forward[self._tails]
            + self._scores
            + backward[self._heads]
            - forward[self._last_nodes][self._words]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_posteriors) * word_counts[self._words],
            self._n_pieces,
        )
