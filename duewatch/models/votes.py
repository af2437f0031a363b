"""Vectorized random forest inference on executors, evaluating a whole batch one tree at a time.

Spark's model evaluates all trees for each row, and the full forest does not fit in the CPU cache. Class
probabilities are summed in the same order here, so the results are bitwise identical to Spark's.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CELLS_PER_CHUNK = 2**20


class Tree(NamedTuple):
    """A decision tree as per-node arrays: feature index, split threshold, two children and two class probabilities.

    Values at or below the threshold go left. Both child indices of a leaf point to the leaf itself.
    """

    depth: int
    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray


def _to_dense_matrix(vectors: pa.StructArray, slots: np.ndarray) -> np.ndarray:
    """Build a dense matrix with a row per feature index in ``slots`` (sorted ascending) and a column per vector."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    sizes = values.value_lengths().to_numpy()
    vector_indices = np.arange(len(vectors)).repeat(sizes)
    # Dense vectors store no indices, so default to each value's position in its vector.
    feature_indices = np.arange(len(vector_indices)) - (sizes.cumsum() - sizes).repeat(
        sizes
    )
    feature_indices[
        indices.is_valid().to_numpy(zero_copy_only=False)[vector_indices]
    ] = indices.flatten().to_numpy()
    feature_to_row = np.full(slots[-1] + 2, len(slots))
    feature_to_row[slots] = range(len(slots))
    matrix = np.zeros((len(slots) + 1, len(vectors)))
    matrix[feature_to_row.take(feature_indices, mode="clip"), vector_indices] = (
        values.flatten().to_numpy()
    )
    return matrix[:-1]


def predict_late_probabilities(
    trees: Sequence[Tree], vectors: pa.StructArray
) -> pa.Array:
    """Return the late-class probability of each unwrapped feature vector by soft voting across ``trees``."""
    slots = np.unique(np.concatenate([tree.slots for tree in trees]))
    votes = np.zeros((len(vectors), 2))
    chunk_size = max(1, _CELLS_PER_CHUNK // len(slots))
    for start in range(0, len(vectors), chunk_size):
        matrix = _to_dense_matrix(vectors[start : start + chunk_size], slots)
        columns = np.arange(matrix.shape[1])
        for tree in trees:
            node = np.zeros_like(columns)
            row_offsets = slots.searchsorted(tree.slots) * len(columns)
            for _ in range(tree.depth):
                goes_left = matrix.take(
                    row_offsets.take(node) + columns
                ) <= tree.thresholds.take(node)
                node = tree.children.take(2 * node + ~goes_left)
            votes[start : start + chunk_size] += tree.shares.take(node, axis=0)
    return pa.array(votes[:, 1] / votes.sum(axis=1))
