"""Gradient-boosted trees for one-hot encoded data, with a per-row cost independent of the number of indicators.

``GBTClassifier`` stores an integer for every feature of every row and scans them all at each level of each tree.
This implementation keeps rows sparse. Each level runs one Spark job that aggregates residuals per node and bin, and
only those histograms are collected to the driver. Binning, loss and split criterion match ``GBTClassifier``, and the
result is a standard ``GBTClassificationModel``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from duewatch.columns import NUMERIC_FEATURES
from duewatch.models import binned
from duewatch.models.binned import Splits
from duewatch.models.ensembles import (
    EPSILON,
    BinnedRows,
    to_spark_model,
    build_binned_dataset,
)

_STAGES_PER_REFRESH = 10
_SUMS_PER_MERGE = 128
# Gains within this tolerance differ only due to summation order. Ties go to the lowest feature index.
_TIE_TOLERANCE = 1e-10


class _Tree(NamedTuple):
    """The four ``binned.histograms`` sums for each node, plus each internal node's split and variance reduction."""

    sums: dict[int, np.ndarray]
    splits: dict[int, tuple[int, int]]
    gains: dict[int, float]

    def predictions(self) -> np.ndarray:
        means = np.zeros(max(self.sums) + 1)
        means[list(self.sums)] = [
            total / weight for weight, total, _, _ in self.sums.values()
        ]
        return means


def _find_best_split(
    histogram: np.ndarray, totals: np.ndarray, candidates: np.ndarray, bins: int
) -> tuple | None:
    """Return (split, gain, left sums, right sums) for the candidate that reduces variance most, or None if none do."""
    cumulative = (
        histogram[-len(NUMERIC_FEATURES) * bins :]
        .reshape(-1, bins, len(totals))
        .cumsum(axis=1)
    )
    n_indicators = len(histogram) - len(cumulative) * bins - 1
    features, last_left = candidates.T
    is_numeric = features >= n_indicators
    left = np.concatenate(
        [
            totals - histogram[features[~is_numeric]],
            cumulative[features[is_numeric] - n_indicators, last_left[is_numeric]],
        ]
    )
    valid = (left[:, 3] > 0) & (left[:, 3] < totals[3])
    left, right = left[valid], totals - left[valid]
    gains = (
        left[:, 0]
        * right[:, 0]
        * ((left[:, 1] / left[:, 0] - right[:, 1] / right[:, 0]) / totals[0]) ** 2
    )
    if gains.max(initial=0) <= EPSILON:
        return None
    best = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
    return (
        tuple(candidates[valid][best].tolist()),
        float(gains[best]),
        left[best],
        right[best],
    )


def _grow(
    add_up: Callable[[Splits, list[int]], np.ndarray],
    candidates: np.ndarray,
    bins: int,
    depth: int,
) -> _Tree:
    """Grow one tree level by level. Aggregate only the smaller child and get its sibling by histogram subtraction."""
    level = {1: add_up({}, [1])[0]}
    tree = _Tree({1: level[1][-bins:].sum(axis=0)}, {}, {})
    for remaining_levels in reversed(range(depth)):
        smaller_children = []
        for node, histogram in level.items():
            if best := _find_best_split(histogram, tree.sums[node], candidates, bins):
                (
                    tree.splits[node],
                    tree.gains[node],
                    tree.sums[2 * node],
                    tree.sums[2 * node + 1],
                ) = best
                smaller_children.append(
                    min(2 * node, 2 * node + 1, key=lambda child: tree.sums[child][3])
                )
        if not (smaller_children and remaining_levels):
            break
        aggregated = dict(zip(smaller_children, add_up(tree.splits, smaller_children)))
        level = aggregated | {
            node ^ 1: level[node // 2] - histogram
            for node, histogram in aggregated.items()
        }
    return tree


def _get_path_conditions(splits: Splits, node: int) -> frozenset:
    """Return the (split, branch) conditions on the path from the root to ``node``."""
    return frozenset(
        (splits[node >> shift + 1], node >> shift & 1)
        for shift in range(node.bit_length() - 1)
    )


def _aggregate_histograms(
    blocks: RDD,
    histograms: Callable[..., np.ndarray],
    seen: dict,
    splits: Splits,
    nodes: list[int],
) -> np.ndarray:
    """Aggregate the histograms of ``nodes`` across partitions.

    Nodes cached in ``seen`` from an earlier tree contain the same rows, so if all are cached, only the target sums
    are recomputed.
    """
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE))
    )
    cache_keys = [_get_path_conditions(splits, node) for node in nodes]
    is_cached = all(key in seen for key in cache_keys)
    aggregated = blocks.map(
        partial(histograms, splits, nodes, only_targets=is_cached)
    ).treeReduce(np.add, reduce_depth)
    if not is_cached:
        seen.update(zip(cache_keys, aggregated))
        return aggregated
    sums = np.array([seen[key] for key in cache_keys])
    sums[..., 1:3] = aggregated
    return sums


def _iter_node_rows(
    tree_id: int, tree: _Tree, edges: Sequence[np.ndarray]
) -> Iterator[tuple]:
    # Spark assigns node IDs depth-first, which matches sorting our node numbers by their binary strings.
    ids = {node: node_id for node_id, node in enumerate(sorted(tree.sums, key=bin))}
    for node, node_id in ids.items():
        weight, total, sum_squares, n_rows = tree.sums[node].tolist()
        split = -1.0, -1, -1, -1, []
        if node in tree.splits:
            feature, last_left = tree.splits[node]
            split = (
                tree.gains[node],
                ids[2 * node],
                ids[2 * node + 1],
                feature,
                [float(edges[feature][last_left])],
            )
        variance = (sum_squares - total * total / weight) / weight
        yield tree_id, node_id, total / weight, variance, [
            weight,
            total,
            sum_squares,
        ], int(n_rows), *split


def fit_boosted_trees(
    examples: DataFrame | BinnedRows, maxIter: int, stepSize: float, maxDepth: int
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on all ``examples``, with hyperparameters as in ``GBTClassifier``.

    Each row needs an ``Encoder`` feature vector, the label and a ``weight``. Each task holds its partition in memory,
    at about 35 bytes per row after binning.
    """
    dataset = build_binned_dataset(examples)
    edges, histogram_cache = dataset.edges, {}
    n_indicators = len(edges) - len(NUMERIC_FEATURES)
    bins = max(map(len, edges)) + 1
    candidates = np.array(
        [
            (feature, i)
            for feature, feature_edges in enumerate(edges)
            for i in range(len(feature_edges))
        ],
        int,
    ).reshape(-1, 2)
    cached_rdds = [dataset.blocks.filter(bool).persist(StorageLevel.MEMORY_AND_DISK)]
    trees = []
    weights = [1.0, *[stepSize] * (maxIter - 1)]
    pending_stages = ()
    try:
        for weight in weights:
            # Each pass applies only trees missing from the cached margins. Lost blocks are recomputed from all trees.
            if len(pending_stages) == _STAGES_PER_REFRESH:
                refreshed_rdd, pending_stages = (
                    cached_rdds[-1].map(
                        partial(binned.advanced, n_indicators, pending_stages)
                    ),
                    (),
                )
                cached_rdds.append(refreshed_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            histograms = partial(
                binned.histograms, n_indicators, bins, pending_stages, not trees
            )
            trees.append(
                _grow(
                    partial(
                        _aggregate_histograms,
                        cached_rdds[-1],
                        histograms,
                        histogram_cache,
                    ),
                    candidates,
                    bins,
                    maxDepth,
                )
            )
            pending_stages += ((trees[-1].splits, weight * trees[-1].predictions()),)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    params = {"maxIter": maxIter, "stepSize": stepSize, "maxDepth": maxDepth}
    nodes = (
        row
        for tree_id, tree in enumerate(trees)
        for row in _iter_node_rows(tree_id, tree, edges)
    )
    return to_spark_model(
        dataset.spark, GBTClassificationModel, nodes, weights, len(edges), **params
    )
