"""Random forest training on sparse one-hot features, using about 100 bytes per row regardless of cardinality.

``RandomForestClassifier`` stores one integer per feature and two per tree for every row, and runs each row through
all trees in turn. Here, a task aggregates the rows for one tree at a time. Each level across all trees is one Spark
job that shuffles histograms by tree and collects only the best splits to the driver. Binning, random sampling and the
split criterion match ``RandomForestClassifier``, and so does the resulting model.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, unwrap_udt

from duewatch.columns import NUMERIC_FEATURES, SEED
from duewatch.features.encoding import FEATURES_COL
from duewatch.models import bagged, draws, votes
from duewatch.models.bagged import Level, gini
from duewatch.models.ensembles import (
    EPSILON,
    BinnedRows,
    to_spark_model,
    build_binned_dataset,
)
from duewatch.sources.scratch import new_scratch_path

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(bagged)
cloudpickle.register_pickle_by_value(votes)

_FEATURE_SUBSET_STRATEGIES = {
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda num_features: num_features / 3,
}


class _Tree(NamedTuple):
    """Per-node statistics (on-time weight, late weight, row count), plus each internal node's split and impurity gain."""

    sums: dict[int, list[float]]
    splits: dict[int, tuple[int, int]]
    gains: dict[int, float]

    def predicted(self, node: int) -> float:
        on_time_weight, late_weight, _ = self.sums[node]
        return float(late_weight > on_time_weight)

    def prune(self) -> None:
        """Prune bottom-up, removing each split whose two leaves predict the same class."""
        leaf_classes = {
            node: self.predicted(node) for node in self.sums if node not in self.splits
        }
        for node in sorted(self.splits, reverse=True):
            if 2 * node in leaf_classes and leaf_classes[2 * node] == leaf_classes.get(
                2 * node + 1
            ):
                leaf_classes[node] = leaf_classes[2 * node]
                del self.splits[node], self.sums[2 * node], self.sums[2 * node + 1]


def _split_level(
    blocks: RDD, edges: np.ndarray, min_rows: int, trees: Sequence[_Tree], level: Level
) -> None:
    """Split each node in ``level`` whose best split has a positive gain."""
    impurities = {
        tree_id: gini(np.array([trees[tree_id].sums[node] for node in nodes]).T)
        for tree_id, (splits, nodes, _) in level.items()
        if splits
    }
    histograms = blocks.mapPartitionsWithIndex(
        partial(bagged.histograms, len(edges) - len(NUMERIC_FEATURES), edges, level)
    )
    by_tree = histograms.repartitionAndSortWithinPartitions(
        min(len(trees), blocks.getNumPartitions()), lambda key: key[0]
    )
    best_splits = by_tree.mapPartitions(
        partial(bagged.best_splits, edges, min_rows, level, impurities)
    )
    for tree_id, columns in best_splits.collect():
        tree = trees[tree_id]
        for node, split, gain, node_sums, left_sums, right_sums in zip(
            level[tree_id][1], *(column.tolist() for column in columns)
        ):
            tree.sums.setdefault(node, node_sums)
            if gain > 0:
                tree.splits[node], tree.gains[node] = tuple(split), gain
                tree.sums[2 * node], tree.sums[2 * node + 1] = left_sums, right_sums


def _iter_node_rows(
    tree_id: int, tree: _Tree, edges: Sequence[np.ndarray]
) -> Iterator[tuple]:
    # Spark assigns node IDs in preorder, which is the same as sorting heap indices by their binary strings.
    spark_ids = {
        node: spark_id for spark_id, node in enumerate(sorted(tree.sums, key=bin))
    }
    for node, spark_id in spark_ids.items():
        *weights, row_count = tree.sums[node]
        split = -1.0, -1, -1, -1, []
        if node in tree.splits:
            feature_index, split_bin = tree.splits[node]
            split = (
                tree.gains[node],
                spark_ids[2 * node],
                spark_ids[2 * node + 1],
                feature_index,
                [float(edges[feature_index][split_bin])],
            )
        yield tree_id, spark_id, tree.predicted(node), (
            gini(weights) if row_count else 0.0
        ), weights, int(row_count), *split


def fit_forest(
    examples: DataFrame | BinnedRows,
    numTrees: int,
    maxDepth: int,
    minInstancesPerNode: int,
    featureSubsetStrategy: str,
) -> RandomForestClassificationModel:
    """Fit a forest on all examples (``Encoder`` vector, label and ``weight``), matching ``RandomForestClassifier``.

    Each task holds its partition in memory, using 25 bytes per row plus one byte per row for each tree.
    """
    dataset = build_binned_dataset(examples)
    spark, edges = dataset.spark, dataset.edges
    edge_counts = np.array([len(feature_edges) for feature_edges in edges])
    subset_size = _FEATURE_SUBSET_STRATEGIES[featureSubsetStrategy](len(edges))
    trees = [_Tree({}, {}, {}) for _ in range(numTrees)]
    seeds = draws.node_seeds(SEED)
    pending_nodes = [(tree_id, 1) for tree_id in range(numTrees)]
    bootstrap_rdd = draws.get_cached_bootstrap_samples(
        spark, dataset.blocks.getNumPartitions(), dataset.most_rows * numTrees, SEED
    )
    blocks = (
        dataset.blocks.zip(bootstrap_rdd)
        .flatMap(partial(bagged.with_draws, numTrees))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        while pending_nodes:
            # Seeds are assigned to pending nodes in LIFO order.
            subsets = draws.sample_feature_indices(
                list(islice(seeds, len(pending_nodes))),
                len(edges),
                math.ceil(subset_size),
            )
            node_features = defaultdict(dict)
            for (tree_id, node), subset in zip(reversed(pending_nodes), subsets):
                node_features[tree_id][node] = subset
            level = {
                i: (trees[i].splits, list(by_node), np.array(list(by_node.values())))
                for i, by_node in node_features.items()
            }
            _split_level(blocks, edge_counts, minInstancesPerNode, trees, level)
            pending_nodes = [
                (tree_id, child)
                for tree_id in draws.tree_order(spark, level)
                for node in node_features[tree_id]
                if node in trees[tree_id].splits and node.bit_length() < maxDepth
                for child in (2 * node, 2 * node + 1)
                if abs(gini(trees[tree_id].sums[child])) >= EPSILON
            ]
    finally:
        blocks.unpersist()
    for tree in trees:
        tree.prune()
    return to_spark_model(
        spark,
        RandomForestClassificationModel,
        (
            row
            for tree_id, tree in enumerate(trees)
            for row in _iter_node_rows(tree_id, tree, edges)
        ),
        [1.0] * numTrees,
        len(edges),
        numTrees=numTrees,
        maxDepth=maxDepth,
        minInstancesPerNode=minInstancesPerNode,
        featureSubsetStrategy=featureSubsetStrategy,
    )


def _build_voting_tree(nodes_pdf: pd.DataFrame, depth: int) -> votes.Tree:
    weights = nodes_pdf[["on_time", "late"]].to_numpy()
    totals = weights.sum(axis=1, keepdims=True)
    probabilities = np.divide(
        weights, totals, out=np.zeros(weights.shape), where=totals != 0
    )
    children = nodes_pdf[["left", "right"]].to_numpy(np.intp).ravel()
    return votes.Tree(
        depth,
        nodes_pdf["slot"].to_numpy(),
        nodes_pdf["threshold"].to_numpy(),
        children,
        probabilities,
    )


def predict_late_probability(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Column:
    """Compute the class 1 probability of ``Encoder`` vectors with a vectorized UDF, matching ``model.transform``."""
    model_dir = new_scratch_path(spark, "forest")
    model.write().session(spark).save(model_dir)
    model_df = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    nodes_df = model_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS slot",
        "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        *(
            f"if({side}Child < 0, id, {side}Child) AS `{side}`"
            for side in ("left", "right")
        ),
        "impurityStats[0] AS on_time",
        "impurityStats[1] AS late",
    )
    by_tree = nodes_df.toArrow().to_pandas().sort_values("id").groupby("treeID")
    trees = [
        _build_voting_tree(nodes_pdf, model.getMaxDepth()) for _, nodes_pdf in by_tree
    ]
    return arrow_udf(
        lambda vectors: votes.predict_late_probabilities(trees, vectors), "double"
    )(unwrap_udt(FEATURES_COL))
