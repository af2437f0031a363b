"""Executor-side gradient boosting: bin each partition once, then aggregate residuals per node and bin.

A block stores one partition as arrays. Each row stores the indices of its active one-hot indicators and the bin of
each numeric feature, so its size is independent of the total number of indicators. Node 1 is the root, and node n has
children 2n and 2n + 1.
"""

import gc
import pickle
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

Block = dict[str, np.ndarray]
# Maps each internal node to its feature index (slot) and the last bin assigned to the left child.
Splits = Mapping[int, tuple[int, int]]
# A tree's splits and each node's contribution to a row's margin.
Stage = tuple[Splits, np.ndarray]

_ROWS_PER_JOINT_CELL = 6
_LIBRARY_OBJECT_THRESHOLD = 30_000


def packed(
    indicators: int, edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's vectors, labels and weights into one pickled block, binning numeric features by ``edges``."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        yield pa.record_batch({"block": [pickle.dumps({})]})
        return
    indices, values, label, weight = (
        column.combine_chunks() for column in pa.Table.from_batches(batches).columns
    )
    row = values.value_parent_indices().to_numpy()
    value = values.flatten().to_numpy()
    # Dense vectors have no indices, so default to each value's position in the row.
    feature = _positions_within_row(row)
    feature[indices.is_valid().to_numpy(zero_copy_only=False)[row]] = (
        indices.flatten().to_numpy()
    )

    is_active = (feature < indicators) & (value != 0)
    is_numeric = feature >= indicators
    positions = _positions_within_row(row[is_active])
    present = np.full(
        (positions.max(initial=0) + 1, len(label)),
        indicators,
        np.min_scalar_type(indicators),
    )
    present[positions, row[is_active]] = feature[is_active]
    numeric_values = np.zeros((len(edges), len(label)))
    numeric_values[feature[is_numeric] - indicators, row[is_numeric]] = value[
        is_numeric
    ]
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, numeric_values)
        ]
    )
    block = {
        "present": present,
        "bins": bins.astype(np.min_scalar_type(bins.max())),
        "sign": 2 * label.to_numpy().astype(np.int8) - 1,
        "weight": weight.to_numpy(),
    }
    yield pa.record_batch({"block": [pickle.dumps(block)]})


def _positions_within_row(row: np.ndarray) -> np.ndarray:
    """Return each entry's position within its row, given row indices sorted in ascending order."""
    sizes = np.bincount(row)
    return np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes)


def _assign_leaves(indicators: int, block: Block, splits: Splits) -> np.ndarray:
    dtype = np.min_scalar_type(2 * max(splits, default=0) + 1)

    def traverse(node: int) -> np.ndarray:
        if node not in splits:
            return np.array([node], dtype)
        feature, last_left = splits[node]
        present, bins = block["present"], block["bins"]
        right_mask = (
            (present == feature).any(axis=0)
            if feature < indicators
            else bins[feature - indicators] > last_left
        )
        left_leaves = traverse(2 * node)
        return left_leaves ^ (left_leaves ^ traverse(2 * node + 1)) * right_mask.view(
            np.uint8
        )

    return np.broadcast_to(traverse(1), len(block["sign"]))


def advanced(indicators: int, stages: Sequence[Stage], block: Block) -> Block:
    """Return a new block with the predictions of ``stages`` added to its margins, which default to 0."""
    margin = (
        block["margin"].copy() if "margin" in block else np.zeros(len(block["sign"]))
    )
    for splits, values in stages:
        margin += values.take(_assign_leaves(indicators, block, splits))
    return block | {"margin": margin}


def _exclude_libraries_from_gc() -> None:
    """Freeze long-lived objects so the garbage collector skips them.

    Workers run GC after every task, and scanning library objects takes longer than the task itself.
    """
    if len(gc.get_objects()) > _LIBRARY_OBJECT_THRESHOLD:
        gc.collect()
        gc.freeze()


def histograms(
    indicators: int,
    bins: int,
    stages: Sequence[Stage],
    is_first: bool,
    splits: Splits,
    nodes: list[int],
    block: Block,
    only_targets: bool = False,
) -> np.ndarray:
    """Sum the weight, weighted target, weighted squared target and row count per node and histogram cell.

    There is one cell per indicator, one for no indicator, and ``bins`` cells per numeric feature. The first tree's
    target is the label encoded as -1 or 1. Later trees fit the negative log-loss gradient after applying ``stages``.
    ``only_targets`` omits the weight and row count, which do not change between stages.
    """
    _exclude_libraries_from_gc()
    leaves = _assign_leaves(indicators, block, splits)
    ordinals = np.arange(1, len(nodes) + 1, dtype=leaves.dtype)
    node_pos = sum(
        (leaves == node).view(np.uint8) * ordinal
        for ordinal, node in zip(ordinals, nodes)
    )
    rows = np.flatnonzero(node_pos > 0)
    if len(rows) < len(node_pos):
        block, node_pos = {
            name: column.take(rows, axis=-1) for name, column in block.items()
        }, node_pos.take(rows)
    sign = block["sign"]
    weight = block["weight"]
    margin = advanced(indicators, stages, block)["margin"]
    target = sign if is_first else 4 * sign / (1 + np.exp(2 * sign * margin))
    weighted = weight * target
    stats = (
        (weighted, weighted * target)
        if only_targets
        else (weight, weighted, weighted * target, None)
    )

    def iter_column_histograms(
        columns: np.ndarray, n_cells: int
    ) -> Iterator[np.ndarray]:
        # Aggregate several columns in one pass when their joint histogram has far fewer cells than there are rows.
        group_size = 1 + sum(
            len(nodes) * n_cells**size * _ROWS_PER_JOINT_CELL <= len(rows)
            for size in (2, 3)
        )
        for start in range(0, len(columns), group_size):
            group = columns[start : start + group_size]
            size = len(nodes) * n_cells ** len(group)
            cell_ids = (node_pos - 1).astype(np.min_scalar_type(size))
            for column in group:
                cell_ids = cell_ids * n_cells + column
            cell_ids = cell_ids.astype(np.intp)
            joint = np.array(
                [np.bincount(cell_ids, stat, size) for stat in stats], float
            )
            for i in range(len(group)):
                yield np.einsum(
                    "anbcd->nca",
                    joint.reshape(len(stats), len(nodes), n_cells**i, n_cells, -1),
                )

    return np.concatenate(
        [
            sum(iter_column_histograms(block["present"], indicators + 1)),
            *iter_column_histograms(block["bins"], bins),
        ],
        axis=1,
    )
