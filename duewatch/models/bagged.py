"""Executor-side random forest training: aggregate bootstrap samples per node and bin, then pick each node's split.

Blocks and node numbering follow ``binned``. Each histogram bin holds three sums: on-time weight, late weight and total
row count, with each row counted once per bootstrap draw. Weights are summed strictly in row and partition order,
because floating-point rounding breaks ties between equally good splits.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import groupby

import numpy as np

from duewatch.models.binned import Block, Splits

# Maps each growing tree to its current splits, the nodes to split next, and each of those nodes' candidate features.
Level = Mapping[int, tuple[Splits, list[int], np.ndarray]]

# The mean gap between sampled positions is 1. A gap of this length has a probability below 1e-55.
CYCLE = 128
_ROWS_PER_STEP = 2**18


def _bootstrap_counts(sample: bytes, n_positions: int) -> np.ndarray:
    gaps = np.diff(np.frombuffer(sample, np.uint8), prepend=np.uint8(0)) & (CYCLE - 1)
    counts = np.zeros(n_positions + 1, np.uint8)
    last_position = 0
    for start in range(0, len(gaps), _ROWS_PER_STEP):
        positions = last_position + gaps[start : start + _ROWS_PER_STEP].cumsum(
            dtype=np.intp
        )
        np.add.at(counts, np.minimum(positions, n_positions), np.uint8(1))
        last_position = positions[-1]
    return counts[:n_positions]


def with_draws(trees: int, pair: tuple[Block, bytes]) -> Iterator[Block]:
    """Yield the block with on-time rows sorted first and per-tree bootstrap counts added. Skip empty blocks."""
    block, sample = pair
    if block:
        order = np.argsort(block["sign"], kind="stable")
        draws = _bootstrap_counts(sample, len(order) * trees).reshape(-1, trees)
        yield {
            name: block[name].take(order, axis=-1)
            for name in ("present", "bins", "sign", "weight")
        } | {"draws": np.ascontiguousarray(draws.take(order, axis=0).T)}


def _right_branch_mask(
    indicators: int, block: Block, slot: int, last_left: int
) -> np.ndarray:
    present, bins = block["present"], block["bins"]
    return np.packbits(
        (present == slot).any(axis=0)
        if slot < indicators
        else bins[slot - indicators] > last_left
    )


def _encode_paths(
    get_right_mask: Callable[[int, int], np.ndarray],
    splits: Splits,
    depth: int,
    size: int,
) -> np.ndarray:
    """Encode each row's decision path down to ``depth`` as one bit per level. Levels below a leaf are 0 (left)."""
    paths = np.zeros(size, np.min_scalar_type(2**depth - 1))
    node_masks = {1: np.uint8(255)}
    for _ in range(depth):
        branch_bits = np.zeros((size + 7) // 8, np.uint8)
        child_masks = {}
        for node in node_masks.keys() & splits.keys():
            right_mask = node_masks[node] & get_right_mask(*splits[node])
            child_masks[2 * node], child_masks[2 * node + 1] = (
                node_masks[node] ^ right_mask,
                right_mask,
            )
            branch_bits |= right_mask
        paths += paths + np.unpackbits(branch_bits, count=size)
        node_masks = child_masks
    return paths


def _group_rows_by_node(
    paths: np.ndarray, draws: np.ndarray, nodes: list[int], on_time: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled row indices grouped by node and class, ascending within each group, and the group offsets."""
    level_width = 1 << nodes[0].bit_length() - 1
    n_groups = 2 * len(nodes)
    path_to_group = np.full(level_width, n_groups, np.min_scalar_type(n_groups))
    path_to_group[np.array(nodes) - level_width] = range(0, n_groups, 2)
    (rows,) = (draws > 0).nonzero()
    group_ids = path_to_group.take(paths.take(rows))
    group_ids[rows.searchsorted(on_time) :] += 1
    order = group_ids.argsort(kind="stable")
    offsets = group_ids.searchsorted(
        np.arange(n_groups + 1, dtype=group_ids.dtype), sorter=order
    )
    return rows.take(order[: offsets[-1]]), offsets


def _sum_runs_excluding(
    amounts: np.ndarray, offsets: np.ndarray, exclusions: list[np.ndarray]
) -> np.ndarray:
    """Sum each contiguous group of ``amounts`` once per index array in ``exclusions``, omitting those indices."""
    (non_empty,) = np.diff(offsets).nonzero()
    starts = offsets[non_empty]
    sums = np.zeros((len(offsets) - 1, len(exclusions)))
    # Subtract negated values to preserve the order: NumPy sums pairwise but subtracts sequentially.
    negated = -amounts
    negated[starts] = amounts[starts]
    for column, indices in enumerate(exclusions):
        saved_values = negated.take(indices)
        negated[indices] = 0
        sums[non_empty, column] = np.subtract.reduceat(negated, starts)
        negated[indices] = saved_values
    return sums


def _indicator_sums(
    indicators: int,
    present: np.ndarray,
    candidates: np.ndarray,
    amounts: np.ndarray,
    draws: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Compute the three sums per node and candidate feature, first for rows without the indicator, then with it."""
    (n_nodes, n_candidates), sizes = candidates.shape, np.diff(offsets[::2])
    lookup = np.full(
        (n_nodes, indicators + 1), n_candidates, np.min_scalar_type(n_candidates)
    )
    lookup[np.arange(n_nodes)[:, None], np.minimum(candidates, indicators)] = range(
        n_candidates
    )
    lookup[:, indicators] = n_candidates
    node_offsets = np.arange(
        0, lookup.size, indicators + 1, np.min_scalar_type(lookup.size)
    )
    candidate_indices = lookup.take(
        node_offsets.repeat(sizes * present.shape[1]) + present.ravel()
    )
    (hits,) = (candidate_indices < n_candidates).nonzero()
    matched = candidate_indices.take(hits)
    order = matched.argsort(kind="stable")
    rows = hits.take(order) // present.shape[1]
    candidate_rows = np.split(
        rows,
        matched.searchsorted(
            np.arange(1, n_candidates, dtype=matched.dtype), sorter=order
        ),
    )

    cell_ids = np.arange(2 * candidates.size).repeat(
        np.diff([indices.searchsorted(offsets) for indices in candidate_rows]).ravel()
    )
    weights, counts = (
        np.bincount(cell_ids, values.take(rows), 2 * candidates.size)
        for values in (amounts, draws)
    )
    sums = np.zeros((3, 2, n_nodes, n_candidates))
    sums[:2, 0] = (
        _sum_runs_excluding(amounts, offsets, candidate_rows)
        .reshape(n_nodes, 2, n_candidates)
        .swapaxes(0, 1)
    )
    sums[:2, 1] = weights.reshape(n_candidates, n_nodes, 2).T
    sums[2, 1] = counts.reshape(n_candidates, n_nodes, 2).sum(axis=2).T
    sums[2, 0, sizes > 0] = np.add.reduceat(draws, offsets[:-1:2][sizes > 0])[:, None]
    sums[2, 0] -= sums[2, 1]
    return sums


def _compute_node_histograms(
    indicators: int,
    block: Block,
    tree: int,
    candidates: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Compute the three sums by node, candidate feature and bin, using the groups from ``_group_rows_by_node``."""
    sums = np.zeros((3, bins.sum()))
    starts = bins.cumsum().reshape(bins.shape) - bins
    draws = block["draws"][tree].take(rows).astype(float)
    amounts = draws * block["weight"].take(rows)
    present = block["present"].take(rows, axis=0)
    sums[:, [starts, starts + 1]] = _indicator_sums(
        indicators, present, candidates, amounts, draws, offsets
    )
    is_numeric = candidates >= indicators
    group_offsets = offsets.tolist()
    numeric_specs = (
        is_numeric.nonzero()[0],
        candidates[is_numeric] - indicators,
        starts[is_numeric],
        bins[is_numeric],
    )
    for node, feature, start, n_bins in zip(
        *(column.tolist() for column in numeric_specs)
    ):
        node_start, late_start, node_end = group_offsets[2 * node : 2 * node + 3]
        bin_ids = block["bins"][feature].take(rows[node_start:node_end]).astype(np.intp)
        histogram = sums[:, start : start + n_bins]
        histogram[0] = np.bincount(
            bin_ids[: late_start - node_start], amounts[node_start:late_start], n_bins
        )
        histogram[1] = np.bincount(
            bin_ids[late_start - node_start :], amounts[late_start:node_end], n_bins
        )
        histogram[2] = np.bincount(bin_ids, draws[node_start:node_end], n_bins)
    return sums


def _active_bin_mask(edges: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return (
        np.arange(max(edges.max(), 1) + 1)
        <= np.maximum(edges, 1)[candidates][..., None]
    )


def histograms(
    indicators: int,
    edges: np.ndarray,
    level: Level,
    partition: int,
    blocks: Iterator[Block],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield the sums per node, candidate feature and bin, keyed by (tree, partition).

    ``edges`` holds the number of bin edges for each feature.
    """
    bins = np.maximum(edges, 1) + 1
    for block in blocks:
        get_right_mask = cache(partial(_right_branch_mask, indicators, block))
        n_on_time = (block["sign"] < 0).sum()
        row_major_block = block | {"present": np.ascontiguousarray(block["present"].T)}
        for tree, (splits, nodes, candidates) in level.items():
            paths = _encode_paths(
                get_right_mask, splits, nodes[0].bit_length() - 1, len(block["sign"])
            )
            groups = _group_rows_by_node(paths, block["draws"][tree], nodes, n_on_time)
            yield (tree, partition), _compute_node_histograms(
                indicators, row_major_block, tree, candidates, bins[candidates], *groups
            )


def gini(sums: np.ndarray) -> np.ndarray:
    p_on_time = sums[0] / (sums[0] + sums[1])
    p_late = sums[1] / (sums[0] + sums[1])
    return 1 - p_on_time * p_on_time - p_late * p_late


def best_splits(
    edges: np.ndarray,
    min_rows: int,
    level: Level,
    impurities: Mapping[int, np.ndarray],
    parts: Iterator[tuple[tuple[int, int], np.ndarray]],
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """For each tree, yield every node's best split, its gain, and the total, left and right sums.

    ``parts`` is the output of ``histograms``, sorted by key. ``impurities`` holds the node impurities; a root's
    impurity is computed from its sums. Nodes with no valid split get a gain of -1.
    """
    for tree, tree_parts in groupby(parts, lambda part: part[0][0]):
        candidates = level[tree][2]
        node_indices = np.arange(len(candidates))
        active_bins = _active_bin_mask(edges, candidates)
        sums = np.zeros((3, *active_bins.shape))
        sums[:, active_bins] = sum(histogram for _, histogram in tree_parts)
        left = sums.cumsum(axis=-1)
        right = left[..., -1:] - left
        first_splittable = (edges[candidates] > 0).argmax(axis=1)
        totals = (
            left[:, node_indices, first_splittable, 0]
            + right[:, node_indices, first_splittable, 0]
        )
        valid = (
            (np.arange(sums.shape[-1]) < edges[candidates][..., None])
            & (left[2] >= min_rows)
            & (right[2] >= min_rows)
        )
        gain, children = impurities.get(tree, gini(totals))[valid.nonzero()[0]], (
            left[:, valid],
            right[:, valid],
        )
        total_weight = sum(child[0] + child[1] for child in children)
        for child in children:
            gain = gain - (child[0] + child[1]) / total_weight * gini(child)
        gains = np.full(valid.shape, -1.0)
        gains[valid] = gain
        best_candidate, last_left = np.divmod(
            gains.reshape(len(node_indices), -1).argmax(axis=1), sums.shape[-1]
        )
        best = node_indices, best_candidate, last_left
        split = np.column_stack([candidates[node_indices, best_candidate], last_left])
        yield tree, (split, gains[best], totals.T, left[:, *best].T, right[:, *best].T)
