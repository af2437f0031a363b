"""NumPy helpers for ragged arrays. ``offsets`` always means the n + 1 boundaries of n consecutive groups."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_group_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the group ids of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.flatnonzero(np.append(run_start_mask(*columns), True))


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of ``run_start_mask``, return a mask of the rows in runs longer than one."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return ~is_singleton


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers. Sorting keys packed with their indices is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        low_bits_order = stable_argsort(keys & 0xFFFFFFFF)
        return low_bits_order[stable_argsort((keys >> 32)[low_bits_order])]
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


class KeyCounts:
    """The sorted distinct values of a key array, with the count and first index of each."""

    def __init__(self, keys: np.ndarray):
        self._order = stable_argsort(keys)
        sorted_keys = keys[self._order]
        offsets = run_offsets(sorted_keys)
        self.values = sorted_keys[offsets[:-1]]
        self.counts = np.diff(offsets)
        self.first = self._order[offsets[:-1]]

    def sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            row_values[self._order], sizes_to_offsets(self.counts)[:-1]
        )

    def minima(self, row_values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            row_values[self._order], sizes_to_offsets(self.counts)[:-1]
        )

    def per_key(self, group_values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one per input key, in the original order."""
        row_values = np.empty(len(self._order), group_values.dtype)
        row_values[self._order] = np.repeat(group_values, self.counts)
        return row_values


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits within one group."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width`` by repeatedly combining it with a shifted copy."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of every sliding window of ``width`` hashes."""
    for step in doubling_steps(width):
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
    return splitmix64(hashes)


def split_into_chunks(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split groups into chunks of up to ``max_size``. Return each chunk's group id, start in the group and size."""
    chunk_counts = -(-sizes // max_size)
    group_ids = offsets_to_group_ids(sizes_to_offsets(chunk_counts))
    chunk_starts = concat_ranges(0, chunk_counts) * max_size
    return (
        group_ids,
        chunk_starts,
        np.minimum(sizes[group_ids] - chunk_starts, max_size),
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent half-open spans. Spans in different groups are never merged."""
    order = stable_argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = run_start_mask(find_group_ids(offsets, starts))
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of ``size`` elements that is true inside the spans, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
