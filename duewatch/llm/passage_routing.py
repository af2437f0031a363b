"""Co-locate all occurrences of a byte string in one small partition, so partitions can be searched independently.

A window's anchor (its minimizer) is the smallest hash of its half-length substrings, so equal windows have equal
anchors and adjacent windows usually share one. An anchor's partition key, ``home``, is derived from the first corpus
page it occurs on. Windows whose anchor occurs only once cannot repeat and are skipped. The rest are routed to their
partition, with consecutive windows that share a partition merged into passages. This step only generates candidates,
so hash collisions just increase the amount of text shuffled.

Partitions must stay small even when the data is skewed. Windows with a hot anchor are therefore counted again, keyed
by their full hash and using smaller pages. Such a partition only receives windows found on its page, which bounds
the number of distinct windows it holds.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duewatch.llm.arrays import (
    KeyCounts,
    split_into_chunks,
    doubling_steps,
    find_group_ids,
    splitmix64,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from duewatch.llm.blocks import MESSAGE_SCHEMA, Blocks, process_messages, build_messages
from duewatch.llm.texts import Texts

HOT_KEY_THRESHOLD = 64
_ALONE, _CROWDED, _FIRST_HOME = 0, 1, 2
_ANCHOR_PAGE_BYTES, _WINDOW_PAGE_BYTES = 1024, 256
_PASSAGE_WINDOWS = 1024
_CACHE_CHUNK_SIZE = 1 << 15
_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), ("page", "<u2"), ("count", "u1")])


def _hash_substrings(
    eight_bytes: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    hashes = eight_bytes[starts] << 8 * max(8 - width, 0)
    for offset in range(width - 8, 0, -8):
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
        hashes += eight_bytes[offset:][starts]
    return splitmix64(hashes)


def _find_anchor_runs(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, size and anchor of each run of consecutive windows that share an anchor within one text."""
    eight_bytes = texts.eight_bytes()
    substring_width = (width + 1) // 2
    n_windows = len(texts.data) - width + 1
    anchor_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor = None
    for chunk_start in range(0, n_windows, _CACHE_CHUNK_SIZE):
        n_substrings = (
            min(_CACHE_CHUNK_SIZE, n_windows - chunk_start) + width - substring_width
        )
        chunk = eight_bytes[
            chunk_start : chunk_start + n_substrings + substring_width
        ].copy()
        min_hashes = _hash_substrings(chunk, slice(n_substrings), substring_width)
        for step in doubling_steps(width - substring_width + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        is_run_start = run_start_mask(min_hashes)
        is_run_start[0] = min_hashes[0] != prev_anchor
        anchor_starts.append(chunk_start + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[anchor_starts[-1] - chunk_start])
        prev_anchor = min_hashes[-1]
    anchor_starts = np.concatenate(anchor_starts)
    window_ends = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
    boundaries = np.sort(
        np.concatenate([anchor_starts, texts.bounds, window_ends]), kind="stable"
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    in_bounds = (
        boundaries[:-1] < window_ends[find_group_ids(texts.bounds, boundaries[:-1])]
    )
    starts = boundaries[:-1][in_bounds]
    return (
        starts,
        np.diff(boundaries)[in_bounds],
        splitmix64(np.concatenate(anchors)[find_group_ids(anchor_starts, starts)]),
    )


def _assign_partitions(
    crowd: float, sightings: np.ndarray, senders: np.ndarray
) -> np.ndarray:
    keys = KeyCounts(sightings["key"])
    totals = keys.sums(sightings["count"])
    first_page = keys.minima(senders << 16 | sightings["page"])
    partitions = (
        splitmix64(first_page.view(np.uint64)) % ((1 << 32) - _FIRST_HOME) + _FIRST_HOME
    )
    partitions[totals == 1], partitions[totals > crowd] = _ALONE, _CROWDED
    return keys.per_key(partitions)


class _BlockKeyCounter:
    """Partial key counts for one block, to be aggregated across the corpus."""

    def __init__(self, starts: np.ndarray, keys: np.ndarray, owners: int):
        self.starts = starts
        self.keys = KeyCounts(keys % (owners << 32))

    def letters(self, block: pa.Table, page_bytes: int) -> pa.Table:
        occurrences = np.empty(len(self.keys.values), _OCCURRENCE_DTYPE)
        occurrences["key"], occurrences["count"] = self.keys.values, np.minimum(
            self.keys.counts, 255
        )
        occurrences["page"] = self.starts[self.keys.first] // page_bytes
        return build_messages(block, self.keys.values >> 32, occurrences)


@dataclass(frozen=True)
class _Router:
    width: int
    anchor_owners: int
    window_owners: int

    def _anchors(self, texts: Texts) -> tuple[_BlockKeyCounter, np.ndarray]:
        starts, sizes, anchors = _find_anchor_runs(texts, self.width)
        return _BlockKeyCounter(starts, anchors, self.anchor_owners), sizes

    def _crowded_windows(
        self,
        texts: Texts,
        starts: np.ndarray,
        sizes: np.ndarray,
        partitions: np.ndarray,
    ) -> _BlockKeyCounter:
        hot_starts = concat_ranges(
            starts[partitions == _CROWDED], sizes[partitions == _CROWDED]
        )
        return _BlockKeyCounter(
            hot_starts,
            _hash_substrings(texts.eight_bytes(), hot_starts, self.width),
            self.window_owners,
        )

    def report_anchors(self, block: pa.Table) -> pa.Table:
        anchors, _ = self._anchors(Texts.of(block["text"]))
        return anchors.letters(block, _ANCHOR_PAGE_BYTES)

    def report_windows(
        self, block: pa.Table, anchor_partitions: np.ndarray
    ) -> pa.Table:
        texts = Texts.of(block["text"])
        anchors, sizes = self._anchors(texts)
        windows = self._crowded_windows(
            texts, anchors.starts, sizes, anchors.keys.per_key(anchor_partitions)
        )
        return windows.letters(block, _WINDOW_PAGE_BYTES)

    def passages(
        self,
        block: pa.Table,
        anchor_partitions: np.ndarray,
        window_partitions: np.ndarray,
    ) -> pa.Table:
        texts = Texts.of(block["text"])
        anchors, sizes = self._anchors(texts)
        partitions = anchors.keys.per_key(anchor_partitions)
        windows = self._crowded_windows(texts, anchors.starts, sizes, partitions)
        starts, ends = np.append(anchors.starts, windows.starts), np.append(
            anchors.starts + sizes, windows.starts + 1
        )
        partitions = np.append(partitions, windows.keys.per_key(window_partitions))

        routed_idx = np.flatnonzero(partitions >= _FIRST_HOME)
        routed_idx = routed_idx[stable_argsort(starts[routed_idx])]
        starts, ends, partitions = (
            starts[routed_idx],
            ends[routed_idx],
            partitions[routed_idx],
        )
        is_run_start = run_start_mask(partitions)
        is_run_start[1:] |= starts[1:] != ends[:-1]
        run_ids, offsets, sizes = split_into_chunks(
            ends[np.roll(is_run_start, -1)] - starts[is_run_start], _PASSAGE_WINDOWS
        )
        starts, data = starts[is_run_start][run_ids] + offsets, texts.data.tobytes()
        content = [
            data[start : start + size + self.width - 1]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        source = block.select(["block", "doc_id"]).take(
            find_group_ids(texts.bounds, starts)
        )
        columns = [
            *source.columns,
            starts,
            partitions[is_run_start][run_ids].astype(np.int64),
            pa.array(content, pa.binary()),
        ]
        return pa.table(columns, names=["block", "doc_id", "start", "home", "passage"])


def route_passages(
    blocks: Blocks, width: int, block_bytes: int, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return rows of ``block``, ``doc_id``, ``start`` (byte offset in the block), ``home`` and ``passage``.

    Every repeated window of ``width`` bytes is covered by a passage, and equal windows share the partition key ``home``.
    """
    router = _Router(
        width, blocks.owners(width * block_bytes // 12), blocks.owners(block_bytes)
    )
    occurrences_df = blocks.map(router.report_anchors, MESSAGE_SCHEMA)
    anchor_partitions_df = process_messages(
        occurrences_df, _OCCURRENCE_DTYPE, partial(_assign_partitions, crowd), np.uint32
    )
    occurrences_df = blocks.map_answered(
        [anchor_partitions_df], router.report_windows, MESSAGE_SCHEMA
    )
    window_partitions_df = process_messages(
        occurrences_df,
        _OCCURRENCE_DTYPE,
        partial(_assign_partitions, np.inf),
        np.uint32,
    )
    output_schema = "block long, doc_id long, start long, home long, passage binary"
    return blocks.map_answered(
        [anchor_partitions_df, window_partitions_df], router.passages, output_schema
    )
