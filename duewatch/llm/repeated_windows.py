"""Remove word windows that occur more than once in the corpus, using a count-min sketch as a prefilter.

1. Each block sketches its windows and emits its nonzero counters. The sketch width grows with the corpus size, so
   the sketch is merged in slices and never collected in one place.
2. A window whose minimum counter is 1 is guaranteed to be unique. Only the remaining candidates are grouped, by a
   128-bit digest of their words.
3. Each block removes the words covered by confirmed duplicate windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from duewatch.llm.arrays import (
    KeyCounts,
    sizes_to_offsets,
    spans_to_mask,
    merge_spans,
    splitmix64,
    stable_argsort,
    rolling_hashes,
    window_starts,
)
from duewatch.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Blocks,
    process_messages,
    build_messages,
)
from duewatch.llm.runtime import select_id_and_text, repartition_if_small
from duewatch.llm.texts import NON_WHITESPACE_TABLE, Texts, binary_array

WINDOW_WORDS = 35
# Each counter is serialized as three bytes: its index within a slice, plus a flag bit for count >= 2.
_SLICE_BITS = 23
_COUNTER_DTYPE = np.dtype([("low", "<u2"), ("high", "u1")])
_DIGEST_DTYPE = np.dtype([("first", "<u8"), ("second", "<u8")])


def _merge_sketch_slice(records: np.ndarray, _senders: np.ndarray) -> np.ndarray:
    """Sum the counters across blocks and flag each record whose total is at least 2."""
    indices = (records["high"] >> 1).astype(np.int64) << 16 | records["low"]
    totals = np.zeros(1 << _SLICE_BITS, np.uint32)
    np.add.at(totals, indices, (records["high"] & 1).astype(np.uint32) + 1)
    return totals[indices] > 1


def _group_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the digests, returning the distinct values and each input's index into them."""
    digest_array = pa.Array.from_buffers(
        pa.binary(_DIGEST_DTYPE.itemsize), len(digests), [None, pa.py_buffer(digests)]
    )
    encoded = digest_array.dictionary_encode()
    return (
        Texts.of(encoded.dictionary).data.view(_DIGEST_DTYPE),
        encoded.indices.to_numpy(),
    )


def _flag_duplicate_digests(digests: np.ndarray, _senders: np.ndarray) -> np.ndarray:
    _, group_ids = _group_digests(digests)
    return np.bincount(group_ids)[group_ids] > 1


@dataclass(frozen=True)
class _PartitionLayout:
    window_words: int
    sketch_depth: int
    sketch_width: int
    digest_owners: int


class _BlockWindows:
    """The word windows of one block and the sketch counters they hash to."""

    def __init__(self, block: pa.Table, layout: _PartitionLayout):
        self.block, self.layout = block, layout
        self.words = Texts.of(block["text"]).words(NON_WHITESPACE_TABLE)
        self.starts = window_starts(self.words.bounds, layout.window_words)
        hashes = rolling_hashes(self.words.hashes(), layout.window_words)[self.starts]
        self._rows = (
            KeyCounts(splitmix64(hashes + row) % layout.sketch_width)
            for row in range(layout.sketch_depth)
        )

    def sketch(self) -> pa.Table:
        slices_per_row = (self.layout.sketch_width >> _SLICE_BITS) + 1
        messages = []
        for row, counters in enumerate(self._rows):
            records = np.empty(len(counters.values), _COUNTER_DTYPE)
            records["low"], records["high"] = (
                counters.values,
                counters.values >> 16 << 1 | (counters.counts > 1),
            )
            messages.append(
                build_messages(
                    self.block,
                    row * slices_per_row + (counters.values >> _SLICE_BITS),
                    records,
                )
            )
        return pa.concat_tables(messages)

    def suspects(self, counter_flags: np.ndarray) -> np.ndarray:
        """Return the starting word index of each window whose counters are all at least 2 in the merged sketch."""
        is_candidate = np.ones(len(self.starts), bool)
        for counters in self._rows:
            row_flags, counter_flags = np.split(counter_flags, [len(counters.values)])
            is_candidate &= counters.per_key(row_flags)
        return self.starts[is_candidate]


class _CandidateWindows:
    """The windows of one block that passed the sketch prefilter, grouped locally by digest."""

    def __init__(
        self, block: pa.Table, layout: _PartitionLayout, counter_flags: np.ndarray
    ):
        windows = _BlockWindows(block, layout)
        self.block = block
        self.word_bounds = windows.words.bounds
        self.spaced = windows.words.spaced()
        self.starts = windows.suspects(counter_flags)
        self.ends = self.starts + layout.window_words
        text = self.spaced.data.tobytes()
        offsets = self.spaced.bounds
        digests = bytearray()
        for start, end in zip(
            memoryview(offsets[self.starts]), memoryview(offsets[self.ends])
        ):
            digests += xxhash.xxh3_128_digest(text[start:end])
        self.digests, self.numbers = _group_digests(
            np.frombuffer(digests, _DIGEST_DTYPE)
        )
        self.owners = self.digests["first"] % layout.digest_owners
        self.as_sent = stable_argsort(self.owners)

    def letters(self) -> pa.Table:
        return build_messages(
            self.block, self.owners[self.as_sent], self.digests[self.as_sent]
        )

    def without_repeats(self, in_other_blocks: np.ndarray) -> pa.Table:
        is_duplicate_digest = np.bincount(self.numbers) > 1
        is_duplicate_digest[self.as_sent] |= in_other_blocks
        is_duplicate_window = is_duplicate_digest[self.numbers]
        starts, ends = merge_spans(
            self.starts[is_duplicate_window],
            self.ends[is_duplicate_window],
            self.word_bounds,
        )
        keep_mask = ~spans_to_mask(starts, ends, len(self.spaced))
        n_words = np.diff(self.word_bounds)
        n_kept = np.diff(sizes_to_offsets(keep_mask)[self.word_bounds])
        sizes = np.diff(self.spaced.bounds)
        text = binary_array(
            self.spaced.data[np.repeat(keep_mask, sizes)],
            sizes_to_offsets(sizes * keep_mask)[self.word_bounds],
        )
        counts = {"n_words": n_words, "n_removed": n_words - n_kept}
        return pa.table(
            {"doc_id": self.block["doc_id"], **counts, "spaced": text.view(pa.string())}
        )


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    sketch_depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that occurs more than once, even within one text.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by spaces) for each
    row. Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    the first, so duplicate rows all end up empty. No words are removed from texts that are null, empty or shorter
    than one window. Ids are not used for matching and may be null.

    The sketch has ``sketch_depth`` rows of ``counters_per_byte`` counters per byte of text. It can only overestimate,
    so its size affects the number of candidate windows but never the result.
    """
    blocks = Blocks.store(repartition_if_small(select_id_and_text(docs)), block_bytes)
    sketch_width = int(blocks.n_bytes * counters_per_byte) + 1
    layout = _PartitionLayout(
        window_words, sketch_depth, sketch_width, blocks.owners(2 * block_bytes)
    )

    sketches = blocks.map(
        lambda block: _BlockWindows(block, layout).sketch(), MESSAGE_SCHEMA
    )
    counter_flags = process_messages(
        sketches, _COUNTER_DTYPE, _merge_sketch_slice, bool
    )
    candidates = blocks.map_answered(
        [counter_flags],
        lambda block, flags: _CandidateWindows(block, layout, flags).letters(),
        MESSAGE_SCHEMA,
    )
    duplicate_flags = process_messages(
        candidates, _DIGEST_DTYPE, _flag_duplicate_digests, bool
    )
    cleaned = blocks.map_answered(
        [counter_flags, duplicate_flags],
        lambda block, flags, in_other_blocks: _CandidateWindows(
            block, layout, flags
        ).without_repeats(in_other_blocks),
        "doc_id long, n_words long, n_removed long, spaced string",
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "rtrim(spaced) AS kept_text"
    )
