"""Text batches stored in a single byte buffer for vectorized word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duewatch.llm.arrays import sizes_to_offsets, splitmix64, concat_ranges, run_offsets

Strings = pa.Array | pa.ChunkedArray

# Lookup tables from byte value to character class. A word is a run of one class, and class 0 marks delimiters.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_TABLE = bytes(
    value > 0x7F or bytes([value]).isalnum() for value in range(256)
)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per group of ``values``, which may have any fixed-width dtype."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def slices_by_size(column: Strings, target_bytes: int) -> Iterator[slice]:
    """Split the rows into consecutive slices of at most ``target_bytes`` plus one text, to bound memory usage."""
    starts = sizes_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // target_bytes).tolist())
    )


@dataclass(frozen=True)
class Texts:
    """The byte buffer and offsets of a string or binary column that contains no nulls."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: Strings) -> "Texts":
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def classes(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(class_table), np.uint8)

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=1)

    def words(self, class_table: bytes) -> "Words":
        classes = self.classes(class_table)
        is_boundary = np.empty(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        in_word = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        return Words(
            self,
            starts,
            np.flatnonzero(is_boundary[1:] & in_word) + 1,
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """The byte range of each word in a batch of texts, with offsets that group the words by text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def where(self, mask: np.ndarray) -> "Words":
        return Words(
            self.texts,
            self.starts[mask],
            self.ends[mask],
            sizes_to_offsets(mask)[self.bounds],
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words in order of first appearance."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = binary_array(self.texts.data, offsets)
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def spaced(self) -> Texts:
        """Return each word as a separate text with one trailing space."""
        sizes = self.ends - self.starts + 1
        offsets = sizes_to_offsets(sizes)
        data = self.texts.data.take(concat_ranges(self.starts, sizes), mode="clip")
        data[offsets[1:] - 1] = ord(" ")
        return Texts(data, offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes."""
        uint64_view = self.texts.eight_bytes()
        sizes = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_word_ids = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_extra_chunks)
        offsets = concat_ranges(1, n_extra_chunks) * 8
        chunks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(sizes[word_ids] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_ids,
            splitmix64(splitmix64(chunks) + offsets.view(np.uint64) * _GOLDEN_RATIO),
        )
        return splitmix64(hashes)
