"""A bit vector with constant-time rank queries (the number of set bits before a position)."""

import numpy as np

from duewatch.llm.arrays import sizes_to_offsets


class RankedBits:
    def __init__(self, words: np.ndarray):
        self.words = words
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, mask: np.ndarray) -> "RankedBits":
        packed = np.zeros((len(mask) // 64 + 1) * 8, np.uint8)
        packed[: (len(mask) + 7) // 8] = np.packbits(mask, bitorder="little")
        return cls(packed.view("<u8"))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_bits_mask
        )
