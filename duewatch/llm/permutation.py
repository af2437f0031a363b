"""A keyed permutation of 0 .. size - 1 that any task can evaluate without a lookup table (Black and Rogaway, 2002)."""

import hashlib
from dataclasses import dataclass

import numpy as np

from duewatch.llm.arrays import splitmix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round Feistel network whose domain is the smallest power of four that is at least ``size``.

    Uses cycle walking: out-of-range results are permuted again until they fall below ``size``. Each value follows its
    own cycle, so outputs never collide, and fewer than four iterations are needed on average.
    """

    size: int
    key: str

    def _walk(self, values: np.ndarray, direction: int) -> np.ndarray:
        round_keys = np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")[
            ::direction
        ]
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask, values, pending_idx = (
            (1 << half_bits) - 1,
            values.astype(np.uint64),
            np.arange(len(values)),
        )
        if (values >= self.size).any():
            raise IndexError(f"Only 0 to {self.size - 1} are permuted.")
        while len(pending_idx):
            left = values[pending_idx] >> half_bits
            right = values[pending_idx] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right + round_key) & mask)
            values[pending_idx] = right << half_bits | left
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.view(np.int64)

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, 1)

    def backward(self, permuted_values: np.ndarray) -> np.ndarray:
        return self._walk(permuted_values, -1)
