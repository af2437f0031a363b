"""A minimal perfect hash of SHA-256 digests, built as a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into twice as many bits. Keys without a collision set their bit, and colliding
keys move to the next level. A key's slot is the rank of its bit: the number of set bits before it. The structure uses
about 3.3 bits per key and does not test membership, so an unknown key may still map to a slot.
"""

from dataclasses import dataclass

import numpy as np

from duewatch.llm.arrays import splitmix64
from duewatch.llm.bits import RankedBits


def _hash_to_bit_index(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(digests), level, np.uint64)
    for part in digests.T:
        hashes = splitmix64(hashes + part)
    return (hashes % size).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash over digests, each represented as a row of four uint64 values."""

    level_sizes: list[int]
    bits: RankedBits

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash from ``digests``, which must be distinct."""
        levels = []
        while len(digests):
            size = 2 * len(digests) + 64
            bit_idx = _hash_to_bit_index(digests, len(levels), size)
            levels.append(np.bincount(bit_idx, minlength=size) == 1)
            digests = digests[~levels[-1][bit_idx]]
        return cls(
            [len(level) for level in levels],
            RankedBits.of(np.concatenate([np.empty(0, bool), *levels])),
        )

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return a slot from 0 to n - 1 for each digest, or -1 if it is definitely not in the key set."""
        slots = np.full(len(digests), -1)
        pending_idx = np.arange(len(digests))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            bit_idx = level_offset + _hash_to_bit_index(
                digests[pending_idx], level, size
            )
            is_set = self.bits[bit_idx]
            slots[pending_idx[is_set]] = self.bits.ones_before(bit_idx[is_set])
            pending_idx = pending_idx[~is_set]
            level_offset = level_offset + size
        return slots
