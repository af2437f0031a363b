"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), and weighted Jaccard similarity."""

from functools import lru_cache
from itertools import pairwise

import numpy as np

from duewatch.llm.arrays import splitmix64

# Each term reads its three random values per sample from three independently chosen pool rows.
_POOL_BITS = 13
_TERM_BATCH_SIZE = 1024


@lru_cache(maxsize=1)
def _build_random_pools(
    samples: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pools of r, log c and beta, where r, c ~ Gamma(2, 1) and beta ~ Uniform(0, 1).

    Values are generated by hashing so that they are portable.
    """
    counters = np.arange(5 * samples << _POOL_BITS, dtype=np.uint64)
    uniform = (
        ((splitmix64(splitmix64(counters + 1) + seed) >> 12) + 0.5) / 2**52
    ).reshape(5, -1, samples)
    r = -np.log(uniform[0] * uniform[1])
    c = -np.log(uniform[2] * uniform[3])
    return (
        r.astype(np.float32),
        np.log(c).astype(np.float32),
        uniform[4].astype(np.float32),
    )


def compute_signatures(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, samples: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of ``samples`` values for each weighted set.

    Two signatures match at each position with probability equal to the sets' weighted Jaccard similarity.

    A term of weight w has level t = floor(log w / r + beta) and hash value log c - r (t - beta + 1). The sample is the
    (term, level) pair with the minimum hash value. That value depends only on the pair, so it identifies the sample.
    """
    pools = _build_random_pools(samples, seed)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    pool_indices = [
        (terms >> i * _POOL_BITS).astype(np.uint16) % (1 << _POOL_BITS)
        for i in range(3)
    ]
    signatures = np.full((len(offsets) - 1, samples), np.inf, np.float32)
    for signature, (set_start, set_end) in zip(signatures, pairwise(offsets.tolist())):
        for start in range(set_start, set_end, _TERM_BATCH_SIZE):
            batch = slice(start, min(start + _TERM_BATCH_SIZE, set_end))
            r, log_c, beta = (
                pool.take(rows[batch], axis=0)
                for pool, rows in zip(pools, pool_indices)
            )
            level = np.floor(log_weights[batch] / r + beta)
            np.minimum(
                signature, (log_c - r * (level - beta + 1)).min(axis=0), out=signature
            )
    return signatures.view(np.uint32)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key per signature and band. The hash includes the band index to keep bands distinct."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64) << 32, (len(signatures), 1))
    for samples in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = splitmix64(keys + samples)
    return keys.view(np.int64)


def common_weight(left: np.ndarray, right: np.ndarray) -> float:
    """Sum the minimum ``weight`` of each shared ``term``. Both record arrays must be non-empty and sorted by term."""
    nearest = right.take(np.searchsorted(right["term"], left["term"]), mode="clip")
    return np.minimum(left["weight"], nearest["weight"]).sum(
        where=nearest["term"] == left["term"], dtype=np.float64
    )
