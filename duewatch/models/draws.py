"""Random sampling for the forest. Matches ``RandomForestClassifier``, so the same seed produces the same trees."""

import threading
from collections.abc import Iterable, Iterator, Sequence
from weakref import WeakValueDictionary

import numpy as np
from pyspark import RDD
from pyspark.serializers import NoOpSerializer
from pyspark.sql import SparkSession

from duewatch.models.bagged import CYCLE
from duewatch.models.ensembles import materialize_partitions

# Sample sizes are rounded up to this many significant bits so that fits of similar size share a cache entry.
_SIZE_DIGITS = 6

_sample_cache: WeakValueDictionary[tuple, RDD] = WeakValueDictionary()
_sample_cache_lock = threading.Lock()


def bootstrap_samples(
    spark: SparkSession, partitions: int, places: int, seed: int
) -> RDD:
    """Sample with replacement from at least ``places`` positions per partition, one for each (row, tree) pair.

    Each sample lists its positions in ascending order, stored modulo ``CYCLE`` as one byte each.
    """
    jvm = spark._jvm
    encoders = jvm.org.apache.spark.sql.Encoders
    class_tags = jvm.scala.reflect.ClassTag
    positions_df = spark.range(
        0, partitions * (places + -places % CYCLE), 1, partitions
    )
    keyed_df = positions_df.selectExpr(
        "0 AS stratum", f"tinyint(id & {CYCLE - 1}) AS place"
    )
    pair_rdd = getattr(keyed_df._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.BYTE())
    ).rdd()
    pair_rdd = jvm.org.apache.spark.api.java.JavaPairRDD.fromRDD(
        pair_rdd, class_tags.Int(), class_tags.Byte()
    )
    sampled_rdd = pair_rdd.sampleByKey(True, {0: 1.0}, seed + 1).values()
    return RDD(
        sampled_rdd.rdd().glom().toJavaRDD(), spark.sparkContext, NoOpSerializer()
    )


def get_cached_bootstrap_samples(
    spark: SparkSession, partitions: int, places: int, seed: int
) -> RDD:
    """Return ``bootstrap_samples``, cached while any fit references them. Shorter samples are prefixes of longer ones."""
    places += -places % 2 ** max(places.bit_length() - _SIZE_DIGITS, 0)
    cache_key = (spark.sparkContext.applicationId, partitions, places, seed)
    with _sample_cache_lock:
        if (samples := _sample_cache.get(cache_key)) is None:
            samples = _sample_cache[cache_key] = materialize_partitions(
                bootstrap_samples(spark, partitions, places, seed)
            )
        return samples


def tree_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return tree IDs in Scala map iteration order, the order in which their new nodes are queued for seeding."""
    keys = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(trees), 0)
    ).keysIterator()
    return [int(key) for key in keys.mkString(" ").split()]


def node_seeds(seed: int) -> Iterator[int]:
    """Yield the ``java.util.Random.nextLong`` sequence as unsigned integers."""
    multiplier = 0x5DEECE66D
    low = seed ^ multiplier
    while True:
        high = (low * multiplier + 11) % 2**48
        low = (high * multiplier + 11) % 2**48
        yield (((high >> 16) - (low >> 47) << 32) + (low >> 16)) % 2**64


def _murmur_hash(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * np.uint32(0xCC9E2D51):
        state = state ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
        state = (state << 13 | state >> 19) * 5 + np.uint32(0xE6546B64)
    state ^= 4 * len(words)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * np.uint32(factor)
    return state


def _iter_uniform_samples(seeds: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield Spark's ``rand(seed)`` sequence, vectorized over the seeds."""
    words = np.array(seeds, ">u8").view("<u4").reshape(-1, 2).T
    low = _murmur_hash(words, np.uint32(0x3C074A61))
    state = _murmur_hash(words, low).astype(np.uint64) << 32 | low
    while True:
        mantissa = np.zeros_like(state)
        for bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            mantissa = mantissa << bits | state & (2**bits - 1)
        yield mantissa / 2**53


def sample_feature_indices(seeds: Sequence[int], slots: int, size: int) -> np.ndarray:
    """Reservoir-sample ``size`` feature indices from ``range(slots)`` for each seed."""
    samples = np.tile(np.arange(size, dtype=np.min_scalar_type(slots)), (len(seeds), 1))
    for feature_index, random_values in zip(
        range(size, slots), _iter_uniform_samples(seeds)
    ):
        positions = (random_values * (feature_index + 1)).astype(int)
        rows_to_update = np.flatnonzero(positions < size)
        samples[rows_to_update, positions[rows_to_update]] = feature_index
    return samples
