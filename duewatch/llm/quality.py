"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

In each epoch, every training shard runs one online pass from the same initial optimizer state, and Spark averages
the resulting states.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from duewatch.llm.arrays import (
    offsets_to_group_ids,
    run_offsets,
    run_start_mask,
    rolling_hashes,
    window_starts,
)
from duewatch.llm.runtime import (
    make_arrow_udf,
    select_id_and_text,
    repartition_if_small,
    materialize,
)
from duewatch.llm.texts import (
    ALPHANUMERIC_TABLE,
    NON_WHITESPACE_TABLE,
    Strings,
    Texts,
    slices_by_size,
)
from duewatch.sources.files import StoredPath

# Treat runs of punctuation as separate tokens, since they are a strong quality signal.
_WORD_PUNCTUATION_TABLE = bytes(
    non_space + is_alnum
    for non_space, is_alnum in zip(NON_WHITESPACE_TABLE, ALPHANUMERIC_TABLE)
)
_TEXT_BATCH_BYTES = 1 << 20
_INTERCEPT = 0
_REPEAT_TOKEN = 1


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word n-grams of length up to ``longest_ngram`` into 2 ** ``bits`` buckets.

    A word that repeats the previous one is replaced with a special repeat token, so that what the model learns about
    repetition generalizes to all words.
    """

    bits: int = 18
    longest_ngram: int = 2

    def vectors(
        self, column: Strings
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse feature vectors in CSR form (indices, values, row offsets) for each batch of texts.

        Each value is the square root of the feature's relative frequency, so rows have unit L2 norm excluding the intercept.
        """
        for batch_slice in slices_by_size(column, _TEXT_BATCH_BYTES):
            words = Texts.of(column[batch_slice]).words(_WORD_PUNCTUATION_TABLE)
            hashes = words.hashes()
            text_ids = offsets_to_group_ids(words.bounds)
            n_texts = len(words.texts)
            hashes[~run_start_mask(hashes, text_ids)] = _REPEAT_TOKEN
            keys = [np.arange(n_texts) << self.bits | _INTERCEPT]
            for ngram_size in range(1, self.longest_ngram + 1):
                starts = window_starts(words.bounds, ngram_size)
                indices = (
                    rolling_hashes(hashes, ngram_size)[starts] % ((1 << self.bits) - 1)
                    + 1
                )
                keys.append(text_ids[starts] << self.bits | indices.view(np.int64))
            keys = np.sort(np.concatenate(keys))
            key_offsets = run_offsets(keys)
            keys = keys[key_offsets[:-1]]
            counts = np.diff(key_offsets)
            row_ids = keys >> self.bits
            indices = keys & ((1 << self.bits) - 1)
            values = np.where(
                indices == _INTERCEPT,
                1,
                np.sqrt(counts / np.bincount(row_ids, counts)[row_ids]),
            )
            yield indices, values, run_offsets(row_ids)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-feature learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularized weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        z_before, n_before = z[indices], n[indices]
        weights = self.weights(z_before, n_before)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = n_after = n_before + gradient**2
        z[indices] = (
            z_before
            + gradient
            - (np.sqrt(n_after) - np.sqrt(n_before)) / self.alpha * weights
        )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


@dataclass(frozen=True)
class QualityModel:
    features: FeatureHasher
    weights: np.ndarray

    def scores(self, column: Strings) -> pa.Array:
        vectors = self.features.vectors(column)
        logits = [
            np.add.reduceat(self.weights[indices] * values, offsets[:-1])
            for indices, values, offsets in vectors
        ]
        return pa.array(_sigmoid(np.concatenate(logits)))

    def save(self, spark: SparkSession, path: str) -> None:
        indices = np.flatnonzero(self.weights)
        sparse_weights = {
            "slots": indices.tolist(),
            "weights": self.weights[indices].tolist(),
        }
        StoredPath(spark, path).write_json(
            {"features": asdict(self.features), **sparse_weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        saved = StoredPath(spark, path).read_json()
        weights = np.zeros(1 << saved["features"]["bits"])
        weights[saved["slots"]] = saved["weights"]
        return cls(FeatureHasher(**saved["features"]), weights)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    texts = select_id_and_text(docs)
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) AS label"
    ).where("label BETWEEN 0 AND 1")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def _train_epoch(
    sample: DataFrame,
    n_shards: int,
    state: np.ndarray,
    features: FeatureHasher,
    optimizer: FtrlOptimizer,
) -> np.ndarray:
    """Train each shard on its rows in ``draw`` order and return the averaged optimizer state."""
    broadcast_state = sample.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, (z, n) = shard.sort_by("draw"), broadcast_state.value.copy()
        labels = iter(shard["label"].to_pylist())
        for indices, values, offsets in features.vectors(shard["text"]):
            for start, end in pairwise(offsets.tolist()):
                optimizer.learn(
                    z, n, indices[start:end], values[start:end], next(labels)
                )
        z = z - broadcast_state.value[0]
        n = n - broadcast_state.value[1]
        updated_indices = np.flatnonzero(z)
        return pa.table(
            {"slot": updated_indices, "z": z[updated_indices], "n": n[updated_indices]}
        )

    by_shard = sample.withColumn("shard", pmod("draw", lit(n_shards))).groupBy("shard")
    deltas = (
        by_shard.applyInArrow(train_shard, "slot long, z double, n double")
        .groupBy("slot")
        .sum("z", "n")
    )
    indices, *delta_sums = (column.to_numpy() for column in deltas.toArrow().columns)
    broadcast_state.destroy()
    state = state.copy()
    state[:, indices] += np.array(delta_sums) / n_shards
    return state


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 32_768,
    epochs: int = 4,
    shard_rows: int = 4096,
    features: FeatureHasher = FeatureHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) on up to ``max_rows`` labeled documents, sampled by id hash.

    Null ids and null labels are ignored. Duplicate ids are reduced to one example with the mean label and the
    lexicographically smallest text. With no labels, the model scores every text 0.5.
    """
    sample = materialize(_sample_training_data(docs, labels, max_rows), "labelled")
    n_shards = -(-sample.count() // shard_rows)
    state = np.zeros((2, 1 << features.bits))
    for epoch in range(epochs if n_shards else 0):
        state = _train_epoch(
            sample.withColumn("draw", xxhash64("doc_id", lit(epoch))),
            n_shards,
            state,
            features,
            optimizer,
        )
    return QualityModel(features, optimizer.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, where ``score`` is the probability of label 1 given the full text.

    Null, empty and blank texts get the intercept-only score. Null and duplicate ids are passed through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    return repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", score_udf("text").alias("score")
    )
