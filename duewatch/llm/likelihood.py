"""Text likelihood under a unigram subword model, marginalised over all segmentations.

Pieces never span whitespace, so a text's lattice is the concatenation of its word lattices. Each distinct word in
the corpus is therefore scored once, and a text's log probability is a sum over its words.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from duewatch.llm.arrays import offsets_to_group_ids
from duewatch.llm.blocks import Blocks
from duewatch.llm.lattice import Lattice, PieceTrie
from duewatch.llm.runtime import (
    make_arrow_udf,
    ship_package,
    repartition_if_small,
    materialize,
    sanitize_text,
)
from duewatch.llm.texts import NON_WHITESPACE_TABLE, Texts, slices_by_size
from duewatch.sources.files import StoredPath

_WORD_BATCH_BYTES = 1 << 16
_LOG_PROBABILITY_SENTINEL = -100
_LN_10 = math.log(10)


@dataclass(frozen=True)
class PieceModel:
    """A fixed vocabulary with a probability for each piece. A space in a piece marks the start of a word."""

    pieces: list[bytes]
    log_probabilities: np.ndarray
    trie: PieceTrie

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> "PieceModel":
        """Normalise natural log scores. Missing single bytes get the lowest score, so any word can be segmented."""
        all_scores = {
            bytes([byte]): min(scores.values(), default=0.0) for byte in range(256)
        } | dict(scores)
        values = np.array(list(all_scores.values()))
        return cls(
            list(all_scores),
            values - np.logaddexp.reduce(values),
            PieceTrie(list(all_scores)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a SentencePiece model. BPE models store ranks, which are converted to scores using Zipf's law."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=StoredPath(spark, path).read_bytes()
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [processor.get_score(piece_id) for piece_id in ids]
        if min(scores) < _LOG_PROBABILITY_SENTINEL:
            scores = [-math.log(rank) for rank in range(1, len(ids) + 1)]
        return cls.from_scores(
            dict(
                zip(
                    (processor.id_to_piece(i).replace("▁", " ").encode() for i in ids),
                    scores,
                )
            )
        )

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for rows in slices_by_size(words, _WORD_BATCH_BYTES):
            prefixed_words = pc.binary_replace_slice(words[rows], 0, 0, " ")
            yield rows, Lattice(
                Texts.of(prefixed_words), self.trie, self.log_probabilities
            )


def run_em_step(model: PieceModel, words_df: DataFrame) -> PieceModel:
    """Run one EM step on rows of ``word`` and ``uses``. The old model is a prior averaging one pseudocount per piece."""
    broadcast_model = words_df.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.pieces))
        for batch in batches:
            for rows, lattice in broadcast_model.value.lattices(batch["word"]):
                counts += lattice.expected_uses(batch["uses"][rows].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts_df = words_df.where("uses > 0").mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    piece_ids, expected_counts = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("piece").sum("uses").toArrow().columns
    )
    broadcast_model.destroy()
    counts = np.exp(model.log_probabilities) * len(model.pieces)
    counts[piece_ids] += expected_counts
    return replace(model, log_probabilities=np.log(counts / counts.sum()))


def _index_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    words = Texts.of(block["text"]).lowered().words(NON_WHITESPACE_TABLE)
    return words.bounds, *words.numbered()


def _block_vocabulary(block: pa.Table) -> pa.Table:
    offsets, word_ids, words = _index_words(block)
    train_counts = np.bincount(
        word_ids[np.repeat(block["trains"].to_numpy(), np.diff(offsets))],
        minlength=len(words),
    )
    key_columns = {
        "block": np.full(len(words), block["block"][0].as_py()),
        "entry": np.arange(len(words), dtype=np.int32),
    }
    return pa.table({**key_columns, "word": words, "uses": train_counts})


def _aggregate_document_scores(block: pa.Table, entries: pa.Table) -> pa.Table:
    offsets, word_ids, _ = _index_words(block)
    text_ids = offsets_to_group_ids(offsets)
    entry_ids = entries["entry"].to_numpy()

    def sum_by_document(entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_ids, np.bincount(entry_ids, entry_values)[word_ids], len(block)
        ).astype(np.float64)

    train_counts = entries["uses"].to_numpy()
    counts = {
        "n_words": np.diff(offsets),
        "n_known": sum_by_document(train_counts > 0).astype(np.int64),
    }
    log_sums = {
        "log_uses": sum_by_document(np.log1p(train_counts)),
        "log_likelihood": sum_by_document(entries["log_likelihood"].to_numpy()),
    }
    return pa.table({"doc_id": block["doc_id"], **counts, **log_sums})


def _with_likelihood(words_df: DataFrame, model: PieceModel) -> DataFrame:
    broadcast_model = words_df.sparkSession.sparkContext.broadcast(model)

    def score_words(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    lattice.log_likelihoods()
                    for _, lattice in broadcast_model.value.lattices(column)
                ]
            )
        )

    return words_df.withColumn(
        "log_likelihood",
        make_arrow_udf(words_df.sparkSession, score_words, "double")("word"),
    )


def score_likelihood(
    docs: DataFrame,
    model: PieceModel,
    is_train: Column | None = None,
    em_steps: int = 1,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end-of-sequence (EOS) token. Rows where
    ``is_train`` is true (all by default) form the training set, with N tokens of which V are distinct. ``n_known``
    counts a text's tokens seen in training. ``base_score`` is a baseline: the sum of log10((count + 1) / (N + V + 1)).

    ``score`` is the log10 probability of the text. Each token is either EOS, with its smoothed training frequency as
    the probability, or a word, whose probability is summed over all segmentations. Piece scores are first fitted to
    the training words with ``em_steps`` EM steps. With zero steps, the vocabulary's original scores are used.

    A null, empty or blank text contains only EOS. Duplicate rows are counted separately, and ids may be null. If there
    are no training rows, no token is known and the vocabulary's scores are unchanged.
    """
    ship_package(docs.sparkSession)
    is_train = lit(True) if is_train is None else coalesce(is_train, lit(False))
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        is_train.alias("trains"),
    )
    blocks = Blocks.store(repartition_if_small(texts_df), block_bytes)
    block_vocab_df = materialize(
        blocks.map(_block_vocabulary, "block long, entry int, word binary, uses long"),
        "block-words",
    )
    words_df = materialize(
        block_vocab_df.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
    )
    n_eos = blocks.rows.where("trains").count()
    n_words, n_distinct = words_df.selectExpr(
        "nvl(sum(uses), 0)", "count_if(uses > 0)"
    ).first()
    for _ in range(em_steps):
        model = run_em_step(model, repartition_if_small(words_df))

    scored_df = (
        block_vocab_df.drop("uses")
        .join(_with_likelihood(repartition_if_small(words_df), model), "word")
        .drop("word")
    )
    output_schema = "doc_id long, n_words long, n_known long, log_uses double, log_likelihood double"
    n_tokens = n_words + n_eos
    eos_is_known = int(n_eos > 0)
    log_denominator = math.log(n_tokens + n_distinct + eos_is_known + 1)
    eos_prob = (n_eos + 1) / (n_tokens + 2)
    length_log_prob = col("n_words") * math.log1p(-eos_prob) + math.log(eos_prob)
    return blocks.map_with(scored_df, _aggregate_document_scores, output_schema).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + eos_is_known).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (
            (
                col("log_uses")
                + math.log1p(n_eos)
                - (col("n_words") + 1) * log_denominator
            )
            / _LN_10
        ).alias("base_score"),
        ((col("log_likelihood") + length_log_prob) / _LN_10).alias("score"),
    )
