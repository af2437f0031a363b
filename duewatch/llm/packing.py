"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Packing is planned globally. Only the length histogram is collected to the driver, and the resulting plan places each
chunk by its rank among chunks of the same length, so no bins are wasted at partition boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    struct,
    when,
)

from duewatch.errors import InputError
from duewatch.llm.arrays import sizes_to_offsets, split_into_chunks
from duewatch.llm.packing_plan import iter_placements, plan_bins
from duewatch.llm.runtime import select_id_and_text, repartition_if_small, materialize
from duewatch.llm.texts import binary_array
from duewatch.llm.tokens import DocumentTokenizer
from duewatch.operators.running import with_running_totals
from duewatch.sources.local import create_local_dataframe

SEQUENCE_TOKENS = 4096
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, first_bin long, per_bin long, first_offset long"


def tokenize_into_chunks(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and token ``ids`` (little-endian uint32) for each chunk.

    Each document ends with an EOS token, so a null or empty text yields one token. Only documents longer than
    ``capacity`` are split, into full chunks and a remainder. Rows with null or duplicate ids are processed normally.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in tokenizer.encode(batches):
            doc_idx, starts, lengths = split_into_chunks(np.diff(offsets), capacity)
            chunk_idx = (starts // capacity).astype(np.int32)
            chunk_tokens = binary_array(token_ids, sizes_to_offsets(lengths))
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx,
                starts,
                lengths,
                chunk_tokens,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _count_by_length(chunks_df: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in chunks_df.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise InputError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}."
        )
    return counts


def pack_chunks(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Dominant sets of up to three chunks are assigned first, and the rest are packed with best-fit decreasing. Chunks
    of equal length are placed in order of ``doc_id`` (nulls first) and ``piece``. Duplicate rows are placed
    separately. Input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.

    The broadcast plan has at most 4 * capacity patterns, each with fewer than sqrt(2 * capacity) lengths.
    """
    indexed_df = chunks_df.select(
        struct("*").alias("given"), monotonically_increasing_id().alias("row")
    )
    indexed_df = materialize(indexed_df, "pieces")
    keys_df = indexed_df.selectExpr(
        "row",
        "given.doc_id",
        "given.piece",
        "bigint(given.length) AS length",
        "1L AS pieces",
    )
    plan_df = create_local_dataframe(
        chunks_df.sparkSession,
        iter_placements(plan_bins(_count_by_length(keys_df, capacity))),
        _PLACEMENT_SCHEMA,
    )
    ranked_df = with_running_totals(
        keys_df, ["length"], ["doc_id", "piece", "row"], ["pieces"]
    )
    placements_df = ranked_df.join(broadcast(plan_df), "length").where(
        "pieces_before >= first_rank AND pieces_before < end_rank"
    )
    placements_df = placements_df.selectExpr(
        "row",
        "first_bin + (pieces_before - first_rank) div per_bin AS sequence_id",
        "first_offset + (pieces_before - first_rank) % per_bin * length AS offset",
    )
    input_columns = (
        col("given")[name].alias(name)
        for name in chunks_df.drop("sequence_id", "offset").columns
    )
    return indexed_df.join(placements_df, "row").select(
        *input_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, including the chunks' ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
