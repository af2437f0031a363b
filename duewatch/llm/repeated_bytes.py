"""Removing byte strings that an earlier document already holds, by merging Burrows-Wheeler transforms.

1. Passages that may repeat are routed to merge groups such that equal strings meet. Copies are indexed once.
2. A group's passages are dealt to shards, and each shard's suffixes are sorted once, into its transform.
3. Only the transforms, which compress well, are shuffled. Refining their interleave gives the intervals of suffixes
   with a long common prefix, and with them the first document of every repeated string.
4. Each block cuts what an earlier document holds.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sha2, unhex

from duewatch.errors import InputError
from duewatch.llm.arrays import (
    sizes_to_offsets,
    spans_to_mask,
    find_group_ids,
    merge_spans,
    run_offsets,
    window_starts,
)
from duewatch.llm.blocks import Blocks
from duewatch.llm.bwt import ShardTransforms, transform
from duewatch.llm.passage_routing import HOT_KEY_THRESHOLD, route_passages
from duewatch.llm.runtime import select_id_and_text, repartition_if_small, materialize
from duewatch.llm.texts import Texts, binary_array, list_array, struct_array

MIN_BYTES = 50
_SHARDS_PER_GROUP = 4
_SHARD_SCHEMA = "merge_group long, transform binary, passages array<struct<digest: binary, first_doc: long, size: long>>"
_FIRST_DOC_SCHEMA = "digest binary, first_byte long, end_byte long, first_doc long"


def _build_shard_bwt(passages: pa.Table) -> pa.Table:
    texts = Texts.of(passages["passage"])
    columns = {
        name: passages[name].combine_chunks() for name in ("digest", "first_doc")
    }
    metadata = list_array(
        struct_array(**columns, size=np.diff(texts.bounds)), np.array([0, len(texts)])
    )
    compressed_bwt = zstandard.compress(transform(texts), level=1)
    return pa.table(
        {
            "merge_group": passages["merge_group"][:1],
            "transform": [compressed_bwt],
            "passages": metadata,
        }
    )


def _merge_group(min_bytes: int, shards: pa.Table) -> pa.Table:
    """Merge a group's BWTs and return each passage's runs of consecutive windows with the same earliest document."""
    bwts = map(zstandard.decompress, shards["transform"].to_pylist())
    merged = ShardTransforms([np.frombuffer(bwt, np.uint8) for bwt in bwts])
    passages = shards["passages"].combine_chunks().flatten()
    sizes = passages.field("size").to_numpy()
    offsets = sizes_to_offsets(sizes)
    first_doc = np.repeat(passages.field("first_doc").to_numpy(), sizes)

    bwt_rows, is_interval_start = merged.repeated_intervals(min_bytes)
    positions = merged.positions(offsets)[bwt_rows]
    first_doc[positions] = np.minimum.reduceat(
        first_doc[positions], np.flatnonzero(is_interval_start)
    )[np.cumsum(is_interval_start) - 1]

    windows = window_starts(offsets, min_bytes)
    runs = run_offsets(first_doc[windows], windows - np.arange(len(windows)))
    first_window = windows[runs[:-1]]
    last_window = windows[runs[1:] - 1]
    passage_ids = find_group_ids(offsets, first_window)
    spans = {
        "first_byte": first_window - offsets[passage_ids],
        "end_byte": last_window + min_bytes - offsets[passage_ids],
    }
    return pa.table(
        {
            "digest": passages.field("digest").take(passage_ids),
            **spans,
            "first_doc": first_doc[first_window],
        }
    )


def _remove_block_spans(block: pa.Table, cuts: pa.Table) -> pa.Table:
    texts = Texts.of(block["text"])
    starts, ends = merge_spans(
        cuts["start"].to_numpy(), cuts["end"].to_numpy(), texts.bounds
    )
    span_offsets = np.searchsorted(starts, texts.bounds)
    text_starts = texts.bounds[find_group_ids(texts.bounds, starts)]
    spans = list_array(
        struct_array(start=starts - text_starts, end=ends - text_starts), span_offsets
    )
    retained_offsets = texts.bounds - sizes_to_offsets(ends - starts)[span_offsets]
    retained_bytes = binary_array(
        texts.data[~spans_to_mask(starts, ends, len(texts.data))], retained_offsets
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": spans,
            "kept": retained_bytes,
        }
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = 2 << 20,
    group_bytes: int = 1 << 19,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of each row's UTF-8 text. Spans are
    maximal and may split a multi-byte character, so ``kept`` is binary. Nothing is removed from texts that are null,
    empty or shorter than ``min_bytes``. Rows with the same id are not deduplicated against each other, and rows with
    a null id are passed through without affecting other rows.

    The other parameters only affect performance: ``block_bytes`` and ``group_bytes`` set the amount of text per block
    and per merge group, and ``crowd`` is the hot key occurrence count above which a passage is routed window by window.
    """
    if min_bytes < 2:
        raise InputError("min_bytes must be 2 or more.")
    blocks = Blocks.store(repartition_if_small(select_id_and_text(docs)), block_bytes)
    passages = route_passages(blocks, min_bytes, block_bytes, crowd).where(
        "doc_id IS NOT NULL"
    )
    passages = materialize(
        passages.withColumn("digest", unhex(sha2("passage", 256)).substr(1, 16)),
        "passages",
    )
    n_groups = (
        passages.selectExpr("nvl(sum(length(passage)), 0)").first()[0] // group_bytes
        + 1
    )

    unique_passages = passages.groupBy("digest", "home", "passage").agg(
        F.min("doc_id").alias("first_doc")
    )
    sharded_passages = unique_passages.withColumns(
        {
            "merge_group": col("home") % n_groups,
            "shard": pmod(F.hash("first_doc"), lit(_SHARDS_PER_GROUP)),
        }
    )
    shards = sharded_passages.groupBy("merge_group", "shard").applyInArrow(
        _build_shard_bwt, _SHARD_SCHEMA
    )
    first_docs = shards.groupBy("merge_group").applyInArrow(
        lambda group: _merge_group(min_bytes, group), _FIRST_DOC_SCHEMA
    )

    duplicate_spans = passages.join(first_docs, "digest").where("first_doc < doc_id")
    duplicate_spans = materialize(
        duplicate_spans.selectExpr(
            "block", "start + first_byte AS start", "start + end_byte AS end"
        ),
        "cuts",
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return blocks.map_with(duplicate_spans, _remove_block_spans, output_schema)
