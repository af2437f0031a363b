"""Near-duplicate clustering using weighted MinHash over TF-IDF word shingles.

1. Remove exact duplicates and compute each shingle's document frequency over the distinct texts.
2. Compute signatures by consistent weighted sampling and split them into LSH bands.
3. Verify candidate pairs that share a bucket using their exact weighted Jaccard similarity.
4. Form clusters from the connected components of the verified pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from duewatch.errors import InputError
from duewatch.llm.arrays import (
    KeyCounts,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
    rolling_hashes,
    window_starts,
)
from duewatch.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    ROW_OVERHEAD_BYTES,
    Blocks,
    process_messages,
    build_messages,
)
from duewatch.llm.bucket_links import (
    ROUNDING_TOLERANCE,
    SHARED_TERM_DTYPE,
    WEIGHTED_SET_SCHEMA,
    cluster_by_similarity,
)
from duewatch.llm.runtime import (
    select_id_and_text,
    deduplicate_by_digest,
    materialize,
    sanitize_text,
)
from duewatch.llm.texts import NON_WHITESPACE_TABLE, Texts, binary_array, list_array
from duewatch.llm.weighted_minhash import compute_band_keys, compute_signatures

# Each shingle record packs 48 bits of its hash with its count in the block. The hash's top bits select its partition.
_COUNT_BITS = 16


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Near-duplicate detection settings. The default bands have a 0.04% false negative rate at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_samples: int = 5
    seed: int = 0


class _Shingles:
    """The distinct shingles of each text in a block, sorted by hash, with their term frequencies."""

    def __init__(self, block: pa.Table, shingle_words: int):
        words = Texts.of(block["text"]).lowered().words(NON_WHITESPACE_TABLE)
        word_counts = np.diff(words.bounds)
        offsets = sizes_to_offsets(np.maximum(word_counts, shingle_words))
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
        terms = rolling_hashes(padded_hashes, shingle_words)[
            window_starts(offsets, shingle_words)
        ]
        order = stable_argsort(terms)
        text_ids = np.repeat(
            np.arange(len(block), dtype=np.int32), np.diff(offsets) - shingle_words + 1
        )[order]
        terms = terms[order]
        entry_offsets = run_offsets(terms, text_ids)
        self.terms = terms[entry_offsets[:-1]]
        self.texts = text_ids[entry_offsets[:-1]]
        self.counts = np.diff(entry_offsets)
        self.term_bounds = run_offsets(self.terms)


def _emit_shingle_counts(
    block: pa.Table, rule: NearDuplicateConfig, owners: int
) -> pa.Table:
    shingles = _Shingles(block, rule.shingle_words)
    terms = shingles.terms[shingles.term_bounds[:-1]]
    doc_counts = np.diff(shingles.term_bounds).view(np.uint64)
    return build_messages(
        block, (terms >> 32) * owners >> 32, terms << _COUNT_BITS | doc_counts
    )


def _sum_document_frequencies(records: np.ndarray, _senders: np.ndarray) -> np.ndarray:
    terms = KeyCounts(records >> _COUNT_BITS)
    return terms.per_key(terms.sums(records % (1 << _COUNT_BITS)))


def _compute_block_signatures(
    block: pa.Table, frequencies: np.ndarray, rule: NearDuplicateConfig, n_texts: int
) -> pa.Table:
    """Compute signatures for near-duplicate candidates, retaining the shingles they share with other texts.

    A text's similarity to any other is bounded above by the fraction of its weight that is on shared shingles.
    """
    shingles = _Shingles(block, rule.shingle_words)
    frequencies = np.repeat(frequencies, np.diff(shingles.term_bounds))
    idf = 2 * np.log1p(n_texts) - np.log(frequencies, dtype=np.float64)
    weights = ((1 + np.log(shingles.counts)) * idf).astype(np.float32)
    is_shared = frequencies > 1
    total_weight, shared_weight = (
        np.bincount(shingles.texts, w, len(block))
        for w in (weights, weights * is_shared)
    )
    is_candidate = shared_weight >= (rule.threshold - ROUNDING_TOLERANCE) * total_weight

    entry_idx = np.flatnonzero(is_candidate[shingles.texts])
    entry_idx = entry_idx[stable_argsort(shingles.texts[entry_idx])]
    terms, weights, offsets = (
        shingles.terms[entry_idx],
        weights[entry_idx],
        run_offsets(shingles.texts[entry_idx]),
    )
    buckets = compute_band_keys(
        compute_signatures(
            terms, weights, offsets, rule.bands * rule.band_samples, rule.seed
        ),
        rule.bands,
    )
    is_shared = is_shared[entry_idx]
    shared_terms = np.rec.fromarrays(
        [terms, weights, frequencies[entry_idx]], dtype=SHARED_TERM_DTYPE
    )[is_shared]
    return pa.table(
        {
            "node": block["row"].filter(is_candidate),
            "total": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "buckets": list_array(
                buckets.ravel(), np.arange(len(offsets)) * rule.bands
            ),
            "terms": binary_array(shared_terms, sizes_to_offsets(is_shared)[offsets]),
        }
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def find_near_copies(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and the text's SHA-256 ``digest`` for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle that occurs c times in a text and in d of the
    n distinct texts has weight (1 + ln c) * (ln(n + 1) + ln((n + 1) / d)). The smoothing term keeps the most common
    shingle at half the weight of the rarest. With less smoothing, a large cluster of near-duplicates would drive its
    own shingle weights towards zero and go undetected. Texts are linked if their weighted Jaccard similarity meets the
    threshold, and each connected component is a cluster. ``class_id`` is the cluster's smallest id, and exactly one
    row with that id is marked ``kept``.

    A text shorter than a shingle is treated as one shingle, so null, empty and blank texts form one cluster. Repeated
    rows are ordinary duplicates. A null id is kept only if its cluster has no other id; ``class_id`` is then null.
    """
    if block_bytes // ROW_OVERHEAD_BYTES >= 1 << _COUNT_BITS:
        raise InputError(
            f"block_bytes must be less than {ROW_OVERHEAD_BYTES << _COUNT_BITS}."
        )
    texts_df = select_id_and_text(docs).withColumn("digest", _text_digest())
    blocks = Blocks.store(texts_df.select("digest", "text").distinct(), block_bytes)
    shingle_counts_df = blocks.map(
        partial(_emit_shingle_counts, rule=rule, owners=blocks.owners(block_bytes)),
        MESSAGE_SCHEMA,
    )
    frequencies_df = process_messages(
        shingle_counts_df, np.uint64, _sum_document_frequencies, np.float32
    )
    signatures_df = blocks.map_answered(
        [frequencies_df],
        partial(_compute_block_signatures, rule=rule, n_texts=blocks.n_rows),
        WEIGHTED_SET_SCHEMA,
    )
    components_df = cluster_by_similarity(
        materialize(signatures_df, "signatures"), rule.threshold
    )

    clusters_df = blocks.rows.selectExpr("digest", "row AS node").join(
        components_df, "node", "left"
    )
    members_df = texts_df.drop("text").join(
        clusters_df.selectExpr("digest", "nvl(class, node) AS class"), "digest"
    )
    members_df = materialize(
        members_df.withColumn("row", monotonically_increasing_id()), "classes"
    )
    first_member = F.min(struct(isnull("doc_id"), "doc_id", "digest", "row")).alias(
        "first"
    )
    representatives_df = materialize(
        members_df.groupBy("class").agg(first_member, count("*").alias("class_size")),
        "class-heads",
    )
    return members_df.join(representatives_df, "class").selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "row = first.row AS kept",
        "digest",
    )


def drop_near_copies(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate to the one row per cluster that ``find_near_copies`` marks ``kept``, preserving all columns."""
    return deduplicate_by_digest(
        docs, find_near_copies(docs, rule).where("kept"), _text_digest()
    )
