"""Detect benchmark contamination in training text, using one FM-index per corpus shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. The corpus is never
shuffled for a benchmark of typical size: each task indexes its texts shard by shard and searches them for the n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    length,
    lit,
    sha2,
    struct,
    substring,
    transform,
    zip_with,
)

from duewatch.llm.arrays import (
    KeyCounts,
    sizes_to_offsets,
    find_group_ids,
    merge_spans,
    concat_ranges,
)
from duewatch.llm.fm_index import FmIndex
from duewatch.llm.runtime import (
    make_arrow_udf,
    repartition_if_small,
    materialize,
    sanitize_text,
)
from duewatch.llm.texts import (
    ALPHANUMERIC_TABLE,
    Texts,
    Words,
    list_array,
    slices_by_size,
    struct_array,
)

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BENCHMARK_CHUNK_BYTES = 16 << 20
_SHARD_BYTES = 2 << 20
_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_MATCHES_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"


@dataclass(frozen=True)
class _Phrases:
    """The n-grams of a chunk of benchmark items, stored as ranges over their word ids."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], ngram_size: int) -> "_Phrases":
        words = (
            Texts.of(pa.array([text for _, text in items], pa.binary()))
            .lowered()
            .words(ALPHANUMERIC_TABLE)
        )
        word_ids, vocabulary = words.numbered()
        word_counts = np.diff(words.bounds)
        sizes = np.minimum(word_counts, ngram_size)
        ngram_counts = np.where(word_counts > 0, word_counts - sizes + 1, 0)
        item_indices = np.repeat(np.arange(len(items)), ngram_counts)
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        return cls(
            item_ids,
            vocabulary,
            word_ids,
            item_indices,
            concat_ranges(words.bounds[:-1], ngram_counts),
            sizes[item_indices],
        )


def _iter_benchmark_chunks(
    benchmark_df: DataFrame, ngram_size: int, part_bytes: int
) -> Iterator[tuple[_Phrases, bool]]:
    """Yield ``(ngrams, is_last)`` per benchmark chunk. A chunk holds at most ``part_bytes``, or one oversized item."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text().cast("binary")
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_bytes = len(item_id or "") + len(text) + 1
        if chunk and chunk_bytes + item_bytes > part_bytes:
            yield _Phrases.of(chunk, ngram_size), False
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += item_bytes
    yield _Phrases.of(chunk, ngram_size), True


def _find_ngram_matches(
    words: Words, ngrams: _Phrases
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the start and length in words of every n-gram match, and the ids of the items matched in each text."""
    word_ids, vocabulary = words.numbered()
    index = FmIndex(word_ids, words.bounds)
    query_word_ids = (
        pc.index_in(ngrams.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[ngrams.words]
    )
    low, high = index.search(query_word_ids, ngrams.starts, ngrams.sizes)
    matched = np.flatnonzero(low < high)

    # Identical n-grams map to the same index rows, so deduplicate them and locate each only once.
    ngram_groups = KeyCounts(
        low[matched] * (ngrams.sizes.max(initial=0) + 1) + ngrams.sizes[matched]
    )
    distinct = matched[ngram_groups.first]
    counts = (high - low)[distinct]
    starts = index.locate(concat_ranges(low[distinct], counts))
    ngram_ids = np.repeat(distinct, counts)

    def select_distinct(table: pa.Table, *columns: str) -> pa.Table:
        return table.group_by(columns, use_threads=False).aggregate([])

    text_ngrams = select_distinct(
        pa.table({"phrase": ngram_ids, "text": find_group_ids(words.bounds, starts)}),
        "phrase",
        "text",
    )
    item_ngrams = pa.table(
        {"phrase": ngram_groups.per_key(distinct), "item": ngrams.items[matched]}
    )
    pairs = text_ngrams.join(
        select_distinct(item_ngrams, "phrase", "item"), "phrase", use_threads=False
    )
    pairs = select_distinct(pairs, "text", "item").sort_by("text")
    offsets = np.searchsorted(pairs["text"].to_numpy(), np.arange(len(words.bounds)))
    return (
        starts,
        ngrams.sizes[ngram_ids],
        list_array(ngrams.item_ids.take(pairs["item"].to_numpy()), offsets),
    )


def _scan_shard(column: pa.Array, prior_spans: pa.Array, ngrams: _Phrases) -> pa.Array:
    texts = Texts.of(column).lowered()
    words = texts.words(ALPHANUMERIC_TABLE)
    starts, sizes, item_ids = _find_ngram_matches(words, ngrams)

    prior_flat = prior_spans.flatten()
    prior_counts = prior_spans.value_lengths().fill_null(0).to_numpy()
    starts = np.append(
        starts,
        np.repeat(words.bounds[:-1], prior_counts)
        + prior_flat.field("first_word").to_numpy(),
    )
    starts, ends = merge_spans(
        starts,
        starts + np.append(sizes, prior_flat.field("n_words").to_numpy()),
        words.bounds,
    )

    text_ids = find_group_ids(words.bounds, starts)
    offsets = np.searchsorted(starts, words.bounds)
    spans = struct_array(
        first_word=starts - words.bounds[text_ids],
        n_words=ends - starts,
        start=words.starts[starts] - texts.bounds[text_ids],
        end=words.ends[ends - 1] - texts.bounds[text_ids],
    )
    n_hit = np.diff(sizes_to_offsets(ends - starts)[offsets])
    return struct_array(
        n_words=np.diff(words.bounds),
        n_hit=n_hit,
        item_ids=item_ids,
        spans=list_array(spans, offsets),
    )


def _build_matches_column(
    spark: SparkSession, ngrams_bc: Broadcast, prior_spans: Column
) -> Column:
    def scan_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        shards = slices_by_size(texts, _SHARD_BYTES)
        return pa.concat_arrays(
            [
                _scan_shard(texts[shard], spans[shard], ngrams_bc.value)
                for shard in shards
            ]
        )

    return make_arrow_udf(spark, scan_batch, _MATCHES_SCHEMA)(
        sanitize_text("row.text"), prior_spans
    ).alias("found")


def _scan_documents(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int,
    threshold_percent: float,
    part_bytes: int,
) -> DataFrame:
    """Return each input ``row`` as a struct with its matches, materializing those of all chunks but the last."""
    spark = docs.sparkSession
    rows_df = repartition_if_small(docs).select(struct("*").alias("row"))
    digest = sha2(sanitize_text("row.text"), 256).alias("digest")
    prior_spans = lit(None).cast(_SPANS_SCHEMA)
    prior_item_ids = array()
    matches_df = None
    for chunk, is_last in _iter_benchmark_chunks(benchmark_df, ngram_size, part_bytes):
        ngrams_bc = spark.sparkContext.broadcast(chunk)
        if not is_last:
            chunk_matches_df = materialize(
                rows_df.select(
                    digest, _build_matches_column(spark, ngrams_bc, prior_spans)
                ),
                "benchmark-hits",
            )
            chunk_matches_df = chunk_matches_df.where("found.n_hit > 0").dropDuplicates(
                ["digest"]
            )
            matches_df = (
                chunk_matches_df
                if matches_df is None
                else matches_df.unionByName(chunk_matches_df)
            )
            ngrams_bc.destroy()
    if matches_df is not None:
        agg_exprs = (
            flatten(collect_list(f"found.{name}")).alias(name)
            for name in ("spans", "item_ids")
        )
        prior_matches_df = materialize(
            matches_df.groupBy("digest").agg(*agg_exprs), "benchmark-hits"
        )
        rows_df = rows_df.select("row", digest).join(prior_matches_df, "digest", "left")
        prior_spans = col("spans")
        prior_item_ids = coalesce("item_ids", prior_item_ids)
    return rows_df.select(
        "*", _build_matches_column(spark, ngrams_bc, prior_spans)
    ).select(
        "row",
        "found.n_words",
        "found.n_hit",
        array_sort(array_compact(array_union("found.item_ids", prior_item_ids))).alias(
            "item_ids"
        ),
        "found.spans",
        expr(
            f"found.n_hit > 0 AND 100 * found.n_hit >= {threshold_percent} * found.n_words"
        ).alias("contaminated"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_unmatched_segments(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], length(data).cast("long"))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(
        flatten(transform(array(text.cast("binary")), extract_unmatched_segments)), ""
    )


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans``, ``contaminated`` and ``clean_text`` per row.

    An n-gram is ``ngram_size`` consecutive words of a benchmark item, or all words of a shorter item. A word matches
    if it lies inside any occurrence of an n-gram. A text is contaminated if it has a match and at least
    ``threshold_percent`` of its words match. ``spans`` are the maximal runs of matched words with their UTF-8 byte
    ranges, and ``clean_text`` is the text with them removed. ``item_ids`` are the distinct ids of the matched items,
    sorted as strings.

    Null and empty texts have no words, in either table. An item with a null id still matches but is not listed, and
    items that share an id are listed once. Null and duplicate document ids are passed through. At most ``part_bytes``
    of the benchmark are broadcast at a time; a larger one takes one corpus scan per chunk, with identical results.
    """
    scanned_df = _scan_documents(
        docs.select("doc_id", "text"),
        benchmark_df,
        ngram_size,
        threshold_percent,
        part_bytes,
    )
    clean_text = _remove_spans(sanitize_text("row.text"), col("spans")).alias(
        "clean_text"
    )
    return scanned_df.select(
        col("row.doc_id").cast("long").alias("doc_id"),
        *scanned_df.columns[1:],
        clean_text,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, returning the rest unchanged with all their columns."""
    return (
        _scan_documents(docs, benchmark_df, ngram_size, threshold_percent, part_bytes)
        .where("NOT contaminated")
        .select("row.*")
    )
