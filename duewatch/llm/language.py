"""Language identification by compression: a text compresses best with the dictionary of its own language."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from duewatch.errors import InputError
from duewatch.llm.runtime import (
    make_arrow_udf,
    select_id_and_text,
    repartition_if_small,
    materialize,
    sanitize_text,
)
from duewatch.llm.texts import struct_array

UNDETERMINED = "und"
MIN_MARGIN = 0.01
# Compress in small frames. Otherwise, matches within a long text would outweigh matches against the dictionary.
_FRAME_BYTES = 256
# The compressor skips match search near the end of a frame, so short texts need padding to be classified.
_PADDING = b" " * 12
# Match search stops 16 bytes early and can miss a word or two entirely. Longer padding leaves room to match the padding.
_FULL_PADDING = b" " * 24
_ZSTD_PARAMS = {
    "min_match": 4,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def fit_dictionaries(
    labelled_df: DataFrame,
    max_excerpts: int = 512,
    excerpt_chars: int = 512,
    max_model_bytes: int = 128 << 20,
) -> dict[str, bytes]:
    """Build one raw-content zstd dictionary per ``lang`` from at most ``max_excerpts`` sampled excerpts.

    Texts are hashed into ``max_excerpts`` buckets and the minimum hash in each is sampled, so duplicates count once
    and the sample is independent of row order. Rows with no language or no letters are ignored. The dictionaries are
    broadcast, so an ``InputError`` is raised if their total size would exceed ``max_model_bytes``.
    """
    text = col("text")
    text_hash = xxhash64("text")
    start = (
        pmod(
            xxhash64(text_hash), greatest(length(text) - excerpt_chars + 1, lit(1))
        ).cast("int")
        + 1
    )
    texts_df = labelled_df.select(
        col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    excerpts_df = texts_df.where(col("lang").isNotNull() & _has_letter(text)).select(
        "lang",
        text_hash.alias("draw"),
        substring(text, start, excerpt_chars).cast("binary").alias("excerpt"),
    )
    buckets = excerpts_df.groupBy(
        "lang", pmod("draw", lit(max_excerpts)).alias("place")
    )
    sample_df = materialize(
        buckets.agg(min_by("excerpt", "draw").alias("excerpt")), "excerpts"
    )
    if (
        size := sample_df.selectExpr("nvl(sum(length(excerpt)), 0)").first()[0]
    ) > max_model_bytes:
        raise InputError(
            f"The dictionaries would take {size} bytes. Take fewer excerpts or raise max_model_bytes."
        )
    by_language = defaultdict(list)
    for language, _, excerpt in sorted(sample_df.collect()):
        by_language[language].append(excerpt.lower())
    return {language: b" ".join(parts) for language, parts in by_language.items()}


def _compressed_sizes(
    dictionary: bytes, texts: list[bytes], padding: bytes = _PADDING
) -> list[int]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=1 << 18, **_ZSTD_PARAMS
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return [
        sum(
            len(compress(text[pos : pos + _FRAME_BYTES] + padding))
            for pos in range(0, len(text), _FRAME_BYTES)
        )
        for text in texts
    ]


def _classify(
    dictionaries: Mapping[str, bytes], min_margin: float, column: pa.Array
) -> pa.Array:
    texts = [text.lower() for text in column.cast(pa.large_binary()).to_pylist()]
    languages = sorted(dictionaries)
    best_idx = np.full(len(texts), len(languages))
    margin = np.zeros(len(texts))
    if languages:
        sizes = np.array(
            [_compressed_sizes(dictionaries[language], texts) for language in languages]
        )
        has_text = sizes[0] > 0
        if (
            len(languages) > 1
            and (
                tied_idx := np.flatnonzero(has_text & (sizes == sizes[0]).all(axis=0))
            ).size
        ):
            tied_texts = [texts[i] for i in tied_idx]
            sizes[:, tied_idx] = [
                _compressed_sizes(dictionaries[lang], tied_texts, _FULL_PADDING)
                for lang in languages
            ]
        sorted_sizes = np.sort(sizes[:, has_text], axis=0)
        best_idx[has_text] = sizes[:, has_text].argmin(axis=0)
        margin[has_text] = (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(languages) > 1 else 1
        )
    labels = pa.array([*languages, UNDETERMINED]).take(best_idx)
    return struct_array(
        lang_pred=labels,
        score=margin,
        rejected=(best_idx == len(languages)) | (margin < min_margin),
    )


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    broadcast_dicts = spark.sparkContext.broadcast(dict(dictionaries))
    return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    classify_udf = make_arrow_udf(
        spark,
        lambda texts: _classify(broadcast_dicts.value, min_margin, texts),
        return_type,
    )
    return classify_udf(
        when(_has_letter(sanitize_text()), sanitize_text()).otherwise("")
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row, based only on its full text.

    Each text is ASCII-lowercased and compressed with every dictionary. The language with the smallest output is
    predicted, with ties broken by name. The score is the fraction of bytes saved over the second-best language, or 1
    if there is only one language. Predictions scoring below ``min_margin`` are rejected.

    Texts with no letters, including null and empty texts, are labelled ``und``, score 0 and are rejected. The same
    applies to all texts if ``dictionaries`` is empty. Null and duplicate ids are passed through.
    """
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    return (
        repartition_if_small(select_id_and_text(docs))
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out rows that ``identify_languages`` rejects. Preserves all columns and requires no shuffle."""
    return docs.where(
        ~_predict_language(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )
