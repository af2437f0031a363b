"""Corpus preprocessing pipeline from raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the
last filter ``docs`` without modifying its rows and preserve any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from duewatch.llm.decontamination import drop_contaminated
from duewatch.llm.exact_copies import drop_exact_copies
from duewatch.llm.language import drop_unidentified
from duewatch.llm.near_copies import drop_near_copies
from duewatch.llm.queries import (
    train_language_dictionaries,
    build_packing_layout,
    read_table,
)
from duewatch.llm.runtime import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no clear compression-based language match.

    Language dictionaries are trained on the ``lang`` labels. Unlabeled rows are classified like any other row.
    If there is no usable training data, no language can be identified and the result is empty.
    """
    return drop_unidentified(docs, train_language_dictionaries(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_copies(docs)


def keep_one_per_near_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens. Null or empty text contributes only its end token."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_per_near_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
