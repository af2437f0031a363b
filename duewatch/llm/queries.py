"""Queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Texts and token ids are reported as digests, which keeps the results small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from duewatch.llm.decontamination import find_contamination
from duewatch.llm.exact_copies import find_exact_copies
from duewatch.llm.language import fit_dictionaries, identify_languages
from duewatch.llm.likelihood import PieceModel, score_likelihood
from duewatch.llm.near_copies import find_near_copies
from duewatch.llm.packing import pack_chunks, tokenize_into_chunks
from duewatch.llm.quality import fit_quality_model, score_quality
from duewatch.llm.repeated_bytes import remove_repeated_bytes
from duewatch.llm.repeated_windows import remove_repeated_windows
from duewatch.llm.token_shards import write_token_shards
from duewatch.llm.tokens import DocumentTokenizer, resolve_vocabulary_path
from duewatch.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag the ids in one of ``n_folds`` hash-based folds as held out from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def _with_held_out(scores: DataFrame, n_folds: int) -> DataFrame:
    return scores.select("doc_id", held_out(n_folds), *scores.drop("doc_id").columns)


def train_language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Train language dictionaries on three quarters of the documents."""
    return fit_dictionaries(docs.where(~held_out(4)))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in sequences of 4,096 word-BPE tokens, replacing its token ids with a checksum."""
    tokenizer = DocumentTokenizer.load(
        docs.sparkSession, resolve_vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    return pack_chunks(
        tokenize_into_chunks(docs, tokenizer)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and report the confidence of the prediction."""
    docs = read_table(spark, data_dir, "documents")
    return _with_held_out(
        identify_languages(docs, train_language_dictionaries(docs)), 4
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and select the document to keep from each group."""
    duplicates = find_exact_copies(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into as few sequences as possible and return each document's placement."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates and select the document to keep from each cluster."""
    return find_near_copies(read_table(spark, data_dir, "documents")).drop("digest")


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once in the corpus and summarize the result per document."""
    cleaned = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("kept_sha256", sha2("kept_text", 256)).drop("kept_text")


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result per document."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the labels of three quarters of the ids."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(docs, fit_quality_model(docs, labels.where(~held_out(4))))
    return _with_held_out(scores, 4).withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword model adapted to six sevenths of the corpus."""
    model = PieceModel.load(spark, resolve_vocabulary_path("piece_bpe_32k.model"))
    return _with_held_out(
        score_likelihood(read_table(spark, data_dir, "documents"), model, ~held_out(7)),
        7,
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to scratch space as shuffled shards of byte-BPE token ids and list each slot's contents."""
    tokenizer = DocumentTokenizer.load(
        spark, resolve_vocabulary_path("byte_bpe_50k.json"), end_id=50256
    )
    docs = read_table(spark, data_dir, "documents")
    shards = write_token_shards(
        docs, tokenizer, new_scratch_path(spark, "token-shards"), key="epoch-0"
    )
    return shards.to_frame(spark).withColumn("ids_crc32", crc32("ids")).drop("ids")
