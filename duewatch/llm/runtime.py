"""Shared Spark utilities for the corpus operators, including input normalization and materialization."""

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from duewatch.session import settings
from duewatch.sources.files import StoredPath
from duewatch.sources.scratch import new_scratch_path

# Shuffle files are not needed after materialization, so delete them immediately instead of waiting for the next GC.
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_shipped_app_ids: set[str] = set()


def sanitize_text(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8 with nulls replaced by empty strings, as all operators expect."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since it may be a single Parquet row group. Large inputs are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(n_cores)
        if estimated_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def materialize(df: DataFrame, step_name: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, step_name)
    with settings(spark, MATERIALIZE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, even if it is not installed on the executors."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = StoredPath(
            spark,
            f"{new_scratch_path(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.uri())
    _shipped_app_ids.add(sc.applicationId)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument. Only the argument columns leave the JVM.

    Marking it nondeterministic prevents Spark from duplicating it into filters, which would run it in a second worker.
    """
    ship_package(spark)
    return arrow_udf(lambda *columns: func(*columns), return_type).asNondeterministic()


def deduplicate_by_digest(
    docs: DataFrame, canonical_docs: DataFrame, digest: Column
) -> DataFrame:
    """Return the rows of ``docs`` that match ``canonical_docs`` on ``doc_id`` and ``digest``, preserving all columns.

    If several rows share a join key, keep the one with the lowest hash of its atomic, non-variant columns.
    """
    fields = docs.schema.fields
    atomic_columns = [
        f.name
        for f in fields
        if isinstance(f.dataType, AtomicType)
        and not isinstance(f.dataType, VariantType)
    ]

    def build_join_key(text_digest: Column) -> Column:
        return concat(
            text_digest, concat_ws("", col("doc_id").cast("long")).cast("binary")
        ).alias("key")

    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(
            xxhash64(*(col("row")[name] for name in atomic_columns))
        )
    )
    keyed_docs = docs.select(struct("*").alias("row"), build_join_key(digest))
    deduplicated = keyed_docs.withColumn("place", row_number).where("place = 1")
    return deduplicated.join(
        canonical_docs.select(build_join_key(col("digest"))), "key", "left_semi"
    ).select("row.*")
