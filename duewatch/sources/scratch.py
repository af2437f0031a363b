"""Scratch space on shared storage for intermediate results that are read more than once.

The files are independent of any executor, so intermediate results survive executor loss.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from duewatch.errors import InputError
from duewatch.functions.expressions import alias_columns
from duewatch.sources.files import ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()


def _get_fallback_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if sc.master.partition("[")[0] == "local" or not warehouse_dir.startswith("file:"):
        return warehouse_dir
    raise InputError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can read and write."
    )


def get_run_folder(spark: SparkSession) -> str:
    """This application's own folder inside ``spark.checkpoint.dir``, removed when the application ends.

    Without the setting it lies in the warehouse, unless that is a local folder of one machine in a cluster.
    """
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _run_folders_lock:
        if key not in _run_folders:
            folder = ManagedFolder(
                spark,
                f"{checkpoint_dir or _get_fallback_folder(spark)}/duewatch-{uuid.uuid4().hex}",
            )
            folder.remove_at_exit()
            _run_folders[key] = folder.location
        return _run_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the run's scratch folder."""
    return f"{get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def store(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite ``location`` with ``rows`` as Parquet and return a DataFrame that reads the written files."""
    rows.write.parquet(location, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so it only broadcasts small results.
    """
    return store(rows, new_scratch_path(rows.sparkSession, prefix))


def materialize_with_totals(
    rows: DataFrame, prefix: str, **aggregates: str
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and return the result with a Row of global aggregates."""
    materialized_df = materialize(rows, prefix)
    return materialized_df, materialized_df.agg(*alias_columns(**aggregates)).first()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on block exit, so long-running streams do not accumulate scratch files."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, "batch"))
    try:
        yield store(rows, f"{folder.location}/rows")
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. They must be deterministic, since lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
