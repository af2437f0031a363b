"""Configure file stream sources and start streaming queries."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duewatch.session import STREAM_STATE_SETTINGS, settings
from duewatch.sources.schemas import SCHEMAS

# Serialize query startup so that one query does not read another's temporary overrides as session config.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. Without an ``interval``, the query processes available data and stops.

    Spark opens and commits every state partition in every batch, and fixes the partition count on first start.
    ``state_partitions`` sets that count independently of the shuffle partitions used by batch jobs. State is kept
    on disk unless the session configures its own state store provider.

    Lookup tables use buckets of about ``bucket_bytes``, and looking up a key reads at most one bucket.
    """

    files_per_batch: int = 1_000
    interval: str | None = None
    state_partitions: int | None = None
    bucket_bytes: int = 32 << 20

    def read(self, spark: SparkSession, table: str, input_dir: str) -> DataFrame:
        """Read the files in ``input_dir`` as a stream with the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            input_dir
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, progress_dir: str
    ) -> StreamingQuery:
        """Start a query or resume it from the checkpoint in ``progress_dir``. It retains its startup config."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with _start_lock:
            state_conf = {
                key: spark.conf.get(key, default)
                for key, default in STREAM_STATE_SETTINGS.items()
            }
            with settings(spark, state_conf | shuffle_conf):
                return (
                    writer.option("checkpointLocation", f"{progress_dir}/checkpoint")
                    .trigger(**trigger)
                    .start()
                )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        progress_dir: str,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        return self.start(
            stream_df.sparkSession,
            stream_df.writeStream.foreachBatch(process_batch),
            progress_dir,
        )
