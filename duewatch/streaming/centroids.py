"""Incrementally update postal centroids as geolocation points arrive, without rereading earlier points."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from duewatch.orders.geography import mean_centroids
from duewatch.sources.versions import SnapshotTable
from duewatch.streaming.arrivals import Pace


def live_centroids_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the snapshot table maintained by ``start_centroids``."""
    return SnapshotTable(spark, f"{output_dir}/postal_centroids")


def start_centroids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    progress_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Run the batch aggregation as a stream and publish the full lookup table after each micro-batch.

    The state holds two sums and three counts per postal prefix. Replays are idempotent: a replayed batch starts
    from the previous state and republishes the same table.
    """
    table = live_centroids_table(spark, output_dir)
    writer = mean_centroids(
        pace.read(spark, "geolocation", input_dir)
    ).writeStream.outputMode("complete")
    return pace.start(
        spark,
        writer.foreachBatch(lambda batch_df, _batch_id: table.write(batch_df)),
        progress_dir,
    )
