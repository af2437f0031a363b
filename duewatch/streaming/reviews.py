"""Join the streams of bad reviews and late deliveries so that support can contact the affected customers.

Either side can arrive first and arbitrarily late, so join candidates can never be evicted. They are deduplicated
and persisted in a table, where each batch looks up only its own orders. The streaming query itself is stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duewatch.columns import DELIVERED_AT, LABEL
from duewatch.orders.labels import label_orders
from duewatch.sources.keyed_table import LayeredTable
from duewatch.sources.scratch import store, temporary_table
from duewatch.streaming.arrivals import Pace

_REVIEW_COLUMNS = ("order_id", "review_id", "review_score", "review_created_at")
_DELIVERY_COLUMNS = ("delivered_at", "dias_retraso")


def _build_match_candidates(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union late deliveries with 1- and 2-star reviews, filling each side's missing columns with nulls."""
    late_deliveries = (
        label_orders(orders)
        .where(f"{LABEL} = 1")
        .withColumnRenamed(DELIVERED_AT, "delivered_at")
    )
    bad_reviews = reviews.where(
        "review_score IN (1, 2) AND review_created_at IS NOT NULL"
    )
    return bad_reviews.select(*_REVIEW_COLUMNS).unionByName(
        late_deliveries.select("order_id", *_DELIVERY_COLUMNS), allowMissingColumns=True
    )


def _find_new_matches(
    candidates: DataFrame, batch_id: int, within_days: int
) -> DataFrame:
    """Return review-delivery pairs within the time window where at least one side was first seen in this batch."""
    late_deliveries = candidates.where("delivered_at IS NOT NULL").selectExpr(
        "order_id", *_DELIVERY_COLUMNS, "first_batch AS late_batch"
    )
    pairs = (
        candidates.where("delivered_at IS NULL")
        .drop(*_DELIVERY_COLUMNS)
        .join(late_deliveries, "order_id")
    )
    is_within_window = (
        f"abs(review_created_at - delivered_at) <= INTERVAL {within_days * 24} HOURS"
    )
    return pairs.where(
        f"{is_within_window} AND {batch_id} IN (first_batch, late_batch)"
    ).select(*_REVIEW_COLUMNS, *_DELIVERY_COLUMNS)


def start_late_bad_reviews(
    spark: SparkSession,
    orders_dir: str,
    reviews_dir: str,
    output_dir: str,
    progress_dir: str,
    pace: Pace = Pace(),
    within_days: int = 30,
) -> StreamingQuery:
    """Write each distinct bad review of a late order exactly once to ``late_bad_reviews``.

    The review must have been created at most ``within_days`` days before or after delivery. Each batch writes its
    own partition, which is overwritten on replay.
    """
    candidate_store = LayeredTable(
        spark, f"{progress_dir}/candidates", "order_id", pace.bucket_bytes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(
            batch_df.distinct().selectExpr("*", f"{batch_id}L AS first_batch")
        ) as incoming:
            combined = (
                incoming.unionByName(candidate_store.look_up(incoming))
                if candidate_store.current()
                else incoming
            )
            with temporary_table(
                combined.groupBy(batch_df.columns).agg(
                    F.min("first_batch").alias("first_batch")
                )
            ) as candidates:
                store(
                    _find_new_matches(candidates, batch_id, within_days),
                    f"{output_dir}/late_bad_reviews/batch={batch_id}",
                )
                candidate_store.append(candidates.where(f"first_batch = {batch_id}"))

    orders = pace.read(spark, "market_orders", orders_dir)
    reviews = pace.read(spark, "order_reviews", reviews_dir)
    return pace.for_each_batch(
        _build_match_candidates(orders, reviews), process_batch, progress_dir
    )


def read_late_bad_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all matches written by ``start_late_bad_reviews`` so far."""
    return spark.read.parquet(f"{output_dir}/late_bad_reviews").drop("batch")
