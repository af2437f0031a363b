"""Aggregate reviews to one score per order and impute missing scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from duewatch.functions.expressions import alias_columns


def with_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's mean ``review_score`` and ``review_count``; ``score_imputed`` flags a missing score."""
    review_stats = reviews.groupBy("order_id").agg(
        *alias_columns(
            review_score="avg(review_score)", review_count="count(review_id)"
        )
    )
    return orders.join(review_stats, "order_id", "left").withColumns(
        {
            "review_count": expr("nvl(review_count, 0)"),
            "score_imputed": isnull("review_score"),
        }
    )


def compute_median_score(orders: DataFrame) -> DataFrame:
    """Return one row with the exact median of the non-imputed scores, weighting each order equally.

    Averages of a few star ratings have low cardinality, so the median is computed from their frequencies.
    """
    score_counts = orders.where("NOT score_imputed").groupBy("review_score").count()
    return score_counts.selectExpr(
        "percentile(review_score, 0.5, count) AS median_score"
    )


def impute_scores(orders: DataFrame, fill_value: Column) -> DataFrame:
    """Set ``review_score`` to ``fill_value`` for orders flagged as ``score_imputed``."""
    return orders.withColumn(
        "review_score",
        when(orders.score_imputed, fill_value).otherwise(orders.review_score),
    )
