"""Product category reports: late rates and the impact of delays on review scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from duewatch.columns import CATEGORY, LABEL, MIN_ORDERS
from duewatch.functions.numbers import round_half_even
from duewatch.operators.ranking import ranked, top_n
from duewatch.reports.measures import measure_columns
from duewatch.sources.csv_files import write_ranked_csv

_DELAY_BAND_SQL = """
    CASE WHEN dias_retraso IS NULL THEN 'unresolved'
         WHEN dias_retraso <= 0 THEN 'on_time'
         WHEN dias_retraso <= 3 THEN 'late_1_3'
         WHEN dias_retraso <= 7 THEN 'late_4_7'
         ELSE 'late_8_plus' END
"""


def category_figures(master: DataFrame, min_orders: int = 1) -> DataFrame:
    """Compute the late rate, order count and mean review score of each category with at least ``min_orders`` orders."""
    stats = master.groupBy(CATEGORY).agg(
        *measure_columns("late_rate", "orders", "avg_review_score")
    )
    return stats.where(f"orders >= {min_orders}")


def most_often_late(
    master: DataFrame, limit: int = 10, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the categories with the highest late rate. Metrics are rounded for display only after ranking."""
    top_categories = top_n(
        category_figures(master, min_orders), ["-late_rate", CATEGORY], limit
    )
    return top_categories.withColumns(
        {
            "late_rate": round_half_even("late_rate", 4),
            "avg_review_score": round_half_even("avg_review_score", 2),
        }
    )


def lowest_rated(
    master: DataFrame, limit: int = 15, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the categories with the lowest mean review score."""
    # Round so that floating-point error, which depends on summation order, does not break ties between equal means.
    sort_keys = ["round(avg_review_score, 12)", CATEGORY]
    bottom_categories = top_n(category_figures(master, min_orders), sort_keys, limit)
    return bottom_categories.select(
        CATEGORY, "avg_review_score", "late_rate", "orders", "rank"
    )


def risk_ranking(master: DataFrame) -> DataFrame:
    """Rank all categories by late rate, regardless of order count. The rate column reuses the label column's name."""
    late_rates = master.groupBy(CATEGORY).agg(avg(LABEL).alias(LABEL))
    return ranked(late_rates, [f"-{LABEL}", CATEGORY])


def publish_risk_ranking(master: DataFrame, output_dir: str) -> DataFrame:
    """Write ``risk_ranking`` to ``category_risk.csv`` in rank order, and return it."""
    ranking = risk_ranking(master)
    write_ranked_csv(ranking, [CATEGORY, LABEL], f"{output_dir}/category_risk.csv")
    return ranking


def scores_by_delay_band(orders: DataFrame) -> DataFrame:
    """Compute the mean review score and the share of reviews of 2 stars or less, per category and delay band.

    ``orders`` must have the original review scores, null where missing: imputed values would flatten the trend.
    """
    return orders.groupBy(CATEGORY, expr(_DELAY_BAND_SQL).alias("delay_band")).agg(
        *measure_columns(
            "orders",
            reviewed_orders="count(review_score)",
            avg_review_score="avg(review_score)",
            bad_review_rate="avg(int(review_score <= 2))",
        )
    )
