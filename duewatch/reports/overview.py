"""Marketplace-wide reports: label balance and the late rate cube."""

from pyspark.sql import DataFrame

from duewatch.columns import CATEGORICAL_FEATURES, ROUTE, UNKNOWN
from duewatch.functions.expressions import alias_columns
from duewatch.reports.measures import measure_columns

ANY_VALUE = "*"


def label_balance(master: DataFrame) -> DataFrame:
    """Return a single row with the counts and proportions of late and on-time orders."""
    return master.agg(
        *measure_columns(
            "orders",
            late_count="count_if(entrego_tarde = 1)",
            on_time_count="count_if(entrego_tarde = 0)",
            late_rate="avg(entrego_tarde)",
            on_time_rate="avg(1 - entrego_tarde)",
        )
    )


def late_rate_cube(master: DataFrame) -> DataFrame:
    """Build a cube of late rate and review score by seller state, customer state, category and payment type.

    Rolled-up dimensions show ``*``. ``rolled_up`` is the grouping ID bitmask, from 8 for ``seller_state`` down
    to 1 for ``payment_type``. The cube expands each input row into 16, so orders are pre-aggregated.
    """
    pre_aggregated = (
        master.fillna(UNKNOWN, list(ROUTE))
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(
            *measure_columns(
                "orders",
                "late_orders",
                score_sum="sum(review_score)",
                scored="count(review_score)",
            )
        )
    )
    cube = pre_aggregated.cube(*CATEGORICAL_FEATURES).agg(
        *alias_columns(
            rolled_up="int(grouping_id())",
            orders="sum(orders)",
            late_orders="sum(late_orders)",
            avg_review_score="try_divide(sum(score_sum), sum(scored))",
        )
    )
    return cube.fillna(ANY_VALUE, list(CATEGORICAL_FEATURES)).selectExpr(
        "rolled_up",
        *CATEGORICAL_FEATURES,
        "orders",
        "late_orders",
        "late_orders / orders AS late_rate",
        "avg_review_score",
    )
