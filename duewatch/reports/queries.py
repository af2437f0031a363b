"""Report entry points that read a directory of raw tables. Each builds only the master columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.columns import (
    APPROVED_AT,
    CATEGORICAL_FEATURES,
    CATEGORY,
    DELIVERED_AT,
    LABEL,
    MIN_ORDERS,
    ORDER_DATES,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    ROUTE,
    SHIPPED_AT,
)
from duewatch.orders.master import (
    join_order_facts,
    build_master_columns,
    materialize_master_columns,
)
from duewatch.reports import (
    buyers,
    categories,
    effects,
    forecast,
    fulfilment,
    overview,
    routes,
    sellers,
    states,
)
from duewatch.sources.scratch import new_scratch_path, store
from duewatch.sources.tables import Tables


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance as the counts and proportions of late and on-time orders."""
    return overview.label_balance(build_master_columns(spark, data_dir, LABEL))


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rate and mean review score for every combination of states, category and payment type."""
    master = build_master_columns(
        spark, data_dir, *CATEGORICAL_FEATURES, LABEL, "review_score"
    )
    return overview.late_rate_cube(master)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-category late rate, order count and mean review score used by both top-N reports."""
    return categories.category_figures(
        build_master_columns(spark, data_dir, CATEGORY, LABEL, "review_score")
    )


def top_risk_categories(
    spark: SparkSession, data_dir: str, limit: int = 10, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the categories with the highest late rate, among those with at least ``min_orders`` orders."""
    master = build_master_columns(spark, data_dir, CATEGORY, LABEL, "review_score")
    return categories.most_often_late(master, limit, min_orders)


def lowest_rated_categories(
    spark: SparkSession, data_dir: str, limit: int = 15, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the categories with the lowest review scores, among those with at least ``min_orders`` orders."""
    return categories.lowest_rated(
        build_master_columns(spark, data_dir, CATEGORY, LABEL, "review_score"),
        limit,
        min_orders,
    )


def category_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """All categories by late rate, also written to ``category_risk.csv``."""
    master = build_master_columns(spark, data_dir, CATEGORY, LABEL)
    return categories.publish_risk_ranking(
        master, output_dir or new_scratch_path(spark, "category-risk")
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by category and delay band."""
    return categories.scores_by_delay_band(
        join_order_facts(Tables(spark, data_dir), [CATEGORY, "review_score"])
    )


def state_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by late rate."""
    return states.late_rate_ranking(
        build_master_columns(spark, data_dir, "customer_state", LABEL)
    )


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly late rate alongside the prior-month and prior-year rates."""
    master = build_master_columns(
        spark, data_dir, "customer_state", PURCHASED_AT, "dias_retraso", LABEL
    )
    return states.monthly_trend(master)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per state and day."""
    master = build_master_columns(
        spark, data_dir, "customer_state", "order_status", *ORDER_DATES
    )
    return states.daily_backlog(master)


def route_delay_ranking(
    spark: SparkSession, data_dir: str, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Rank state-to-state routes by late rate."""
    return routes.late_rate_ranking(
        build_master_columns(spark, data_dir, *ROUTE, "dias_retraso", LABEL), min_orders
    )


def route_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's rolling four-week late rate to identify deteriorating routes."""
    return routes.rolling_late_rate(
        build_master_columns(spark, data_dir, *ROUTE, ESTIMATED_DELIVERY, LABEL)
    )


def delivery_promise_by_route(
    spark: SparkSession, data_dir: str, percent: int = 95, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Suggest a lead time in days for each route so that ``percent`` percent of orders arrive on time."""
    return routes.suggested_promises(
        build_master_columns(spark, data_dir, *ROUTE, *ORDER_DATES, LABEL),
        percent,
        min_orders,
    )


def revised_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate each open order's delivery date given its elapsed time, and identify customers to notify."""
    master = materialize_master_columns(
        spark, data_dir, "order_id", "customer_id", "order_status", *ROUTE, *ORDER_DATES
    )
    return forecast.revised_dates(master)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's actual and route-adjusted lateness, handling time and review score."""
    master = build_master_columns(
        spark,
        data_dir,
        "seller_id",
        *ROUTE,
        APPROVED_AT,
        SHIPPED_AT,
        LABEL,
        "review_score",
    )
    return sellers.scorecard(master)


def worst_sellers_by_state(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the sellers involved in the most late orders in each customer state."""
    master = build_master_columns(spark, data_dir, "order_id", "customer_state", LABEL)
    return sellers.rank_worst_sellers_by_state(
        master, Tables(spark, data_dir)["order_items"], limit
    )


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller's point-in-time delivery history for each order, as of its purchase timestamp."""
    master = build_master_columns(
        spark, data_dir, "order_id", "seller_id", PURCHASED_AT, DELIVERED_AT, LABEL
    )
    return sellers.record_at_purchase(master)


def seller_destination_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate seller and destination effects on delivery days, each controlling for the other."""
    master = build_master_columns(
        spark,
        data_dir,
        "seller_id",
        "customer_zip_code_prefix",
        PURCHASED_AT,
        DELIVERED_AT,
    )
    return effects.fit_effects(master).publish(
        output_dir or new_scratch_path(spark, "effects")
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the approval, handling and transit durations of late and other orders, by seller state."""
    return fulfilment.stage_times(
        build_master_columns(spark, data_dir, "seller_state", *ORDER_DATES, LABEL)
    )


def review_undelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders with no delivery date as closed, overdue, not yet overdue or incomplete records."""
    master = materialize_master_columns(
        spark,
        data_dir,
        "order_id",
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY,
    )
    return fulfilment.undelivered_orders(master)


def repurchase_after_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repurchase rates by whether the buyer's first order was late."""
    master = materialize_master_columns(
        spark, data_dir, "order_id", "customer_unique_id", PURCHASED_AT, LABEL
    )
    return buyers.return_rates(master)


def approx_late_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers and late buyers per state from quarterly sketches written to ``buyer_sketches``."""
    master = build_master_columns(
        spark, data_dir, "customer_state", "customer_unique_id", PURCHASED_AT, LABEL
    )
    target_dir = output_dir or new_scratch_path(spark, "late-buyers")
    return buyers.estimate_buyers(
        store(buyers.buyer_sketches(master), f"{target_dir}/buyer_sketches")
    )
