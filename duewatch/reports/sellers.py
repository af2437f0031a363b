"""Seller reports: scorecards, late-order rankings and point-in-time delivery history."""

from pyspark.sql import DataFrame

from duewatch.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    LABEL,
    PURCHASED_AT,
    ROUTE,
    SHIPPED_AT,
)
from duewatch.functions.dates import hours_between
from duewatch.functions.expressions import alias_columns
from duewatch.functions.numbers import non_negative_or_null
from duewatch.operators.joins import join_summary
from duewatch.operators.quantiles import compute_medians
from duewatch.operators.ranking import top_n_per_group
from duewatch.operators.running import with_running_totals
from duewatch.reports.measures import measure_columns
from duewatch.sources.scratch import materialize


def scorecard(master: DataFrame) -> DataFrame:
    """Compute late rate, review score and median handling hours (approval to shipment) per primary seller.

    ``expected_late`` is the number of late orders an average seller would have had on the same routes,
    so a ``late_ratio`` above 1 indicates delays that the seller's route mix does not explain.
    """
    handling_hours = non_negative_or_null(hours_between(APPROVED_AT, SHIPPED_AT))
    seller_orders = master.where("seller_id IS NOT NULL").withColumn(
        "handling_hours", handling_hours
    )
    route_rates = master.groupBy(*ROUTE).agg(
        *alias_columns(route_rate="avg(entrego_tarde)")
    )
    seller_route_stats = seller_orders.groupBy("seller_id", *ROUTE).agg(
        *measure_columns(
            "orders",
            "late_orders",
            score_sum="sum(review_score)",
            scored="count(review_score)",
        )
    )
    seller_stats = (
        join_summary(seller_route_stats, route_rates, ROUTE)
        .groupBy("seller_id")
        .agg(
            *alias_columns(
                orders="sum(orders)",
                late_orders="sum(late_orders)",
                late_rate="sum(late_orders) / sum(orders)",
                expected_late="sum(orders * route_rate)",
                late_ratio="try_divide(sum(late_orders), sum(orders * route_rate))",
                avg_review_score="try_divide(sum(score_sum), sum(scored))",
            )
        )
    )
    return seller_stats.join(
        compute_medians(
            seller_orders, ["seller_id"], "handling_hours", "median_handling_hours"
        ),
        "seller_id",
    )


def rank_worst_sellers_by_state(
    master: DataFrame, order_items: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top sellers by late order count per customer state, including non-primary sellers on an order."""
    late_orders = materialize(
        master.where("entrego_tarde = 1 AND customer_state IS NOT NULL").select(
            "order_id", "customer_state"
        ),
        "late-orders",
    )
    seller_late_counts = (
        order_items.where("seller_id IS NOT NULL")
        .select("order_id", "seller_id")
        .distinct()
        .join(late_orders, "order_id")
        .groupBy("customer_state", "seller_id")
        .agg(*alias_columns(late_orders="count(*)"))
    )
    worst_sellers = top_n_per_group(
        seller_late_counts, "customer_state", ["-late_orders", "seller_id"], limit
    )
    return worst_sellers.join(
        late_orders.groupBy("customer_state").count(), "customer_state"
    ).selectExpr(
        "customer_state",
        "seller_id",
        "late_orders",
        "late_orders / count AS share_of_state",
        "rank",
    )


def _build_seller_timeline(master: DataFrame, recent_days: int) -> DataFrame:
    """Emit up to three events per order: purchase, delivery and expiry from the ``recent_days`` lookback window.

    The counts are deltas to the seller's running totals. ``own_*`` is the order's own contribution before
    the event, which is zero for a purchase unless the delivery timestamp precedes it.
    """
    expiry_sql = f"{DELIVERED_AT} + INTERVAL {recent_days * 24} HOURS"
    events_sql = f"""
        stack(3,
              {PURCHASED_AT}, false, 0, 0,
              {DELIVERED_AT}, true,  1, 1,
              {expiry_sql},   true,  0, -1) AS (moment, changes_record, prior, recent)
    """
    return (
        master.selectExpr("seller_id", "order_id", LABEL, DELIVERED_AT, events_sql)
        .where("seller_id IS NOT NULL AND moment IS NOT NULL")
        .selectExpr(
            "*",
            f"prior * {LABEL} AS prior_late",
            f"recent * {LABEL} AS recent_late",
            f"if({DELIVERED_AT} < moment, 1, 0) AS own_prior",
            f"if({DELIVERED_AT} < moment AND moment <= {expiry_sql}, 1, 0) AS own_recent",
        )
        .drop(DELIVERED_AT)
    )


def record_at_purchase(master: DataFrame, recent_days: int = 90) -> DataFrame:
    """Count the seller's all-time and recent deliveries before each purchase, excluding the order itself.

    To avoid a self-join, purchases and deliveries are combined into one event timeline per seller, and running
    totals give the history as of each purchase. Purchases sort first when timestamps tie.
    """
    running_totals = with_running_totals(
        _build_seller_timeline(master, recent_days),
        groups=["seller_id"],
        order=["moment", "changes_record", "order_id"],
        amounts=["prior", "prior_late", "recent", "recent_late"],
    )
    prior_sql = "prior_before - own_prior"
    prior_late_sql = f"prior_late_before - own_prior * {LABEL}"
    return running_totals.where("NOT changes_record").selectExpr(
        "order_id",
        "seller_id",
        f"{prior_sql} AS prior_deliveries",
        f"{prior_late_sql} AS prior_late",
        f"try_divide({prior_late_sql}, {prior_sql}) AS prior_late_rate",
        "recent_before - own_recent AS recent_deliveries",
        f"recent_late_before - own_recent * {LABEL} AS recent_late",
    )
