"""Delivery reports by route, where a route is a directed (seller state, customer state) pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.columns import MIN_ORDERS, ESTIMATED_DELIVERY, PURCHASED_AT, ROUTE
from duewatch.functions.dates import days_between
from duewatch.functions.expressions import alias_columns
from duewatch.operators.quantiles import compute_distribution, quantile_contribution
from duewatch.operators.ranking import ranked
from duewatch.orders.labels import delivery_days
from duewatch.reports.measures import measure_columns

_KNOWN_ROUTE = "seller_state IS NOT NULL AND customer_state IS NOT NULL"
_PER_ROUTE = "PARTITION BY seller_state, customer_state"


def late_rate_ranking(master: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Rank routes with at least ``min_orders`` orders by late rate, including the mean delay of late orders."""
    avg_days_late_sql = "avg(dias_retraso) FILTER (WHERE entrego_tarde = 1)"
    route_stats = (
        master.where(_KNOWN_ROUTE)
        .groupBy(*ROUTE)
        .agg(
            *measure_columns(
                "orders", "late_orders", "late_rate", avg_days_late=avg_days_late_sql
            )
        )
    )
    return ranked(route_stats.where(f"orders >= {min_orders}"), ["-late_rate", *ROUTE])


def rolling_late_rate(master: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each route's late rate over the ``window_days`` calendar days ending on each due date.

    Orders are pre-aggregated by day, so the window processes one row per route and day.
    """
    daily_counts = (
        master.where(f"{_KNOWN_ROUTE} AND {ESTIMATED_DELIVERY} IS NOT NULL")
        .groupBy(*ROUTE, *alias_columns(due_date=f"date({ESTIMATED_DELIVERY})"))
        .agg(*measure_columns("orders", "late_orders"))
    )
    window_sql = f"OVER ({_PER_ROUTE} ORDER BY unix_date(due_date) RANGE {window_days - 1} PRECEDING)"
    return daily_counts.selectExpr(
        "*",
        f"sum(orders) {window_sql} AS window_orders",
        f"sum(late_orders) {window_sql} AS window_late",
    ).selectExpr("*", "window_late / window_orders AS window_late_rate")


def suggested_promises(
    master: DataFrame, percent: int = 95, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return each route's suggested lead time alongside the mean lead time currently promised.

    The suggestion is the fewest whole days within which ``percent`` percent of the route's orders arrived.
    """
    delivered = (
        master.where(_KNOWN_ROUTE)
        .withColumns(
            {
                "days": delivery_days(),
                "promised_days": days_between(PURCHASED_AT, ESTIMATED_DELIVERY),
            }
        )
        .where("days IS NOT NULL AND promised_days IS NOT NULL")
    )
    distribution = compute_distribution(
        delivered,
        ROUTE,
        "days",
        promised_days="sum(promised_days)",
        on_time="count_if(entrego_tarde = 0)",
    )
    day_buckets = distribution.groupBy(
        *ROUTE, *alias_columns(whole_days="int(ceil(value))")
    ).agg(
        *alias_columns(
            orders="max(n_total)",
            arrived="max(n_before + n)",
            median_share=F.sum(quantile_contribution(0.5)),
            promised_days="sum(promised_days)",
            on_time="sum(on_time)",
        )
    )
    coverage_filter_sql = f"FILTER (WHERE arrived * 100 >= orders * {percent})"
    route_stats = day_buckets.groupBy(*ROUTE).agg(
        *alias_columns(
            orders="max(orders)",
            median_days="sum(median_share)",
            avg_promised_days="sum(promised_days) / max(orders)",
            on_time_rate="sum(on_time) / max(orders)",
            suggested_days=f"min(whole_days) {coverage_filter_sql}",
            suggested_coverage=f"min(arrived / orders) {coverage_filter_sql}",
        )
    )
    return route_stats.where(f"orders >= {min_orders}")
