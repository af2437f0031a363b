"""Forecast a delivery date for each open order, so that customers can be notified in time.

Using only delivered orders would underestimate delivery times, because the slowest orders have not arrived yet.
Open orders are included as right-censored at their current age, and the share still undelivered after each day
is the Kaplan-Meier survival estimate.
"""

from pyspark.sql import DataFrame

from duewatch.columns import (
    DELIVERED_AT,
    MIN_ORDERS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    ROUTE,
)
from duewatch.functions.expressions import alias_columns
from duewatch.operators.joins import join_summary
from duewatch.orders.labels import is_open, latest_purchase
from duewatch.sources.scratch import materialize

_PER_ROUTE = "PARTITION BY seller_state, customer_state"
# Floating-point tolerance for comparing survival probabilities, so that reaching the percentile exactly counts.
_TOLERANCE_FACTOR = 1 + 1e-9


def _compute_observed_days(master: DataFrame) -> DataFrame:
    """Return delivered and open orders with the calendar ``days`` from purchase to delivery or to the as-of date."""
    orders = master.withColumns(
        {"is_open": is_open(), "as_of": latest_purchase(master)}
    )
    return orders.where(
        f"{DELIVERED_AT} >= {PURCHASED_AT} OR is_open AND {PURCHASED_AT} IS NOT NULL"
    ).selectExpr(
        "*", f"datediff(date(nvl({DELIVERED_AT}, as_of)), date({PURCHASED_AT})) AS days"
    )


def _count_orders_by_day(orders: DataFrame) -> DataFrame:
    """Count total and delivered (``arrived``) orders by observed days, per known route and overall (null states)."""
    counts = orders.groupingSets([[*ROUTE, "days"], ["days"]], *ROUTE, "days").agg(
        *alias_columns(
            orders="count(*)",
            arrived=f"count({DELIVERED_AT})",
            overall="grouping_id() > 0",
        )
    )
    return counts.where(
        "overall OR seller_state IS NOT NULL AND customer_state IS NOT NULL"
    ).drop("overall")


def _forecast_by_route_and_age(
    daily_counts: DataFrame, percent: int, min_orders: int
) -> DataFrame:
    """Per route and ``age`` in days, count orders known to take longer and estimate their delivery time percentile."""
    asc_window = f"OVER ({_PER_ROUTE} ORDER BY days)"
    desc_window = f"OVER ({_PER_ROUTE} ORDER BY days DESC)"
    survival_curve = (
        daily_counts.selectExpr(
            "*",
            f"lag(days, 1, 0) {asc_window} AS since",
            f"sum(orders) {desc_window} AS waiting",
        )
        .selectExpr(
            "*",
            f"if(arrived = waiting, 0, exp(sum(ln(1 - arrived / waiting)) {asc_window})) AS share_left",
        )
        .selectExpr(
            "*",
            f"lag(share_left, 1, 1) {asc_window} * {(100 - percent) / 100 * _TOLERANCE_FACTOR}D AS share_allowed",
        )
    )
    # Unpivot each day into two rows: its survival probability, and the target probability for its forecast (asks).
    # Ordered by probability, the running minimum of days gives the first day on which survival is at or below target.
    unpivoted = survival_curve.selectExpr(
        "*", "stack(2, share_left, false, share_allowed, true) AS (level, asks)"
    )
    return (
        unpivoted.selectExpr(
            "*",
            f"min(if(asks, NULL, days)) OVER ({_PER_ROUTE} ORDER BY level) AS expected_days",
        )
        .where(f"asks AND waiting >= {min_orders} AND since < days")
        .selectExpr(
            *ROUTE,
            "explode(sequence(since, days - 1)) AS age",
            "(waiting, expected_days) AS outlook",
        )
    )


def revised_dates(
    master: DataFrame, percent: int = 90, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """For each open order, estimate the date by which ``percent`` of comparable orders are delivered.

    Comparable orders are those, delivered or not, that were still open at this order's age as of the latest
    purchase date. They come from the same route if it has at least ``min_orders`` of them, with ``all_routes`` as
    the fallback. If that also has too few, ``basis`` is ``none`` and the date is null. It is also null if the share
    delivered never reaches ``percent``. ``notify`` flags orders that are not expected by their promised date.
    """
    orders = _compute_observed_days(master)
    estimates = materialize(
        _forecast_by_route_and_age(_count_orders_by_day(orders), percent, min_orders),
        "outlook",
    )
    per_route = estimates.where("seller_state IS NOT NULL")
    overall = estimates.where("seller_state IS NULL").selectExpr(
        "age", "outlook AS overall"
    )
    open_orders = orders.where("is_open").withColumnRenamed("days", "age")
    forecast = join_summary(
        join_summary(open_orders, per_route, [*ROUTE, "age"]), overall, ["age"]
    ).selectExpr(
        "order_id",
        "customer_id",
        "age AS days_under_way",
        "nvl2(outlook, 'route', nvl2(overall, 'all_routes', 'none')) AS basis",
        "nvl(outlook, overall).waiting AS comparable_orders",
        f"date({ESTIMATED_DELIVERY}) AS promised_date",
        f"date({PURCHASED_AT}) + nvl(outlook, overall).expected_days AS expected_by",
    )
    return forecast.selectExpr("*", "nvl(expected_by > promised_date, true) AS notify")
