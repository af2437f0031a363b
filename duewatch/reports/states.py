"""Reports by customer state: overall late rate, monthly trend and daily backlog."""

from pyspark.sql import DataFrame

from duewatch.columns import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from duewatch.functions.dates import period_start
from duewatch.functions.expressions import alias_columns
from duewatch.operators.ranking import ranked
from duewatch.orders.labels import is_open
from duewatch.reports.measures import measure_columns
from duewatch.sources.scratch import materialize


def late_rate_ranking(master: DataFrame) -> DataFrame:
    """Rank non-null customer states by late rate, including their order counts."""
    state_rates = (
        master.where("customer_state IS NOT NULL")
        .groupBy("customer_state")
        .agg(*measure_columns("late_rate", "orders"))
    )
    return ranked(state_rates, ["-late_rate", "customer_state"])


def _lagged_rate_sql(months: int) -> str:
    return (
        "max(late_rate) OVER (PARTITION BY customer_state ORDER BY year(month_start) * 12 + month(month_start)"
        f" RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"
    )


def monthly_trend(master: DataFrame) -> DataFrame:
    """Compute each state's late rate per purchase month, with lags of one and twelve calendar months.

    Unresolved orders bias the rate of recent months downward; ``resolved_late_rate`` excludes them.
    """
    monthly_stats = (
        master.where(f"customer_state IS NOT NULL AND {PURCHASED_AT} IS NOT NULL")
        .groupBy(
            "customer_state", period_start(PURCHASED_AT, "month").alias("month_start")
        )
        .agg(
            *measure_columns(
                "orders",
                "late_orders",
                unresolved_orders="count_if(dias_retraso IS NULL)",
            )
        )
        .selectExpr("*", "late_orders / orders AS late_rate")
    )
    return monthly_stats.selectExpr(
        "*",
        "try_divide(late_orders, orders - unresolved_orders) AS resolved_late_rate",
        f"{_lagged_rate_sql(1)} AS previous_month_rate",
        f"{_lagged_rate_sql(12)} AS previous_year_rate",
    )


def _compute_backlog_deltas(master: DataFrame) -> DataFrame:
    """Compute the purchase count and the net change in open and overdue orders per state and day."""
    order_intervals = master.select(
        "customer_state",
        *alias_columns(
            on_its_way=is_open(),
            opens=f"date({PURCHASED_AT})",
            closes=f"date({DELIVERED_AT})",
            falls_due=f"nvl2({ESTIMATED_DELIVERY}, greatest(date({PURCHASED_AT}), date({ESTIMATED_DELIVERY}) + 1), NULL)",
        ),
    )
    ever_open_sql = (
        "if(opens IS NOT NULL AND (on_its_way OR closes > opens), 1, 0) AS open"
    )
    ever_overdue_sql = "if(falls_due IS NOT NULL AND (on_its_way OR closes > falls_due), open, 0) AS overdue"
    events_sql = """
        stack(3,
              opens,     1, open,  0,
              falls_due, 0, 0,     overdue,
              closes,    0, -open, -overdue) AS (day, bought, opened, fell_due)
    """
    return (
        order_intervals.selectExpr("*", ever_open_sql)
        .selectExpr("*", ever_overdue_sql)
        .selectExpr("customer_state", events_sql)
        .groupBy("customer_state", "day")
        .agg(
            *alias_columns(
                bought="sum(bought)", opened="sum(opened)", fell_due="sum(fell_due)"
            )
        )
    )


def daily_backlog(master: DataFrame) -> DataFrame:
    """Count open and overdue orders per state and day, up to the latest purchase date.

    To avoid exploding orders into one row per day, each order contributes +1 when it opens and -1 when it
    closes. Cumulative sums over at most one row per state and day then give the backlog.
    """
    window_sql = "OVER (PARTITION BY customer_state ORDER BY day)"
    deltas = materialize(_compute_backlog_deltas(master), "backlog")
    backlog = (
        deltas.withColumn(
            "last_day", deltas.where("bought > 0").selectExpr("max(day)").scalar()
        )
        .where("customer_state IS NOT NULL AND day <= last_day")
        .selectExpr(
            "customer_state",
            "day",
            f"nvl(lead(day) {window_sql} - 1, last_day) AS unchanged_until",
            f"sum(opened) {window_sql} AS open_orders",
            f"sum(fell_due) {window_sql} AS overdue_orders",
        )
    )
    return backlog.where("open_orders > 0").selectExpr(
        "customer_state",
        "explode(sequence(day, unchanged_until)) AS backlog_date",
        "open_orders",
        "overdue_orders",
    )
