"""Reports on fulfilment stage durations and the status of undelivered orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duewatch.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    LABEL,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
    UNKNOWN,
)
from duewatch.functions.dates import hours_between, whole_days_between
from duewatch.functions.expressions import alias_columns
from duewatch.operators.quantiles import compute_distribution, quantile
from duewatch.orders.labels import latest_purchase

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}

_VERDICT_SQL = """
    CASE WHEN order_status IN ('canceled', 'unavailable') THEN 'closed'
         WHEN order_status IN ('delivered', 'returned') THEN 'date_missing'
         WHEN days_overdue IS NULL THEN 'no_promise'
         WHEN days_overdue > 0 THEN 'overdue'
         ELSE 'in_time' END
"""


def stage_times(master: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 duration of each stage in hours, by seller state and late label.

    Stages with a null timestamp or a negative duration are excluded; the order's other stages still count.
    """
    duration_columns = alias_columns(
        **{stage: hours_between(*bounds) for stage, bounds in STAGES.items()}
    )
    stage_durations = (
        master.select(
            *alias_columns(seller_state=f"nvl(seller_state, '{UNKNOWN}')"),
            LABEL,
            *duration_columns,
        )
        .unpivot(["seller_state", LABEL], list(STAGES), "stage", "hours")
        .where("hours >= 0")
    )
    group_keys = ["seller_state", LABEL, "stage"]
    return (
        compute_distribution(stage_durations, group_keys, "hours")
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                orders="sum(n)",
                mean_hours="sum(n * value) / sum(n)",
                median_hours=quantile(0.5),
                p90_hours=quantile(0.9),
            )
        )
    )


def undelivered_orders(master: DataFrame) -> DataFrame:
    """Classify orders with no delivery timestamp, which the label treats as on time even if overdue."""
    return (
        master.where(f"{DELIVERED_AT} IS NULL")
        .withColumn("as_of", latest_purchase(master))
        .select(
            "order_id",
            "order_status",
            whole_days_between(ESTIMATED_DELIVERY, "as_of").alias("days_overdue"),
        )
        .withColumn("verdict", expr(_VERDICT_SQL))
    )
