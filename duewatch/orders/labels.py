"""Derive delivery delay, the late label and calendar features from order timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from duewatch.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    OPEN_STATUSES,
    ORDER_DATES,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
)
from duewatch.functions.dates import (
    days_between,
    hours_between,
    parse_timestamp,
    whole_days_between,
)
from duewatch.functions.expressions import alias_columns
from duewatch.functions.numbers import non_negative_or_null


def label_orders(orders: DataFrame) -> DataFrame:
    """Parse the five timestamps and add delay, label, approval time, purchase month and weekday (Monday is 0).

    An order is late if it is delivered at least 24 hours after the estimated delivery time. Orders that are
    undelivered or have unparseable dates get a null delay and are labelled on time.
    """
    return (
        orders.withColumns({name: parse_timestamp(name) for name in ORDER_DATES})
        .withColumn(
            "dias_retraso", whole_days_between(ESTIMATED_DELIVERY, DELIVERED_AT)
        )
        .select(
            "*",
            *alias_columns(
                entrego_tarde="if(dias_retraso > 0, 1, 0)",
                approval_time_hours=hours_between(PURCHASED_AT, APPROVED_AT),
                purchase_month=f"month({PURCHASED_AT})",
                purchase_dayofweek=f"weekday({PURCHASED_AT})",
            ),
        )
    )


def delivery_days() -> Column:
    """Return the days from purchase to delivery of a labelled order; null if unknown or negative."""
    return non_negative_or_null(days_between(PURCHASED_AT, DELIVERED_AT))


def is_open() -> Column:
    """Return whether a labelled order is undelivered and has an open status."""
    return isnull(DELIVERED_AT) & col("order_status").isin(*OPEN_STATUSES)


def latest_purchase(master: DataFrame) -> Column:
    """Return the latest purchase timestamp. Reports use it as their as-of time, so reruns are reproducible."""
    return master.agg(F.max(PURCHASED_AT)).scalar()
