"""Buyer reports: distinct buyers affected by late deliveries, and repeat purchase rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from duewatch.columns import PURCHASED_AT
from duewatch.functions.dates import period_start, quarter_label
from duewatch.functions.expressions import alias_columns
from duewatch.orders.labels import latest_purchase
from duewatch.reports.measures import measure_columns

ALL_PERIODS = "all"
# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def return_rates(master: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Compute the repeat purchase rate within ``horizon_days``, by quarter and late label of the buyer's first order.

    Buyers observed for less than the full horizon are excluded. Purchases are pre-aggregated to one row per buyer
    and day, so window partitions stay small even for an account that placed a large share of all orders.
    """
    daily_purchases = (
        master.where(f"customer_unique_id IS NOT NULL AND {PURCHASED_AT} IS NOT NULL")
        .groupBy("customer_unique_id", *alias_columns(day=f"date({PURCHASED_AT})"))
        .agg(
            *alias_columns(
                first_at=f"min({PURCHASED_AT})",
                last_at=f"max({PURCHASED_AT})",
                first_order_late=f"min_by(entrego_tarde, ({PURCHASED_AT}, order_id))",
            )
        )
    )
    buyer_window = "OVER (PARTITION BY customer_unique_id ORDER BY day)"
    first_purchases = daily_purchases.selectExpr(
        "first_at",
        "first_order_late",
        f"first_at + INTERVAL {horizon_days * 24} HOURS AS horizon",
        f"if(last_at > first_at, last_at, lead(first_at) {buyer_window}) AS again_at",
        f"row_number() {buyer_window} AS nth_day",
    ).where("nth_day = 1")
    return (
        first_purchases.where(first_purchases.horizon <= latest_purchase(master))
        .groupBy(
            period_start("first_at", "quarter").alias("cohort_start"),
            "first_order_late",
        )
        .agg(
            *alias_columns(
                buyers="count(*)", returning_buyers="count_if(again_at <= horizon)"
            )
        )
        .selectExpr("*", "returning_buyers / buyers AS return_rate")
    )


def buyer_sketches(master: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of all buyers and of buyers with a late order, per state and quarter."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(xxhash64(customer_unique_id), {_HLL_LG_CONFIG_K})"
    return (
        master.where(
            f"customer_state IS NOT NULL AND customer_unique_id IS NOT NULL AND {PURCHASED_AT} IS NOT NULL"
        )
        .groupBy("customer_state", quarter_label(PURCHASED_AT).alias("period"))
        .agg(
            *measure_columns(
                "orders",
                buyers=sketch_sql,
                late_buyers=f"{sketch_sql} FILTER (WHERE entrego_tarde = 1)",
            )
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state, by quarter and overall, by merging the output of ``buyer_sketches``."""
    return (
        sketches.withColumn("period", explode(array("period", lit(ALL_PERIODS))))
        .groupBy("customer_state", "period")
        .agg(
            *alias_columns(
                orders="sum(orders)",
                buyers="hll_sketch_estimate(hll_union_agg(buyers))",
                late_buyers="hll_sketch_estimate(hll_union_agg(late_buyers))",
            )
        )
    )
