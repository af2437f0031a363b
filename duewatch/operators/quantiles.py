"""Exact quantiles per group.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory. Here equal
values are first counted on the map side, then ranked with a distributed running total, so a
quantile becomes an ordinary aggregate over that distribution::

    compute_distribution(orders, ["state"], "price").groupBy("state").agg(quantile(0.5), quantile(0.9))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from duewatch.functions.expressions import alias_columns
from duewatch.operators.joins import join_summary
from duewatch.operators.running import with_running_totals
from duewatch.sources.scratch import materialize


def compute_distribution(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    n: str = "count(value)",
    **extra_aggs: str,
) -> DataFrame:
    """Compute a cumulative frequency distribution with one row per group and distinct ``value``.

    ``n`` is the value's frequency, ``n_before`` the count of smaller values in the group and ``n_total`` the group's
    total count. ``extra_aggs`` are additional aggregates per value. Nulls get their own row, by default with ``n`` = 0.
    """
    value_counts = (
        df.withColumn("value", expr(value))
        .groupBy(*groups, "value")
        .agg(*alias_columns(n=n, **extra_aggs))
    )
    return with_running_totals(value_counts, groups, ["value"], ["n"])


def quantile_contribution(fraction: float) -> Column:
    """Return a distribution row's weighted contribution to its group's quantile; null for all but one or two rows."""
    position = f"({fraction}D * (n_total - 1))"
    upper_weight = f"({position} - floor({position}))"
    contains_lower, contains_upper = (
        f"{round_func}({position}) - n_before BETWEEN 0 AND n - 1"
        for round_func in ("floor", "ceil")
    )
    return expr(f"""
        CASE WHEN {contains_lower} AND {contains_upper} THEN value
             WHEN {contains_lower} THEN value * (1 - {upper_weight})
             WHEN {contains_upper} THEN value * {upper_weight} END
    """)


def quantile(fraction: float) -> Column:
    """Aggregate a distribution to the value at position ``fraction * (n_total - 1)``, with linear interpolation."""
    return F.sum(quantile_contribution(fraction))


def compute_medians(
    df: DataFrame, groups: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values as ``output_col``; null if there are none."""
    return (
        compute_distribution(df, groups, value)
        .groupBy(*groups)
        .agg(quantile(0.5).alias(output_col))
    )


def clamp_around_medians(
    df: DataFrame, groups: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Clamp ``value_cols``, which must not contain nulls, between their group's 49th and 51st percentiles.

    No value crosses the median, so the medians are unchanged, but far fewer distinct values remain to sort.
    The extra pass over a materialized ``df`` is worthwhile when nearly all values are distinct. The bounds come
    from a quantile sketch whose maximum rank error is a tenth of their distance from the median.
    """
    bound_aggs = {
        f"{name}_band": f"percentile_approx({name}, array(0.49D, 0.51D), 1000)"
        for name in value_cols
    }
    with_bounds = join_summary(
        df,
        materialize(df.groupBy(*groups).agg(*alias_columns(**bound_aggs)), "bands"),
        groups,
    )
    return with_bounds.selectExpr(
        *groups,
        *(
            f"least(greatest({name}, {name}_band[0]), {name}_band[1]) AS {name}"
            for name in value_cols
        ),
    )
