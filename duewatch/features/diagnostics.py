"""Distributions of numeric features and their relationship to late delivery, computed before imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duewatch.columns import LABEL, NUMERIC_FEATURES
from duewatch.features.values import add_missing_features, unpivot_numeric_features
from duewatch.functions.expressions import alias_columns
from duewatch.operators.metrics import roc_auc
from duewatch.operators.quantiles import compute_distribution

# Compare values at six decimal places so that floating-point noise does not break ties. Equivalent to
# round(value, 6), but its expensive decimal string conversion is used only for values too large to scale.
ROUNDED_VALUE_SQL = "if(abs(value) < 1e9, sign(value) * floor(abs(value) * 1e6 + 0.5D) / 1e6, round(value, 6))"


def separating_power(master: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean for late and on-time orders and its exact univariate ROC AUC.

    An AUC below 0.5 means that lower values are associated with late delivery.
    """
    non_null_df = (
        unpivot_numeric_features(master, LABEL)
        .where("value IS NOT NULL")
        .selectExpr("*", "value AS exact")
    )
    distribution = compute_distribution(
        non_null_df,
        ["feature"],
        ROUNDED_VALUE_SQL,
        late=f"sum({LABEL})",
        late_sum=f"sum(exact * {LABEL})",
        on_time_sum=f"sum(exact * (1 - {LABEL}))",
    )
    report = distribution.groupBy("feature").agg(
        *alias_columns(
            orders="sum(n)",
            late_orders="sum(late)",
            mean_late="try_divide(sum(late_sum), sum(late))",
            mean_on_time="try_divide(sum(on_time_sum), sum(n - late))",
            roc_auc=roc_auc("late"),
        )
    )
    return add_missing_features(report, NUMERIC_FEATURES, ["orders", "late_orders"])


def late_rate_by_decile(master: DataFrame) -> DataFrame:
    """Compute the late rate per decile of each numeric feature. Ties share a decile; nulls go in decile 0."""
    distribution = compute_distribution(
        unpivot_numeric_features(master, LABEL),
        ["feature"],
        ROUNDED_VALUE_SQL,
        orders="count(*)",
        late=f"sum({LABEL})",
    )
    decile_expr = "if(value IS NULL, 0, int(1 + 10 * n_before div n_total))"
    return distribution.groupBy("feature", *alias_columns(decile=decile_expr)).agg(
        *alias_columns(
            orders="sum(orders)",
            late_orders="sum(late)",
            late_rate="sum(late) / sum(orders)",
            min_value="min(value)",
            max_value="max(value)",
        )
    )


def estimate_quantiles(
    master: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.00025,
) -> DataFrame:
    """Estimate each numeric feature's percentiles in one pass, with relative rank error at most ``rank_error``."""
    fractions = ", ".join(f"{percent} / 100" for percent in percents)
    quantiles_expr = (
        f"percentile_approx(value, array({fractions}), {round(1 / rank_error)})"
    )
    stats = (
        unpivot_numeric_features(master)
        .groupBy("feature")
        .agg(*alias_columns(orders="count(value)", estimates=quantiles_expr))
    )
    return (
        add_missing_features(stats, NUMERIC_FEATURES, ["orders"])
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percents))})) AS (place, percent)",
        )
        .selectExpr("feature", "percent", "orders", "estimates[place] AS estimate")
    )
