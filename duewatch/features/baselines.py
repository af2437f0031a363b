"""Baseline feature values (medians and modes) for imputing nulls in historical orders, requests and quotes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from duewatch.columns import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    UNKNOWN,
)
from duewatch.features.values import (
    unpivot_numeric_features,
    unpivot_categorical_features,
)
from duewatch.functions.expressions import alias_columns
from duewatch.operators.quantiles import compute_medians
from duewatch.session import run_concurrently

Baselines = Mapping[str, str | float | None]

FEATURE_SCHEMA = ", ".join(
    f"{name} {'double' if name in NUMERIC_FEATURES else 'string'}" for name in FEATURES
)


def compute_numeric_baselines(master: DataFrame) -> Baselines:
    """Compute the exact median of each numeric feature."""
    return dict(
        compute_medians(
            unpivot_numeric_features(master), ["feature"], "value", "median"
        ).collect()
    )


def compute_categorical_baselines(master: DataFrame) -> Baselines:
    """Compute each categorical feature's mode, counting nulls as ``unknown`` and breaking ties by smallest value."""
    counts = (
        unpivot_categorical_features(master)
        .fillna(UNKNOWN)
        .groupBy("feature", "value")
        .count()
    )
    return dict(
        counts.groupBy("feature")
        .agg(*alias_columns(mode="min_by(value, (-count, value))"))
        .collect()
    )


def compute_baselines(master: DataFrame) -> Baselines:
    """Compute baselines for all sixteen features. A feature with no values maps to ``None``."""
    medians, modes = run_concurrently(
        master.sparkSession,
        lambda: compute_numeric_baselines(master),
        lambda: compute_categorical_baselines(master),
    )
    return dict.fromkeys(FEATURES) | modes | medians


def fill_nulls(df: DataFrame, fill_values: Baselines) -> DataFrame:
    """Replace nulls with the given values. Zeros and empty strings are not treated as missing."""
    non_null_values = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return df.fillna(non_null_values) if non_null_values else df


def impute_order_features(orders: DataFrame, baselines: Baselines) -> DataFrame:
    """Cast numeric features to double, then impute them with baselines and categorical features with ``unknown``."""
    cast_df = orders.selectExpr(
        *(
            f"double({name}) AS {name}" if name in NUMERIC_FEATURES else name
            for name in orders.columns
        )
    )
    return fill_nulls(
        cast_df, {**baselines, **dict.fromkeys(CATEGORICAL_FEATURES, UNKNOWN)}
    )


def build_feature_table(master: DataFrame, baselines: Baselines) -> DataFrame:
    """Select order id, imputed features and label. Exclude reviews and delivery dates to prevent target leakage."""
    return impute_order_features(
        master.selectExpr("order_id", *FEATURES, LABEL), baselines
    )
