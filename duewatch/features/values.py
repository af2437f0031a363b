"""Helpers that unpivot features to long format so that a single aggregation covers all of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duewatch.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from duewatch.sources.local import create_local_dataframe


def _stack_expr(pairs: Sequence[str]) -> str:
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature, value)"


def unpivot_numeric_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot numeric features into ``feature`` and ``value`` (nullable double), retaining ``id_cols``."""
    return df.selectExpr(
        *id_cols,
        _stack_expr([f"'{name}', double({name})" for name in NUMERIC_FEATURES]),
    )


def unpivot_categorical_features(df: DataFrame) -> DataFrame:
    """Unpivot categorical features into ``feature`` and ``value`` (nullable string)."""
    return df.selectExpr(
        _stack_expr([f"'{name}', {name}" for name in CATEGORICAL_FEATURES])
    )


def add_missing_features(
    report: DataFrame, features: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each feature missing from a per-feature report, with ``count_cols`` set to 0."""
    all_features = create_local_dataframe(
        report.sparkSession, [[name] for name in features], "feature string"
    )
    return all_features.join(report, "feature", "left").fillna(0, list(count_cols))
