"""Deduplicate repeated and versioned rows to one row per key.

These use aggregations rather than windows, so hot keys are reduced on the map side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duewatch.functions.expressions import alias_columns


def _select_one_per_key(
    df: DataFrame, key: str, version_cols: Sequence[str], agg_func: str
) -> DataFrame:
    selected_row_sql = f"{agg_func}(struct({', '.join(df.columns)}), struct({', '.join(version_cols)}))"
    return (
        df.groupBy(key).agg(*alias_columns(picked=selected_row_sql)).select("picked.*")
    )


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. A null version is treated as the oldest."""
    return _select_one_per_key(df, key, version_cols, "max_by")


def earliest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the earliest row per key, ordered by ``version_cols``."""
    return _select_one_per_key(df, key, version_cols, "min_by")


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` and add each key's row count as ``copies``. Rows sharing a key must be identical."""
    non_key_aggs = {name: f"any_value({name})" for name in df.columns if name != key}
    return df.groupBy(key).agg(*alias_columns(**non_key_aggs, copies="count(*)"))
