"""Skew-tolerant joins against an aggregated table.

A plain join shares its shuffle with an upstream or downstream aggregation on the same key. Adaptive query execution
can then neither measure the final aggregate's size nor split a hot key. A null-safe condition gives the join its
own shuffles, so Spark broadcasts the aggregate if it is small and splits skewed partitions otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each row to its group's summary. Null keys match each other, as in ``groupBy``."""
    return _null_safe_join(df, summary_df, keys, "left")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys_df``, using a null-safe semi join."""
    return _null_safe_join(df, keys_df.select(key).distinct(), [key], "left_semi")
