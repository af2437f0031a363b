"""Ranking and top-N operators.

``order`` is a list of SQL expressions sorted ascending, so ``["-late_rate", "state"]`` puts the highest rate first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duewatch.errors import InputError
from duewatch.functions.expressions import over
from duewatch.operators.running import with_running_totals


def _validate_limit(limit: int) -> None:
    if limit < 0:
        raise InputError(f"The limit must not be negative, but is {limit}.")


def ranked(
    df: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``rank``, globally or per group, without sorting all rows in a single task."""
    running_counts = with_running_totals(
        df.selectExpr("*", "1 AS places"), groups, order, ["places"]
    )
    return running_counts.selectExpr(*df.columns, "int(places_before + 1) AS rank")


def top_n(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their rank. Each task emits only its partition's top rows."""
    _validate_limit(limit)
    top_df = df.orderBy(*map(expr, order)).limit(limit)
    return top_df.selectExpr("*", f"row_number() {over([], order)} AS rank")


def top_n_per_group(
    df: DataFrame, group: str, order: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with their rank. Spark applies a group limit before the shuffle."""
    _validate_limit(limit)
    return df.selectExpr("*", f"row_number() {over([group], order)} AS rank").where(
        f"rank <= {limit}"
    )


def mark_best(candidates: DataFrame, order: Sequence[str]) -> DataFrame:
    """Flag the top-ranked row as ``is_best``. Intended for a small, fixed number of candidates."""
    return candidates.selectExpr("*", f"row_number() {over([], order)} = 1 AS is_best")
