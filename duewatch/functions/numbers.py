"""Cleaning and rounding of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null, since Spark aggregates skip only nulls."""
    return expr(f"CASE WHEN abs({col_name}) < double('inf') THEN {col_name} END")


def non_negative_or_null(col: Column) -> Column:
    """Replace negative values, such as durations from out-of-order timestamps, with null."""
    return when(col >= 0, col)


def round_half_even(col_name: str, decimals: int) -> Column:
    """Scale, round half to even and scale back, e.g. 1/32 to 0.0312 (4 decimals) and 4.125 to 4.12 (2 decimals)."""
    return expr(f"rint({col_name} * {10**decimals}) / {10**decimals}")
