"""Display formatting for summary metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_number, initcap, lit, translate


def format_count(count_col: str) -> Column:
    """Format a count with thousands separators, e.g. ``12345`` as ``12,345``."""
    return format_number(count_col, 0)


def format_percent(rate_col: str) -> Column:
    """Format a rate as a percentage with half-even rounding, e.g. ``0.0705`` as ``7.05%``."""
    return concat(format_number(col(rate_col) * 100, 2), lit("%"))


def format_title(identifier_col: str) -> Column:
    """Convert snake_case to title case, e.g. ``random_forest`` to ``Random Forest``."""
    return initcap(translate(identifier_col, "_", " "))
