"""Shared aggregate expressions that keep measures such as late rate consistent across reports."""

from pyspark.sql import Column

from duewatch.functions.expressions import alias_columns

_MEASURES = {
    "orders": "count(*)",
    "late_orders": "count_if(entrego_tarde = 1)",
    "late_rate": "avg(entrego_tarde)",
    "avg_review_score": "avg(review_score)",
}


def measure_columns(*names: str, **extra_measures: str | Column) -> list[Column]:
    """Return the named standard measures over the master table, followed by any report-specific aggregates."""
    return alias_columns(**{name: _MEASURES[name] for name in names}, **extra_measures)
