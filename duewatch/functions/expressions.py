"""Helpers for building aggregation and projection expressions.

The library writes most expressions as SQL strings. Each ``Column`` operator makes several JVM calls, which
adds seconds to plan construction across sixteen features; a SQL string needs only one call.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias SQL expressions or columns by keyword: ``grouped.agg(*alias_columns(orders="count(*)"))``."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def first_row_sql(*sort_keys: str) -> str:
    """Build a SQL aggregate that selects each group's first row by ``sort_keys``, ascending with nulls last.

    The aggregate returns a struct in which plain column keys retain their names.
    """
    return f"min(struct({', '.join(f'{key} IS NULL, {key}' for key in sort_keys)}))"


def over(partition_by: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause. The window is unpartitioned if ``partition_by`` is empty."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame})"
