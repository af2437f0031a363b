"""Date and time arithmetic on timezone-naive timestamps.

Values are never converted to instants, so results do not depend on the session time zone or DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Match exactly 'YYYY-MM-DD HH:MM:SS'. Reject year 0000, which is not a valid calendar year.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(col_name: str) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` string, returning null for other formats and invalid dates."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({col_name} AS timestamp_ntz) END"
    )


def _seconds_between_sql(start: str, end: str) -> str:
    return f"cast({end} - {start} AS bigint)"


def hours_between(start: str, end: str) -> Column:
    """Return fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return expr(f"{_seconds_between_sql(start, end)} / {SECONDS_PER_HOUR}")


def days_between(start: str, end: str) -> Column:
    """Return fractional 24-hour days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return expr(f"{_seconds_between_sql(start, end)} / {SECONDS_PER_DAY}")


def whole_days_between(start: str, end: str) -> Column:
    """Return elapsed 24-hour days, floored: 23 hours gives 0 and -1 hour gives -1."""
    return expr(
        f"cast(floor({_seconds_between_sql(start, end)} / {SECONDS_PER_DAY}) AS int)"
    )


def period_start(ts_col: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``'month'`` or ``'quarter'``."""
    return expr(f"trunc(cast({ts_col} AS date), '{period}')")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}), 0, 0)"
    )


def month_label(ts_col: str) -> Column:
    """Format a timestamp as year and month, e.g. ``2023-04``."""
    return expr(f"left(cast(cast({ts_col} AS date) AS string), 7)")


def quarter_label(ts_col: str) -> Column:
    """Format a timestamp as year and quarter, e.g. ``2023-Q2``."""
    return expr(f"concat(lpad(year({ts_col}), 4, '0'), '-Q', quarter({ts_col}))")
