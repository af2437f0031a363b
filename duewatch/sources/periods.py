"""Tables partitioned by purchase month, with support for overwriting individual partitions."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from duewatch.columns import UNKNOWN
from duewatch.errors import InputError
from duewatch.functions.dates import month_label
from duewatch.sources.files import StoredPath
from duewatch.sources.versions import COMPLETE_MARKER

PERIOD = "purchase_period"
_PERIOD_PATTERN = re.compile(rf"\d{{4}}-(0[1-9]|1[0-2])|{UNKNOWN}")


def period_column(timestamp_col: str) -> Column:
    return coalesce(month_label(timestamp_col), lit(UNKNOWN)).alias(PERIOD)


def validate_periods(periods: Collection[str]) -> list[str]:
    """Validate the format of each period and return the distinct periods, sorted."""
    for period in periods:
        if not _PERIOD_PATTERN.fullmatch(period):
            raise InputError(
                f"A period must be written like 2023-04, or be {UNKNOWN}, but one is {period!r}."
            )
    return sorted(set(periods))


class PeriodPartitions(StoredPath):
    """Partitions named ``purchase_period=YYYY-MM``, plus ``purchase_period=unknown`` for unparseable timestamps."""

    def periods(self) -> list[str]:
        """List the periods that have a partition folder, including incomplete ones."""
        return [
            name.removeprefix(f"{PERIOD}=")
            for name in self.names()
            if name.startswith(f"{PERIOD}=")
        ]

    def is_complete(self, period: str) -> bool:
        return (self._folder(period) / COMPLETE_MARKER).exists()

    def read(self, schema: str) -> DataFrame:
        """Read the table with its period column. Filtering on that column prunes partitions."""
        return self.spark.read.schema(f"{schema}, {PERIOD} string").parquet(
            *[self.location] * self.exists()
        )

    def replace(self, df: DataFrame, periods: Collection[str]) -> None:
        """Overwrite the partitions for ``periods`` with ``df``, leaving other partitions untouched."""
        previous_files = {period: self._folder(period).names() for period in periods}
        # Rebalancing coalesces each month into few files, but splits a month that is too large for a single task.
        writer = df.hint("rebalance", PERIOD).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location, mode="overwrite", partitionBy=PERIOD)
        for period in periods:
            # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
            if (
                previous_files[period]
                and self._folder(period).names() == previous_files[period]
            ):
                df.drop(PERIOD).limit(0).write.parquet(
                    self._folder(period).location, mode="overwrite"
                )
            (self._folder(period) / COMPLETE_MARKER).write_text()

    def _folder(self, period: str) -> StoredPath:
        return self / f"{PERIOD}={period}"
