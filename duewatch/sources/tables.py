"""Typed marketplace tables, each stored as a ``<name>.parquet`` file or folder under a common root."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from duewatch.errors import InputError
from duewatch.session import run_concurrently
from duewatch.sources.files import fingerprint
from duewatch.sources.schemas import SCHEMAS

TableOverride = DataFrame | Callable[[], DataFrame]


def _load_parquet(reader: DataFrameReader, name: str, location: str) -> DataFrame:
    try:
        return reader.parquet(location)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(
                f"Table {name} is missing: there is no Parquet data at {location}."
            ) from None
        raise


def require_columns(name: str, actual_columns: list[str], location: str) -> None:
    """Raise ``InputError`` if ``actual_columns`` lacks any column in the schema of table ``name``."""
    missing = [column for column in SCHEMAS[name].names if column not in actual_columns]
    if missing:
        raise InputError(
            f"Table {name} at {location} lacks the column(s) {', '.join(missing)}."
        )


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read ``location`` with the declared schema of table ``name``."""
    return _load_parquet(spark.read.schema(SCHEMAS[name]), name, location)


def read_checked_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a table, failing on missing columns that Spark would otherwise fill with nulls."""
    require_columns(name, _load_parquet(spark.read, name, location).columns, location)
    return read_table(spark, name, location)


@dataclass(frozen=True)
class Tables:
    """A catalog of the tables in a folder, accessed by name, e.g. ``tables["order_items"]``."""

    spark: SparkSession
    folder: str
    stand_ins: Mapping[str, TableOverride] = field(default_factory=dict)

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.stand_ins:
            return read_table(self.spark, name, self.location(name))
        override = self.stand_ins[name]
        return override if isinstance(override, DataFrame) else override()

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes whenever any file in the named tables changes."""
        return fingerprint(self.spark, *map(self.location, names))

    def replacing(self, **stand_ins: TableOverride) -> "Tables":
        """Return a copy with the given tables overridden. Callable overrides are evaluated lazily."""
        return replace(self, stand_ins={**self.stand_ins, **stand_ins})

    def checked(self, *names: str) -> "Tables":
        """Validate that the named tables exist and have all required columns, then return ``self``."""
        checks = (
            partial(read_checked_table, self.spark, name, self.location(name))
            for name in names
        )
        run_concurrently(self.spark, *checks)
        return self
