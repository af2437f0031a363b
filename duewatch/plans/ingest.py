"""Load the nine CSV exports into typed tables and profile their columns."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, IntegralType, StructField

from duewatch.errors import InputError
from duewatch.functions.expressions import alias_columns
from duewatch.session import run_concurrently
from duewatch.sources.csv_files import read_csv_export
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.schemas import EXPORT_SCHEMAS, EXPORTS, TEXT
from duewatch.sources.scratch import store
from duewatch.sources.tables import Tables


@dataclass(frozen=True)
class Exports:
    """The location of each table's CSV file or directory, from ``paths`` or by default ``raw_dir/<table>.csv``.

    The tables in ``single_line`` are declared to have one record per line, which saves a pass over their files.
    """

    raw_dir: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    single_line: Collection[str] = ()

    def __post_init__(self) -> None:
        if unknown := sorted({*self.paths, *self.single_line} - set(EXPORTS)):
            raise InputError(
                f"There is no table {', '.join(unknown)}. The tables are {', '.join(EXPORTS)}."
            )
        if self.raw_dir is None and (
            missing := [name for name in EXPORTS if name not in self.paths]
        ):
            raise InputError(
                f"Without a raw folder, these tables need a path: {', '.join(missing)}."
            )

    def location(self, name: str) -> str:
        return self.paths.get(name, f"{self.raw_dir}/{name}.csv")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_csv_export(
            spark, name, self.location(name), name in self.single_line
        )


def ingest_exports(spark: SparkSession, exports: Exports, tables_dir: str) -> Tables:
    """Write each export as a typed table, overwriting any existing one.

    All headers are validated first, so a missing file or column leaves the existing tables unchanged.
    """
    tables = Tables(spark, tables_dir)
    export_dfs = run_concurrently(
        spark, *(partial(exports.read, spark, name) for name in EXPORTS)
    )
    try:
        run_concurrently(
            spark,
            *(
                partial(store, df, tables.location(name))
                for name, df in zip(EXPORTS, export_dfs)
            ),
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(error.getMessageParameters()["errorMessage"]) from None
    return tables


def _typed_value_sql(column: StructField) -> str:
    """Return SQL for a (string, bigint, double) triple with the value in the cheapest lossless type, others null."""
    if isinstance(column.dataType, IntegralType):
        return f"string(NULL), bigint({column.name}), double(NULL)"
    if isinstance(column.dataType, FractionalType):
        return f"string(NULL), bigint(NULL), double({column.name})"
    return f"string({column.name}), bigint(NULL), double(NULL)"


def profile_columns(tables: Tables) -> DataFrame:
    """Return row, null and exact distinct counts for every column of the nine tables, plus total length for strings.

    All tables are unpivoted and counted by column and value, which avoids skew from repeated values.
    """
    columns = list(
        enumerate(
            (table, column)
            for table, schema in EXPORT_SCHEMAS.items()
            for column in schema
        )
    )

    def unpivot_table(name: str) -> DataFrame:
        exprs = [
            f"{index}, {_typed_value_sql(column)}"
            for index, (table, column) in columns
            if table == name
        ]
        return tables[name].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (number, text, whole, real)"
        )

    is_null = "text IS NULL AND whole IS NULL AND real IS NULL"
    counts = (
        reduce(DataFrame.union, map(unpivot_table, EXPORTS))
        .groupBy("number", "text", "whole", "real")
        .count()
    )
    column_stats = counts.groupBy("number").agg(
        *alias_columns(
            row_count="sum(count)",
            null_count=f"sum(count) FILTER (WHERE {is_null})",
            distinct_count=f"count_if(NOT ({is_null}))",
            chars="sum(count * length(text))",
        )
    )
    column_metadata = create_local_dataframe(
        tables.spark,
        (
            (index, table, column.name, column.dataType == TEXT)
            for index, (table, column) in columns
        ),
        "number int, table_name string, column_name string, is_text boolean",
    )
    report = column_metadata.join(column_stats, "number", "left").fillna(0)
    return report.selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "if(is_text, chars, NULL) AS total_chars",
    )
