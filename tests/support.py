"""Helpers for building small inputs and comparing results."""

import math
import os
import time
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from duewatch.definitions import load_sql_definitions
from duewatch.sources.schemas import SCHEMAS

INPUT_TABLES = [name for name in SCHEMAS if name != "order_master"]
REFERENCE_QUERIES = load_sql_definitions()

# Exercise the large-input code paths on small inputs: shuffle joins and multiple partitions per running total.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed at a specific point."""


def stop(*_arguments, **_options):
    raise SimulatedCrash("stopped by the test")


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(name: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples using the named table's schema. Omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        dict(row if isinstance(row, dict) else zip(schema.names, row)) for row in rows
    ]
    for record in records:
        for field in schema:
            if pa.types.is_decimal(field.type) and record.get(field.name) is not None:
                record[field.name] = Decimal(str(record[field.name]))
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict | tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_input(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def split_round_robin(table: pa.Table, n_batches: int) -> list[pa.Table]:
    """Split rows round-robin so that adjacent duplicates and record versions end up in different batches."""
    return [
        table.take(list(range(offset, len(table), n_batches)))
        for offset in range(n_batches)
    ]


def write_stream_input(input_dir: Path, *batches: pa.Table) -> str:
    """Write one Parquet file per batch to a stream's input directory, in order."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for batch in batches:
        pq.write_table(batch, input_dir / ".arriving")
        (input_dir / ".arriving").rename(input_dir / f"{time.time_ns()}.parquet")
        time.sleep(0.01)
    return str(input_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB."""
    return run_sql(data_dir, REFERENCE_QUERIES[name])


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = records(table)
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def column(table: DataFrame | pa.Table, key_col: str, value_col: str) -> dict:
    return {key: row[value_col] for key, row in index_by_key(table, key_col).items()}


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    actual_items, expected_items = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_items == expected_items

    def sort_key(row: dict) -> list[str]:
        return [repr(value) for value in row.values() if not isinstance(value, float)]

    actual_items, expected_items = (
        sorted(table.to_pylist(), key=sort_key) for table in tables
    )
    assert len(actual_items) == len(expected_items)
    for left, right in zip(actual_items, expected_items):
        assert all(map(_is_close, left.values(), right.values())), f"\n{left}\n{right}"


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
