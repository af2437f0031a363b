"""Tables of a few values that the application already holds, such as a model's coefficients."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so that Spark knows its size and needs no Python worker.

    Each row is a sequence of values in schema order, or a mapping by column name whose extra keys are ignored.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
