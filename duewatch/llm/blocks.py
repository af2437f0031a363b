"""Corpus-wide queries over every word, window or shingle, without shuffling one row per occurrence.

The corpus is materialized once as blocks of a few megabytes, bucketed by block. Each block pre-aggregates its keys
and sends them as packed records, in one message per key range. The range's reducer (its ``owner``) reads all its
messages and returns a response for every record. Responses are cogrouped with their source block without shuffling
any text. They arrive in request order, so neither records nor responses need to carry key positions.

Even for a hot key, the reducer receives only one record per block.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, octet_length

from duewatch.llm.arrays import sizes_to_offsets, run_offsets
from duewatch.llm.runtime import MATERIALIZE_CONF, materialize
from duewatch.llm.texts import Texts, binary_array
from duewatch.session import settings
from duewatch.sources.scratch import new_scratch_path

MESSAGE_SCHEMA = "owner long, block long, body binary"
BLOCK_BYTES = 4 << 20
# Added to each row's text size, which also caps the number of rows in a block.
ROW_OVERHEAD_BYTES = 128


def _assign_block_ids(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 24
    cumulative_bytes = 0
    for batch in batches:
        offsets = cumulative_bytes + sizes_to_offsets(
            batch["n_bytes"].to_numpy() + ROW_OVERHEAD_BYTES
        )
        cumulative_bytes = offsets[-1]
        yield batch.append_column(
            "block", pa.array(first_block_id + offsets[:-1] // block_bytes)
        )


def _write_bucketed_blocks(df: DataFrame) -> DataFrame:
    """Write rows bucketed by block. This needs a catalog table, dropped at once as the scan keeps the bucket spec."""
    spark = df.sparkSession
    table_name = f"duewatch_blocks_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(key)) for key in limit_keys), "block"
    )
    with settings(spark, MATERIALIZE_CONF):
        writer.saveAsTable(
            table_name, format="parquet", path=new_scratch_path(spark, "blocks")
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@dataclass(frozen=True)
class Blocks:
    """Materialized rows with a ``text``, a unique ``row`` id and a ``block`` id. A text never spans blocks."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def store(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        sized_df = df.withColumns(
            {"row": monotonically_increasing_id(), "n_bytes": octet_length("text")}
        )
        assigned_df = sized_df.mapInArrow(
            partial(_assign_block_ids, block_bytes),
            f"{sized_df.schema.toDDL()}, block long",
        )
        blocks_df = _write_bucketed_blocks(assigned_df)
        return cls(
            blocks_df, *blocks_df.selectExpr("count(*)", "nvl(sum(n_bytes), 0)").first()
        )

    def owners(self, bytes_per_reducer: int) -> int:
        """Return the number of reducers needed for each to handle the keys of about ``bytes_per_reducer`` of text."""
        return self.n_bytes // bytes_per_reducer + 1

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block, sorted by ``row`` for a deterministic order."""
        return self.rows.groupBy("block").applyInArrow(
            lambda block: func(block.sort_by("row")), schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the rows of ``other_df`` with the same block id."""
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, other_rows: func(block.sort_by("row"), other_rows), schema
        )

    def map_answered(
        self, responses: list["Answers"], func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and one array per query, holding a response for each record the block sent."""
        dtypes = [response.dtype for response in responses]
        messages_df, *other_dfs = (
            response.letters.withColumn("question", lit(i))
            for i, response in enumerate(responses)
        )
        for other_df in other_dfs:
            messages_df = messages_df.unionByName(other_df)

        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by(
                [("question", "ascending"), ("owner", "ascending")]
            )
            bodies = Texts.of(messages["body"])
            splits = bodies.bounds[
                np.searchsorted(
                    messages["question"].to_numpy(), np.arange(1, len(dtypes))
                )
            ]
            return func(
                block,
                *(
                    chunk.view(dtype)
                    for chunk, dtype in zip(np.split(bodies.data, splits), dtypes)
                ),
            )

        return self.map_with(messages_df, process_block, schema)


@dataclass(frozen=True)
class Answers:
    letters: DataFrame
    dtype: DTypeLike


def build_messages(
    block: pa.Table, owners: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a block's records into one ``MESSAGE_SCHEMA`` row per reducer. Records must be sorted by ``owners``."""
    offsets = run_offsets(owners)
    block_ids = np.full(len(offsets) - 1, block["block"][0].as_py())
    reducer_ids = owners[offsets[:-1]].astype(np.int64)
    return pa.table(
        {
            "owner": reducer_ids,
            "block": block_ids,
            "body": binary_array(records, offsets),
        }
    )


def process_messages(
    messages_df: DataFrame,
    record_dtype: DTypeLike,
    handler: Callable[[np.ndarray, np.ndarray], np.ndarray],
    response_dtype: DTypeLike,
) -> Answers:
    """Call ``handler`` once per reducer with its records and their source block ids, and materialize the responses."""

    def build_responses(messages: pa.Table) -> pa.Table:
        bodies = Texts.of(messages["body"])
        offsets = bodies.bounds // np.dtype(record_dtype).itemsize
        responses = handler(
            bodies.data.view(record_dtype),
            np.repeat(messages["block"].to_numpy(), np.diff(offsets)),
        )
        return messages.select(["owner", "block"]).append_column(
            "body", binary_array(responses.astype(response_dtype), offsets)
        )

    return Answers(
        materialize(
            messages_df.groupBy("owner").applyInArrow(build_responses, MESSAGE_SCHEMA),
            "answers",
        ),
        response_dtype,
    )
