"""Write and read token ID shards stored in training order.

Documents are concatenated in ID order, each followed by the end token, and split into fixed-length sequences.
A keyed permutation assigns each sequence a slot (its position in training order). Shard k is a raw array of
little-endian token IDs holding the k-th range of slots at a fixed stride, so a trainer can read sequentially and
resume from a single offset.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from duewatch.errors import InputError
from duewatch.llm.permutation import FeistelPermutation
from duewatch.llm.runtime import (
    MATERIALIZE_CONF,
    make_arrow_udf,
    select_id_and_text,
    ship_package,
    materialize,
)
from duewatch.llm.texts import Texts, binary_array
from duewatch.llm.tokens import DocumentTokenizer
from duewatch.session import settings
from duewatch.sources.files import StoredPath
from duewatch.sources.local import create_local_dataframe

MANIFEST = "manifest.json"
_CHUNK_SCHEMA = "start long, size long, ids binary"
_CHUNK_TOKENS = 4096
_READ_BYTES = 4 << 20
# Rows are wide, so Spark's default batches of thousands of rows would each take tens of megabytes.
_WIDE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class TokenShards:
    """A fully written shard directory. The last sequence in document order is padded with the end token."""

    folder: str
    key: str
    dtype: str
    end_id: int
    n_tokens: int
    sequence_tokens: int
    shard_sequences: int

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        """Load the manifest from ``folder``, a URI or absolute path. Like ``read``, this does not require Spark."""
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/{MANIFEST}") as manifest:
            return cls(folder, **json.load(manifest))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)

    def location(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.bin"

    def read(
        self, slot: int = 0, end_slot: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first slot, token matrix) batches in training order from ``slot``, with one sequence per row."""
        end_slot = (
            self.n_sequences if end_slot is None else min(end_slot, self.n_sequences)
        )
        while slot < end_slot:
            shard, index_in_shard = divmod(slot, self.shard_sequences)
            shard_end = min((shard + 1) * self.shard_sequences, end_slot)
            filesystem, path = _resolve_filesystem(self.location(shard))
            with filesystem.open_input_file(path) as file:
                file.seek(index_in_shard * self.stride)
                while count := min(shard_end - slot, _READ_BYTES // self.stride + 1):
                    ids = np.frombuffer(file.read(count * self.stride), self.dtype)
                    yield slot, ids.reshape(count, self.sequence_tokens)
                    slot += count

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Read the shards into a DataFrame with one row per slot.

        Columns are ``slot``, ``shard``, ``byte_offset``, ``sequence``, ``n_tokens`` (excluding padding) and ``ids``.
        """

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                for first_slot, ids in self.read(
                    shard * self.shard_sequences, (shard + 1) * self.shard_sequences
                ):
                    slots = first_slot + np.arange(len(ids))
                    rows = binary_array(
                        ids.ravel(), np.arange(len(ids) + 1) * self.sequence_tokens
                    )
                    yield pa.record_batch(
                        {
                            "slot": slots,
                            "sequence": self.order.backward(slots),
                            "ids": rows,
                        }
                    )

        ship_package(spark)
        shard_ids_df = spark.range(self.n_shards, numPartitions=max(self.n_shards, 1))
        return shard_ids_df.mapInArrow(
            read_shards, "slot long, sequence long, ids binary"
        ).selectExpr(
            "slot",
            f"slot div {self.shard_sequences} AS shard",
            f"slot % {self.shard_sequences} * {self.stride} AS byte_offset",
            "sequence",
            f"least({self.n_tokens} - sequence * {self.sequence_tokens}, {self.sequence_tokens}) AS n_tokens",
            "ids",
        )


def _build_token_stream(
    docs: DataFrame, tokenizer: DocumentTokenizer, dtype: str
) -> tuple[DataFrame, int]:
    """Tokenize documents in order. Return materialized (``start``, ``size``, ``ids``) chunks and the token count."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for _, ids, _ in tokenizer.encode(batches):
            chunk_offsets = np.append(np.arange(0, len(ids), _CHUNK_TOKENS), len(ids))
            spans = {
                "start": token_offset + chunk_offsets[:-1],
                "size": np.diff(chunk_offsets),
            }
            yield pa.record_batch(
                {**spans, "ids": binary_array(ids.astype(dtype), chunk_offsets)}
            )
            token_offset += len(ids)

    # The order of duplicate rows is irrelevant, so salt with the source partition ID to reduce skew.
    texts = select_id_and_text(docs).withColumns(
        {"tie": xxhash64("text"), "source": spark_partition_id()}
    )
    sorted_df = (
        texts.repartitionByRange("doc_id", "tie", "source")
        .sortWithinPartitions("doc_id", "tie")
        .select("text")
    )
    stream = sorted_df.mapInArrow(tokenize_partition, _CHUNK_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    with settings(docs.sparkSession, _WIDE_ROW_CONF):
        stream = materialize(stream, "tokens")
    sizes = dict(sorted(stream.groupBy("part").sum("size").collect()))
    offsets_df = create_local_dataframe(
        docs.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=0)),
        "part int, first long",
    )
    chunks_df = stream.join(broadcast(offsets_df), "part").selectExpr(
        "first + start AS start", "size", "ids"
    )
    return chunks_df, sum(sizes.values())


def _split_at_sequence_boundaries(stream: DataFrame, shards: TokenShards) -> DataFrame:
    """Pad the stream and split it at sequence boundaries into fragments keyed by ``shard``, ``slot`` and ``start``."""
    spark = stream.sparkSession
    length = shards.sequence_tokens
    itemsize = np.dtype(shards.dtype).itemsize
    if pad_length := -shards.n_tokens % length:
        padding_row = (
            shards.n_tokens,
            pad_length,
            np.full(pad_length, shards.end_id, shards.dtype).tobytes(),
        )
        stream = stream.unionByName(
            create_local_dataframe(spark, [padding_row], _CHUNK_SCHEMA)
        )
    slot_udf = make_arrow_udf(
        spark,
        lambda indices: pa.array(shards.order.forward(indices.to_numpy())),
        "long",
    )
    exploded_df = stream.selectExpr(
        "*",
        f"explode(sequence(start div {length}, (start + size - 1) div {length})) AS number",
    )
    start_expr = f"greatest(start, number * {length})"
    end_expr = f"(number + 1) * {length}"
    ids_expr = f"substr(ids, int(({start_expr} - start) * {itemsize} + 1), int(({end_expr} - {start_expr}) * {itemsize}))"
    fragments = exploded_df.selectExpr(
        "number", f"{start_expr} AS start", f"{ids_expr} AS ids"
    ).withColumn("slot", slot_udf("number"))
    return fragments.selectExpr(
        f"slot div {shards.shard_sequences} AS shard", "slot", "start", "ids"
    )


def _write_shards(fragments: DataFrame, shards: TokenShards, shard_ids: range) -> None:
    """Write one shard per task. Each attempt writes a unique temporary file and renames it, so attempts cannot mix."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        filesystem, path = _resolve_filesystem(
            shards.location(first_batch["shard"][0].as_py())
        )
        temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            for batch in chain([first_batch], batches):
                file.write(Texts.of(batch["ids"]).data)
        filesystem.move(temp_path, path)
        yield first_batch.select(["shard"])[:1]

    selected_df = fragments.where(col("shard").between(shard_ids[0], shard_ids[-1]))
    partitioned_df = selected_df.repartitionById(
        len(shard_ids), (col("shard") - shard_ids[0]).cast("int")
    )
    with settings(fragments.sparkSession, MATERIALIZE_CONF | _WIDE_ROW_CONF):
        partitioned_df.sortWithinPartitions("slot", "start").mapInArrow(
            write_shard, "shard long"
        ).count()


def write_token_shards(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: str,
    key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 3,
) -> TokenShards:
    """Write the tokenized corpus to a new ``folder``, with sequences permuted by ``key``. Write the manifest last.

    The output is byte-identical regardless of input order or partitioning: null IDs sort first, and ties on ID are
    broken by text hash. A null or empty text produces only the end token, duplicate rows are kept, and an empty input
    produces no shards. Token IDs take two bytes if the vocabulary fits, and four otherwise.

    Shards are written in up to ``waves`` passes, so shuffle files hold only one pass's tokens at a time.
    """
    target = StoredPath(docs.sparkSession, folder)
    if (target / MANIFEST).exists():
        raise InputError(f"{folder} already holds a complete set of shards.")
    dtype = "<u2" if tokenizer.n_ids <= 1 << 16 else "<u4"
    stream, n_tokens = _build_token_stream(docs, tokenizer, dtype)
    shards = TokenShards(
        target.uri(),
        key,
        dtype,
        tokenizer.end_id,
        n_tokens,
        sequence_tokens,
        shard_sequences,
    )
    (target / "_STARTED").write_text()
    shard_ids = range(shards.n_shards)
    shards_per_wave = -(-shards.n_shards // waves) or 1
    for start in shard_ids[::shards_per_wave]:
        _write_shards(
            _split_at_sequence_boundaries(stream, shards),
            shards,
            shard_ids[start : start + shards_per_wave],
        )
    (target / MANIFEST).write_json(
        {name: value for name, value in asdict(shards).items() if name != "folder"}
    )
    return shards
