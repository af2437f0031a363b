"""Exact deduplication against a history of digests, stored as sharded minimal perfect hash tables.

Texts are duplicates if they are identical after ASCII lowercasing. Each group of duplicates keeps the row with the
largest ``doc_id`` as its canonical record (``winner``).
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from duewatch.llm.bits import RankedBits
from duewatch.llm.perfect_hash import PerfectHash
from duewatch.llm.runtime import (
    make_arrow_udf,
    select_id_and_text,
    deduplicate_by_digest,
    ship_package,
    materialize,
    sanitize_text,
)
from duewatch.llm.texts import Texts
from duewatch.sources.files import StoredPath
from duewatch.sources.scratch import new_scratch_path

DIGESTS_PER_SHARD = 1 << 14
_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, digests binary, winners array<long>, copies array<long>"
# A shard's lookups are salted into groups of about this size, in case the input is far larger than the history.
_LOOKUPS_PER_GROUP = 1 << 18


def _digest_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return Texts.of(column).data.view("<u8").reshape(-1, 4)


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_shards))


def _build_shard(groups: pa.Table) -> pa.Table:
    digests = _digest_matrix(groups["digest"])
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    shard = {
        "shard": groups["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits.words.tobytes(),
        "digests": digests[slot_order].tobytes(),
        "winners": groups["winner"].take(slot_order).to_pylist(),
        "copies": groups["copies"].take(slot_order).to_pylist(),
    }
    return pa.Table.from_pylist([shard])


def _look_up_in_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_ids = counts = pa.nulls(len(asked), pa.int64())
    if len(shard):
        bits = RankedBits(Texts.of(shard["bits"]).data.view("<u8"))
        digests = _digest_matrix(asked["digest"])
        slots = PerfectHash(shard["level_sizes"][0].as_py(), bits).slots(digests)
        is_match = (slots >= 0) & (
            _digest_matrix(shard["digests"])[slots] == digests
        ).all(axis=1)
        matched_slots = pa.array(slots, mask=~is_match)
        canonical_ids, counts = (
            shard[name][0].values.take(matched_slots) for name in ("winners", "copies")
        )
    result = asked.drop_columns(["shard", "salt"])
    return result.append_column("known_winner", canonical_ids).append_column(
        "known_copies", counts
    )


@dataclass(frozen=True)
class History:
    """An index of the distinct digests seen so far. Each slot holds a full digest, its canonical id and its count."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "History":
        ship_package(spark)
        n_shards = StoredPath(spark, f"{path}/history.json").read_json()["shards"]
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), n_shards)

    @classmethod
    def write(
        cls, groups: DataFrame, path: str, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "History":
        """Index rows with a unique ``digest``, its ``winner`` and ``copies``, and write them to a new directory."""
        spark = groups.sparkSession
        groups = materialize(
            groups.select("digest", "winner", "copies"), "digest-groups"
        )
        n_shards = groups.count() // digests_per_shard + 1
        by_shard = groups.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
        by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA).write.parquet(
            f"{path}/shards"
        )
        StoredPath(spark, f"{path}/history.json").write_json({"shards": n_shards})
        return cls.read(spark, path)

    def groups(self) -> DataFrame:
        """Explode the shards into one row of ``digest``, ``winner`` and ``copies`` per slot."""
        slot_expr = "struct(substr(digests, 32 * i + 1, 32) AS digest, winners[i] AS winner, n AS copies)"
        return self.shards.selectExpr(
            f"inline(transform(copies, (n, i) -> {slot_expr}))"
        )

    def look_up(self, asked: DataFrame, max_digests: int) -> DataFrame:
        """Add ``known_winner`` and ``known_copies`` to up to ``max_digests`` distinct digests (null if unseen)."""
        n_salts = max_digests // (self.n_shards * _LOOKUPS_PER_GROUP) + 1
        salt = pmod(F.hash("digest"), lit(n_salts))
        lookups_df = asked.withColumns(
            {"shard": _shard_id(self.n_shards), "salt": salt}
        )
        salted_shards_df = self.shards.withColumn(
            "salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        cogrouped = lookups_df.groupBy("shard", "salt").cogroup(
            salted_shards_df.groupBy("shard", "salt")
        )
        schema = f"{asked.schema.toDDL()}, known_winner long, known_copies long"
        return cogrouped.applyInArrow(_look_up_in_shard, schema)


def _normalized_text_digest(spark: SparkSession) -> Column:
    """Return the SHA-256 digest of the ASCII-lowercased text.

    Uses a UDF because Spark's ``lower`` also changes non-ASCII letters and ``translate`` is several times slower.
    """

    def hash_lowercased(texts: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(text.as_py().lower()).digest()
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(digests, pa.binary())

    return make_arrow_udf(spark, hash_lowercased, "binary")(sanitize_text())


def _materialize_digests(docs: DataFrame) -> DataFrame:
    digests_df = select_id_and_text(docs).select(
        "doc_id", _normalized_text_digest(docs.sparkSession).alias("digest")
    )
    return materialize(
        digests_df.withColumn("row", monotonically_increasing_id()), "digests"
    )


def _aggregate_by_digest(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy("digest").agg(
        F.max("doc_id").alias("winner"), count("*").alias("copies")
    )


def write_dedup_history(
    docs: DataFrame,
    path: str,
    prior_history: History | None = None,
    digests_per_shard: int = DIGESTS_PER_SHARD,
) -> History:
    """Write the digests of ``docs`` merged with ``prior_history``, so previously processed text is never reread."""
    groups = _aggregate_by_digest(_materialize_digests(docs))
    if prior_history:
        by_digest = groups.unionByName(prior_history.groups()).groupBy("digest")
        groups = by_digest.agg(
            F.max("winner").alias("winner"), F.sum("copies").alias("copies")
        )
    return History.write(groups, path, digests_per_shard)


def find_exact_copies(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` per row.

    Each distinct digest is looked up in the history and verified against all 32 bytes in its slot. A match joins the
    existing duplicate group, and unseen digests form new groups. If no history is given, one is built from the lower
    half of the id range and the remaining rows are treated as new; the result does not depend on the split point.

    Null and empty texts are equal. A null id ranks below every other id. Identical rows are each counted, but only
    one is kept. If a new row has the same id as the canonical record in the history, the existing record is kept.
    """
    spark = docs.sparkSession
    digests_df = _materialize_digests(docs)
    n_rows, midpoint_id = digests_df.selectExpr(
        "count(*)", "min(doc_id) div 2 + max(doc_id) div 2"
    ).first()
    in_history = lit(False)
    if history is None:
        in_history = coalesce(col("doc_id") <= midpoint_id, lit(False))
        history = History.write(
            _aggregate_by_digest(digests_df.where(in_history)),
            new_scratch_path(spark, "history"),
        )

    max_id_row = F.max(struct("doc_id", "row", in_history.alias("recorded")))
    distinct_df = digests_df.groupBy("digest").agg(
        max_id_row.alias("best"), count_if(~in_history).alias("arrivals")
    )
    is_new_canonical = "known_copies IS NULL OR nvl(best.doc_id > known_winner, best.doc_id IS NOT NULL)"
    groups = history.look_up(distinct_df, n_rows).selectExpr(
        "digest",
        "greatest(known_winner, if(best.recorded, NULL, best.doc_id)) AS keep_id",
        "nvl(known_copies, 0) + arrivals AS group_size",
        f"if(best.recorded OR {is_new_canonical}, best.row, NULL) AS keep_row",
    )
    joined_df = digests_df.join(groups, "digest")
    return joined_df.selectExpr(
        "doc_id", "keep_id", "group_size", "row <=> keep_row AS kept", "digest"
    )


def drop_exact_copies(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Drop exact duplicates, returning the rows that ``find_exact_copies`` keeps with all their columns."""
    return deduplicate_by_digest(
        docs,
        find_exact_copies(docs, history).where("kept"),
        _normalized_text_digest(docs.sparkSession),
    )
