"""Cluster bucketed weighted sets by verified similarity, without comparing all pairs in a bucket.

Each iteration compares a bucket's members with a few pivots, then removes those pivots. A pair is skipped only if it
is already in one cluster (the ``class`` column) or provably below the threshold, so the clusters match those of an
all-pairs comparison.

Pruning uses an upper bound on overlap. At threshold t, two sets must overlap by t / (1 + t) of their combined
``total`` weight. The overlap cannot exceed either set's ``shared`` weight, which is the weight of its terms that also
occur in another set.

When many sets are similar but below the threshold, their bucket is still oversized after the first pivot. Prefix
filtering then rebuckets its members by their rarest terms. Two similar sets share the bucket of their rarest common
term, where only terms that are no rarer count towards the bound. This prunes sets that only share boilerplate.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from duewatch.llm.arrays import sizes_to_offsets
from duewatch.llm.components import find_connected_components
from duewatch.llm.runtime import make_arrow_udf, materialize
from duewatch.llm.texts import list_array, struct_array
from duewatch.llm.weighted_minhash import common_weight

# A set's shared ``terms`` are packed records sorted by ``term``.
SHARED_TERM_DTYPE = np.dtype([("term", "<u8"), ("weight", "<f4"), ("frequency", "<f4")])
WEIGHTED_SET_SCHEMA = (
    "node long, total double, shared double, buckets array<long>, terms binary"
)
ROUNDING_TOLERANCE = 1e-9
_MEMBER_COLUMNS = ("bucket", "shared", "node", "class", "total")
_PIVOT_GROWTH = 8


def _unpack_terms(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), SHARED_TERM_DTYPE) for packed in column]


def _common_weights(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(
        map(common_weight, _unpack_terms(left), _unpack_terms(right)), pa.float64()
    )


def _select_prefix_terms(column: pa.Array, needed: pa.Array) -> pa.Array:
    """Select each set's terms, rarest first, while the suffix weight from that term on is at least ``needed``."""
    buckets, overlap_bounds = [], []
    for terms, min_overlap in zip(_unpack_terms(column), needed.to_pylist()):
        terms = terms[np.argsort(terms["frequency"], kind="stable")]
        suffix_weights = np.cumsum(terms["weight"][::-1], dtype=np.float64)[::-1]
        buckets.append(terms["term"][suffix_weights >= min_overlap].view(np.int64))
        overlap_bounds.append(suffix_weights[suffix_weights >= min_overlap])
    entries = struct_array(
        bucket=np.concatenate(buckets), shared=np.concatenate(overlap_bounds)
    )
    return list_array(
        entries, sizes_to_offsets(np.array([len(bucket_ids) for bucket_ids in buckets]))
    )


def _bucket_by_prefix_terms(sets_df: DataFrame, threshold: float) -> DataFrame:
    prefix_udf = make_arrow_udf(
        sets_df.sparkSession,
        _select_prefix_terms,
        "array<struct<bucket: long, shared: double>>",
    )
    prefixes_df = sets_df.withColumn(
        "entries", prefix_udf("terms", col("total") * threshold)
    )
    return prefixes_df.selectExpr("inline(entries)", "node", "class", "total")


def _with_pivots(
    members_df: DataFrame, overlap_ratio: float, iteration: int
) -> DataFrame:
    """Materialize the bucket members that could still produce an edge, flagging this iteration's pivots.

    The first pivot is the member with the most shared weight above its required overlap, and usually matches all the
    others. Later pivots are sampled from outside the bucket's largest cluster, more in each iteration. A bucket
    ``is_crowded`` if it has more members outside that cluster than pivots; all other buckets finish in this iteration.
    """
    cluster_stats_df = members_df.groupBy("bucket", "class").agg(
        F.count("*").alias("size"),
        expr(f"max(shared - {overlap_ratio} * total) AS offer"),
        F.min("total").alias("total"),
    )
    bucket_stats_df = cluster_stats_df.groupBy("bucket").agg(
        expr("max_by(class, (size, offer, class)) AS largest_class"),
        expr("sum(size) - max(size) AS outsiders"),
        F.max("offer").alias("best_offer"),
        F.min("total").alias("least_total"),
    )
    is_sampled = f"pmod(xxhash64(node, {iteration}), ceil(outsiders / {_PIVOT_GROWTH**iteration})) = 0"
    is_pivot = (
        f"class != largest_class AND {is_sampled}"
        if iteration
        else "class = largest_class"
    )
    candidates_df = members_df.join(
        materialize(bucket_stats_df.where("outsiders > 0"), "buckets"), "bucket"
    ).where(
        f"shared >= {overlap_ratio} * (total + least_total) AND best_offer >= {overlap_ratio} * total"
    )
    flag_exprs = (
        f"{is_pivot} AS is_pivot",
        f"outsiders > {_PIVOT_GROWTH**iteration} AS is_crowded",
    )
    return materialize(
        candidates_df.selectExpr(*_MEMBER_COLUMNS, *flag_exprs), "members"
    )


def _find_cluster_edges(
    members_df: DataFrame, sets_df: DataFrame, overlap_ratio: float
) -> DataFrame:
    """Return an edge between the clusters of each similar pivot and member.

    Pivot terms are joined last, when a hot pivot's skewed partition is large enough to be split.
    """
    pivots_df = members_df.where("is_pivot").selectExpr(
        "bucket", "struct(node, class, total, shared) AS pivot"
    )
    pairs_df = (
        members_df.join(pivots_df, "bucket")
        .withColumn("needed", (col("total") + col("pivot.total")) * overlap_ratio)
        .where(
            "class != pivot.class AND least(shared, pivot.shared) >= needed AND (NOT is_pivot OR node > pivot.node)"
        )
        .selectExpr(
            "node",
            "pivot.node AS pivot_node",
            "class AS a",
            "pivot.class AS b",
            "needed",
        )
        .distinct()
    )
    terms_df = sets_df.select("node", "terms")
    pair_terms_df = pairs_df.join(terms_df, "node").join(
        terms_df.toDF("pivot_node", "pivot_terms"), "pivot_node"
    )
    overlap = make_arrow_udf(sets_df.sparkSession, _common_weights, "double")(
        "terms", "pivot_terms"
    )
    return materialize(
        pair_terms_df.where(overlap >= col("needed")).select("a", "b"), "links"
    )


def _relabel_clusters(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return (
        df.join(roots_df, "class", "left")
        .withColumn("class", coalesce("root", "class"))
        .drop("root")
    )


def cluster_by_similarity(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``node`` a cluster id (``class``) by single-linkage clustering on weighted Jaccard similarity.

    ``sets_df`` should be materialized and follow ``WEIGHTED_SET_SCHEMA``.
    """
    threshold -= ROUNDING_TOLERANCE
    overlap_ratio = threshold / (1 + threshold)
    clusters_df = sets_df.selectExpr("node", "node AS class")
    members_df = sets_df.selectExpr(
        "explode(buckets) AS bucket", "shared", "node", "node AS class", "total"
    )
    for iteration in count():
        members_df = _with_pivots(members_df, overlap_ratio, iteration)
        n_members, n_crowded = members_df.selectExpr(
            "count(*)", "count_if(is_crowded)"
        ).first()
        if not n_members:
            return clusters_df
        if iteration == 1 and n_crowded:
            active_nodes_df = members_df.groupBy("node", "class").agg(
                F.max("is_crowded").alias("is_crowded")
            )
            sets_df = materialize(sets_df.join(active_nodes_df, "node"), "open-sets")
            rebucketed_df = _bucket_by_prefix_terms(
                sets_df.where("is_crowded"), threshold
            )
            members_df = materialize(
                members_df.where("NOT is_crowded")
                .select(*_MEMBER_COLUMNS)
                .unionByName(rebucketed_df),
                "members",
            )
            continue
        edges_df = _find_cluster_edges(members_df, sets_df, overlap_ratio)
        members_df = members_df.where("is_crowded AND NOT is_pivot").select(
            *_MEMBER_COLUMNS
        )
        if edges_df.count():
            roots_df = find_connected_components(edges_df).toDF("class", "root")
            clusters_df = _relabel_clusters(clusters_df, roots_df)
            members_df = _relabel_clusters(members_df, roots_df)
        if not n_crowded:
            return clusters_df
