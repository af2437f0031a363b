"""What the forest and the boosted trees share: their bins, their binned rows, and their form as a Spark ML model."""

import json
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, unwrap_udt

from duewatch.columns import LABEL, NUMERIC_FEATURES, SEED
from duewatch.features.encoding import FEATURES_COL
from duewatch.functions.expressions import alias_columns
from duewatch.models import binned
from duewatch.session import run_concurrently
from duewatch.sources.files import StoredPath
from duewatch.sources.local import create_local_dataframe
from duewatch.sources.scratch import new_scratch_path

# The tasks carry their functions with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(binned)

Ensemble = RandomForestClassificationModel | GBTClassificationModel

EPSILON = np.finfo(float).eps
_BINS, _BIN_SAMPLE_ROWS = 32, 10_000
# For each kind of ensemble: the class of its trees, and their measure of impurity.
_BASE_LEARNERS = {
    RandomForestClassificationModel: (
        "classification.DecisionTreeClassificationModel",
        "gini",
    ),
    GBTClassificationModel: ("regression.DecisionTreeRegressionModel", "variance"),
}
_NODE_SCHEMA = """
    treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int, featureIndex int, leftCategoriesOrThreshold array<double>
"""


def _edges(
    values: Sequence[tuple[float, float]], expected_weight: float, bins: int
) -> np.ndarray:
    """Bins of about equal weight for the sampled non-zero values of a slot; the weight they lack is that of 0."""
    weights: dict[float, float] = {}
    for value, weight in values:
        weights[value] = weights.get(value, 0) + weight
    if (rest := expected_weight - sum(weights.values())) > 100 * EPSILON * len(values):
        weights[0.0] = rest
    ordered = sorted(weights)
    stride = expected_weight / bins
    edges, passed, wanted = [], 0.0, stride
    for lower, upper in zip(ordered, ordered[1:]):
        passed += weights[lower]
        if len(ordered) <= bins or abs(passed - wanted) < abs(
            passed + weights[upper] - wanted
        ):
            edges.append((lower + upper) / 2)
            wanted += stride
    return np.array(edges)


def _unpack_vectors(examples: DataFrame) -> DataFrame:
    vector = unwrap_udt(FEATURES_COL)
    return examples.select(
        vector["indices"].alias("indices"),
        vector["values"].alias("values"),
        LABEL,
        "weight",
    )


def compute_bin_edges(examples: DataFrame) -> list[np.ndarray]:
    """The edges of every slot's bins, from the same seeded sample that Spark's tree learners place theirs on."""
    spark = examples.sparkSession
    rows, weight = examples.selectExpr("count(*)", "sum(weight)").first()
    fraction = min(_BIN_SAMPLE_ROWS / rows, 1)
    sample = examples
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
        drawn = examples._jdf.javaRDD().sample(False, fraction, seed)
        sample = DataFrame(
            spark._jsparkSession.createDataFrame(drawn, examples._jdf.schema()), spark
        )
    entries = _unpack_vectors(sample).selectExpr(
        "indices", "weight", "posexplode(values) AS (place, value)"
    )
    by_slot = entries.where("value != 0").groupBy(
        *alias_columns(slot="nvl(indices[place], place)")
    )
    found = dict(
        by_slot.agg(*alias_columns(seen="collect_list((value, weight))")).collect()
    )
    width = examples.first()[FEATURES_COL].size
    return [
        _edges(found.get(slot, ()), fraction * weight, min(_BINS, rows))
        for slot in range(width)
    ]


def materialize_partitions(items: RDD) -> RDD:
    """Shuffle each partition to itself. It is then computed once, and later tasks do not carry the plan behind it."""
    numbered = items.mapPartitionsWithIndex(
        lambda partition, own: ((partition, item) for item in own)
    )
    return numbered.partitionBy(items.getNumPartitions(), int).values()


def build_binned_blocks(examples: DataFrame, edges: Sequence[np.ndarray]) -> RDD:
    """Exactly one stored block of ``binned.packed`` for each partition of the examples."""
    spark = examples.sparkSession
    indicators = len(edges) - len(NUMERIC_FEATURES)
    packed = _unpack_vectors(examples).mapInArrow(
        partial(binned.packed, indicators, edges[indicators:]), "block binary"
    )
    pickled = getattr(packed._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.BINARY()
    )
    return materialize_partitions(
        RDD(pickled.javaRDD(), spark.sparkContext, CPickleSerializer())
    )


class BinnedRows(NamedTuple):
    """Examples as the trees learn from them: every slot's bin edges, the blocks, and the rows in the largest one."""

    spark: SparkSession
    edges: list[np.ndarray]
    blocks: RDD
    most_rows: int


def build_binned_dataset(examples: DataFrame | BinnedRows) -> BinnedRows:
    """Bin rows of an ``Encoder``'s vector, the label and a ``weight`` once, for any number of fits."""
    if isinstance(examples, BinnedRows):
        return examples
    edges = compute_bin_edges(examples)
    blocks = build_binned_blocks(examples, edges)
    return BinnedRows(
        examples.sparkSession,
        edges,
        blocks,
        blocks.map(lambda block: len(block.get("sign", ()))).max(),
    )


def to_spark_model(
    spark: SparkSession,
    kind: type[Ensemble],
    nodes: Iterable[tuple],
    weights: Sequence[float],
    slots: int,
    **params: float | str,
) -> Ensemble:
    """Save the trees in the format of Spark ML and load them, so that Spark scores and stores them."""
    member, impurity = _BASE_LEARNERS[kind]

    def metadata(name: str, uid: str, **more: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": uid,
            "timestamp": 0,
            "sparkVersion": "4.1.2",
        }
        return json.dumps(
            origin | {"paramMap": {}, "defaultParamMap": {"impurity": impurity}} | more
        )

    folder = new_scratch_path(spark, "trees")
    sizes = {"numFeatures": slots, "numClasses": 2, "numTrees": len(weights)}
    about = {"paramMap": {"labelCol": LABEL, "seed": SEED, **params}, **sizes}
    text = metadata(
        f"classification.{kind.__name__}", folder.rpartition("/")[2], **about
    )
    members = [
        (number, metadata(member, f"tree{number}"), weight)
        for number, weight in enumerate(weights)
    ]
    members = create_local_dataframe(
        spark, members, "treeID int, metadata string, weights double"
    )
    nodes = create_local_dataframe(spark, nodes, _NODE_SCHEMA)
    split = struct(*nodes.columns[-2:], lit(-1).alias("numCategories")).alias("split")
    nodes = nodes.select(
        "treeID", struct(*nodes.columns[1:-2], split).alias("nodeData")
    )
    run_concurrently(
        spark,
        lambda: StoredPath(spark, f"{folder}/metadata/part-00000").write_text(text),
        lambda: members.coalesce(1).write.parquet(f"{folder}/treesMetadata"),
        lambda: nodes.coalesce(1).write.parquet(f"{folder}/data"),
    )
    return kind.read().session(spark).load(folder)
