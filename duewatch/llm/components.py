"""Connected components of a graph that is too large to collect to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.runtime import materialize


def find_connected_components(graph_df: DataFrame) -> DataFrame:
    """Given edges between ids ``a`` and ``b``, map each ``node`` to its ``root``, the smallest id in its component.

    Roots themselves are omitted. Edges always point to the smaller id. In each iteration, a node jumps to its smallest
    parent's smallest parent and reattaches its other parents to the smallest one. Both operations preserve components
    and shorten paths by a constant factor, until only star graphs remain. A node's neighbours are only ever aggregated
    with a minimum.
    """
    edges_df = graph_df.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        min_parents_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        rewired_df = (
            edges_df.join(min_parents_df, "node")
            .join(min_parents_df.toDF("root", "beyond"), "root", "left")
            .selectExpr(
                "if(root = lowest, node, root) AS node",
                "if(root = lowest, nvl(beyond, root), lowest) AS root",
                "root != lowest OR beyond IS NOT NULL AS moved",
            )
        )
        next_edges_df = materialize(
            rewired_df.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            "components",
        )
        edges_df = next_edges_df.drop("moved")
        if not next_edges_df.where("moved").count():
            return edges_df
