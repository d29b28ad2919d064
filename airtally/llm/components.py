"""Connected components, optimised for mostly small star graphs such as duplicates and aliases.

Each iteration links every node to its minimum neighbour, redirects the other edges to those
parents, and shortcuts parents to grandparents (Liu and Tarjan, 2019). Stars of any size converge in
one iteration, chains take a logarithmic number of iterations, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.skew import skew_aware_join
from airtally.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``source``, ``target``) to its component's minimum ``root``.

    Edges are undirected; self-loops and edges with a null endpoint are ignored. Root nodes get no
    row of their own. Every iteration is materialized to shared storage, and no task holds a whole
    component or a node's adjacency list.
    """
    edges = materialize(_canonicalize_edges(edges))
    while True:
        parents = materialize(
            edges.groupBy(F.col("source").alias("node")).agg(
                F.min("target").alias("root")
            )
        )
        with_source_parent = skew_aware_join(
            edges, parents.toDF("source", "parent"), ["source"]
        )
        with_both_parents = skew_aware_join(
            with_source_parent, parents.toDF("target", "above"), ["target"], "left"
        )
        updated_edges = with_both_parents.selectExpr(
            "if(target = parent, source, parent) AS source",
            "coalesce(above, target) AS target",
            "target != parent OR above IS NOT NULL AS has_moved",
        )
        edges = materialize(_canonicalize_edges(updated_edges, "has_moved"))
        if edges.filter("has_moved").isEmpty():
            return parents


def _canonicalize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    endpoints = "greatest(source, target) AS source", "least(source, target) AS target"
    return (
        edges.filter("source != target").selectExpr(*endpoints, *extra_cols).distinct()
    )
