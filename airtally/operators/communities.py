"""Community detection by the Louvain method (Blondel et al., 2008), implemented with joins.

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted into a node, and the process repeats until the gain is negligible. *Labels* are
DataFrames that map each ``node`` to its ``strength`` (weighted degree) and its ``community``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.graphs import add_reverse_edges
from airtally.operators.lookup import WEIGHT, count_by, weighted_count_if
from airtally.scratch import materialize

_SWEEPS_PER_LEVEL = 2
_MIN_MODULARITY_GAIN = 0.005


def louvain(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each ``node`` a ``community`` in an undirected graph with positive ``weight``s.

    A higher ``resolution`` gives more and smaller communities. The result is deterministic.
    """
    adjacency = materialize(count_by(add_reverse_edges(edges), "source", "target"))
    total_weight = adjacency.select(F.sum(WEIGHT)).first()[0] or 1
    null_model_scale = resolution / total_weight
    graph = adjacency
    membership = _init_singleton_communities(adjacency)
    modularity = _unscaled_modularity(adjacency, null_model_scale)
    gain = total_weight
    while gain / total_weight >= _MIN_MODULARITY_GAIN:
        labels = _init_singleton_communities(graph)
        for _ in range(_SWEEPS_PER_LEVEL):
            labels = materialize(
                _move_nodes(graph, labels, null_model_scale, only_to_larger=True)
            )
        contracted = materialize(_contract_graph(graph, labels))
        gain = _unscaled_modularity(contracted, null_model_scale) - modularity
        if gain > 0:
            graph, modularity = contracted, modularity + gain
            membership = _map_to_communities(membership, "community", labels)
    # Merging whole communities can misassign individual nodes, so run a final refinement sweep.
    membership = materialize(membership)
    refined = materialize(
        _move_nodes(adjacency, membership, null_model_scale, only_to_larger=False)
    )
    is_improved = (
        _unscaled_modularity(_contract_graph(adjacency, refined), null_model_scale)
        > modularity
    )
    return (refined if is_improved else membership).select("node", "community")


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    strengths = count_by(graph, "source", name="strength")
    return strengths.selectExpr("source AS node", "strength", "source AS community")


def _map_to_communities(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their communities."""
    mapping = labels.select("node", "community").toDF(column, "_label")
    return df.join(mapping, column).withColumn(column, F.col("_label")).drop("_label")


def _contract_graph(graph: DataFrame, labels: DataFrame) -> DataFrame:
    community_edges = _map_to_communities(
        _map_to_communities(graph, "source", labels), "target", labels
    )
    return count_by(community_edges, "source", "target")


def _unscaled_modularity(graph: DataFrame, null_model_scale: float) -> float:
    """Return the unscaled modularity: total self-loop weight minus its null-model expectation."""
    internal_weight = weighted_count_if(F.expr("source = target"))
    expected_weight = F.pow(F.sum(WEIGHT), 2) * null_model_scale
    contributions = graph.groupBy("source").agg(
        (internal_weight - expected_weight).alias("surplus")
    )
    return contributions.select(F.sum("surplus")).first()[0] or 0.0


def _move_nodes(
    graph: DataFrame, labels: DataFrame, null_model_scale: float, only_to_larger: bool
) -> DataFrame:
    """Reassign all nodes in parallel. ``only_to_larger`` prevents two from swapping communities."""
    neighbour_edges = _map_to_communities(
        graph.filter("source != target"), "target", labels
    )
    own_community_edges = labels.selectExpr(
        "node AS source", "community AS target", f"0L AS {WEIGHT}"
    )
    edge_weights = count_by(
        neighbour_edges.unionByName(own_community_edges), "source", "target"
    )
    volumes = (
        labels.groupBy("community").agg(F.sum("strength")).toDF("option", "volume")
    )
    expected_weight = f"{null_model_scale:.17e} * strength * (volume - if(option = community, strength, 0))"
    candidates = (
        edge_weights.toDF("node", "option", "tie")
        .join(labels, "node")
        .join(volumes, "option")
        .selectExpr(
            "node",
            "strength",
            "option = community AS stays",
            f"tie - {expected_weight} AS fit",
            "struct(volume, xxhash64(option) AS lot, option) AS place",
        )
    )
    move_condition = "best > own" if only_to_larger else "true"
    return (
        candidates.groupBy("node", "strength")
        .agg(
            F.expr("max_by(place, struct(fit, stays, place)) AS best"),
            F.expr("max_by(place, stays) AS own"),
        )
        .selectExpr(
            "node", "strength", f"if({move_condition}, best, own).option AS community"
        )
    )
