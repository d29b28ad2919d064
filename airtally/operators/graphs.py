"""Graph algorithms implemented as iterative joins. Edges have a ``source`` and a ``target``.

Where a function takes ``group_keys``, those columns identify independent graphs, which are all
processed together. No graph has to fit in one task. Intermediate results are checkpointed to shared
storage, so query plans stay short and a lost executor costs only one step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.lookup import WEIGHT, count_by
from airtally.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    return edges.selectExpr(
        *other_columns, "stack(2, source, target, target, source) AS (source, target)"
    )


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each string ``node``'s ``score`` by edge ``weight``, in a fixed number of iterations.

    Dangling nodes (no outgoing edges) distribute their score over all nodes. A virtual node tracks
    that sum by receiving whatever they receive, so an iteration is one join and one aggregation.
    """
    # Prefix the real node IDs to reserve the empty string for the virtual node.
    prefixed = edges.selectExpr(
        "'+' || source AS source", "'+' || target AS target", WEIGHT
    )
    edges = materialize(prefixed)
    endpoints = edges.selectExpr(
        f"stack(2, source, {WEIGHT}, target, 0L) AS (node, {WEIGHT})"
    )
    nodes = materialize(count_by(endpoints, "node", name="outgoing"))
    normalised_edges = (
        edges.join(nodes, F.col("source") == F.col("node"))
        .selectExpr("source", "target", f"{WEIGHT} / outgoing AS share")
        .union(nodes.select(F.lit(""), "node", F.lit(1 / max(nodes.count(), 1))))
    )
    dangling_nodes = nodes.filter("outgoing = 0").selectExpr("node AS target")
    edges_to_virtual = normalised_edges.join(
        dangling_nodes, "target", "semi"
    ).selectExpr("source", "''", "share")
    # The virtual node also handles teleportation, so it must persist even with no dangling nodes.
    virtual_self_loop = nodes.limit(1).selectExpr("''", "''", "0D")
    transitions = materialize(
        normalised_edges.union(edges_to_virtual)
        .union(virtual_self_loop)
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )

    teleport = F.when(F.col("source") == "", 1 - damping).otherwise(0.0)
    incoming_score = F.sum(F.col("share") * (F.col("score") * damping + teleport))
    scores = (
        transitions.filter("source = ''")
        .select("target", "share")
        .toDF("source", "score")
    )
    for iteration in range(1, iterations + 1):
        propagated = (
            transitions.join(scores, "source").groupBy("target").agg(incoming_score)
        )
        scores = propagated.toDF("source", "score")
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.filter("source != ''").selectExpr(
        "substring(source, 2) AS node", "score"
    )


def shortest_path_costs(
    start_nodes: DataFrame,
    edges: DataFrame,
    cost_at_target: Column,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the minimum path ``cost`` of each ``node`` reachable from ``start_nodes``.

    ``cost_at_target`` combines the source's ``cost`` with an edge's columns, and is null where the
    edge can't be traversed. It must be non-decreasing in the source's cost, and no cycle may lower
    it. Only nodes that improved in the previous iteration relax their outgoing edges.
    """
    # Self-loops carry each node's cost forward, so an iteration is one join and one aggregation.
    nodes = (
        edges.select(*group_keys, "target")
        .union(start_nodes.select(*group_keys, "node"))
        .distinct()
    )
    self_loops = nodes.selectExpr("*", "target AS source", "true AS stays")
    real_edges = edges.withColumn("stays", F.lit(False))
    all_edges = materialize(
        real_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    current_cost = F.min(F.when(F.col("stays"), F.col("cost")))
    candidate_cost = F.min(F.when(~F.col("stays"), cost_at_target))
    state_aggs = [
        F.least(current_cost, candidate_cost),
        F.coalesce(candidate_cost < current_cost, current_cost.isNull()),
    ]
    is_active = F.col("stays") | (F.col("improved") & cost_at_target.isNotNull())

    state = start_nodes.selectExpr(
        *group_keys, "node AS source", "cost", "true AS improved"
    )
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            messages = all_edges.join(state, [*group_keys, "source"]).filter(is_active)
            state = (
                messages.groupBy(*group_keys, "target")
                .agg(*state_aggs)
                .toDF(*state.columns)
            )
        state = materialize(state)
        if state.filter("improved").isEmpty():
            return state.selectExpr(*group_keys, "source AS node", "cost")


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return each ``node``'s ``component`` (its minimum node ID) and the ``component_size``.

    Randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash. This takes a logarithmic number of steps, even on a long chain.
    """
    adjacency = materialize(
        add_reverse_edges(edges.select(*group_keys, "source", "target")).distinct()
    )
    labels = adjacency.selectExpr(
        *group_keys, "source AS node", "source AS label"
    ).distinct()
    adjacency = adjacency.filter("source != target")
    step = 0
    while not adjacency.isEmpty():
        step += 1
        hash_template = "struct(xxhash64({0}, {1}) AS lot, {0} AS node)"
        min_hash_node = f"min(least({hash_template.format('source', step)}, {hash_template.format('target', step)})).node"
        merges = materialize(
            adjacency.groupBy(*group_keys, "source").agg(
                F.expr(f"{min_hash_node} AS merged")
            )
        )
        labels = _relabel_merged_nodes(labels, "label", merges, group_keys)
        contracted = _relabel_merged_nodes(
            _relabel_merged_nodes(adjacency, "source", merges, group_keys),
            "target",
            merges,
            group_keys,
        )
        adjacency = materialize(contracted.filter("source != target").distinct())
    labels = materialize(labels)
    components = labels.groupBy(*group_keys, "label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return labels.join(components, [*group_keys, "label"]).drop("label")


def _relabel_merged_nodes(
    df: DataFrame, column: str, merges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return (
        df.join(
            merges.toDF(*group_keys, column, "merged"), [*group_keys, column], "left"
        )
        .withColumn(column, F.coalesce("merged", column))
        .drop("merged")
    )
