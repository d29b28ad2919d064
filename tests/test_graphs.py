"""Tests for graph algorithms on graphs with known results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from airtally.operators.communities import louvain
from airtally.operators.graphs import (
    connected_components,
    shortest_path_costs,
    pagerank,
)
from airtally.plans.routes import airport_communities
from tests.builders import rows_of
from tests.comparison import query_duckdb

EDGE_SCHEMA = "source string, target string, weight long"
ROUTES_SQL = """SELECT origin_airport_iata, destination_airport_iata, count(DISTINCT flight_id)
    FROM clean WHERE origin_airport_iata <> destination_airport_iata GROUP BY ALL"""


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 3), ("a", "", 1), ("b", "a", 1), ("c", "a", 2), ("b", "d", 5)],
        [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("c", "b", 4)],
    ],
    ids=["with_dead_ends", "without_dead_ends"],
)
def test_pagerank_matches_reference_power_iteration(spark, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert dict(
        pagerank(spark.createDataFrame(edges, EDGE_SCHEMA), 7).collect()
    ) == pytest.approx(scores)


def test_connected_components_handles_long_chain_and_self_loop(spark):
    chain = [f"n{number:03}" for number in random.Random(0).sample(range(200), 200)]
    edges = [(*pair, 1) for pair in [*pairwise(chain), ("alone", "alone"), ("y", "x")]]
    actual = rows_of(connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)))
    chain_rows = [(node, "n000", 200) for node in sorted(chain)]
    assert actual == [("alone", "alone", 1), *chain_rows, ("x", "x", 2), ("y", "x", 2)]


def test_shortest_path_prefers_lower_cost_over_fewer_hops(spark):
    chain = "abcdefghijkl"
    edges = [(*pair, 1) for pair in pairwise(chain)]
    edges += [("a", "k", 50), ("l", "a", 0), ("z", "a", 1)]
    start_df = spark.createDataFrame([("a", 0)], "node string, cost long")
    costs_df = shortest_path_costs(
        start_df, spark.createDataFrame(edges, EDGE_SCHEMA), F.expr("cost + weight")
    )
    assert rows_of(costs_df) == [(node, cost) for cost, node in enumerate(chain)]


def test_louvain_finds_one_community_per_clique_in_ring(spark):
    cliques = [[f"{letter}{number}" for number in range(6)] for letter in "abcde"]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [
        (first[0], second[1], 1) for first, second in pairwise([*cliques, cliques[0]])
    ]
    labels = dict(louvain(spark.createDataFrame(edges, EDGE_SCHEMA)).collect())
    communities = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert communities == set(map(frozenset, cliques))


def test_airport_community_metrics_match_route_counts(spark, awkward_dir):
    actual = rows_of(airport_communities(spark, awkward_dir))
    labels = {iata: community for iata, community, *_ in actual}
    total_flights = Counter()
    internal_flights = Counter()
    for *endpoints, count in query_duckdb(awkward_dir, ROUTES_SQL):
        for airport in endpoints:
            total_flights[airport] += count
            internal_flights[airport] += count * (
                labels[endpoints[0]] == labels[endpoints[1]]
            )

    def build_expected_row(iata: str) -> tuple:
        members = sorted(
            other for other in total_flights if labels[other] == labels[iata]
        )
        internal_share = pytest.approx(internal_flights[iata] / total_flights[iata])
        return (
            iata,
            max(members, key=total_flights.get),
            len(members),
            total_flights[iata],
            internal_share,
        )

    assert actual == [build_expected_row(iata) for iata in sorted(total_flights)]


def test_airport_community_modularity_is_at_least_continent_baseline(spark, sample_dir):
    routes = query_duckdb(sample_dir, ROUTES_SQL)

    def compute_modularity(labels: dict[str, str]) -> float:
        internal_weight, volumes = 0, Counter()
        for *endpoints, flight_count in routes:
            source_label, target_label = (
                labels.get(airport, airport) for airport in endpoints
            )
            internal_weight += 2 * flight_count * (source_label == target_label)
            volumes.update({source_label: flight_count})
            volumes.update({target_label: flight_count})
        total_volume = volumes.total()
        return internal_weight / total_volume - sum(
            (volume / total_volume) ** 2 for volume in volumes.values()
        )

    actual = rows_of(airport_communities(spark, sample_dir), "iata", "community")
    assert [iata for iata, _ in actual] == sorted(
        {airport for route in routes for airport in route[:2]}
    )
    continents = dict(
        query_duckdb(sample_dir, "SELECT iata, continent FROM usable_airports")
    )
    assert compute_modularity(dict(actual)) >= compute_modularity(continents)
