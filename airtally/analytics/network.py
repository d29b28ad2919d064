"""Graph analyses of the route network. Clean flights are reduced to edges in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import MINUTE_MICROS
from airtally.operators.cleaning import clean_flights
from airtally.operators.communities import louvain
from airtally.operators.enrich import with_known_distance
from airtally.operators.graphs import (
    add_reverse_edges,
    connected_components,
    shortest_path_costs,
    pagerank,
)
from airtally.operators.lookup import WEIGHT, count_by, weighted_count_if
from airtally.operators.ranking import first_per_group
from airtally.operators.sightings import summarize_flights
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN
from airtally.scratch import materialize

PAGERANK_ITERATIONS = 20
MIN_CONNECTION_MINUTES = 45

_EDGE_COLUMN_MAPPING = {ORIGIN: "source", DESTINATION: "target"}
_MIN_TIMESTAMP = -(2**63)


def _build_flight_edges(flights: DataFrame) -> DataFrame:
    return clean_flights(flights).withColumnsRenamed(_EDGE_COLUMN_MAPPING)


def _build_weighted_route_edges(flights: DataFrame) -> DataFrame:
    return (
        _build_flight_edges(flights)
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count_distinct("flight_id").alias(WEIGHT))
    )


def _get_distinct_nodes(edges: DataFrame, *group_cols: str) -> DataFrame:
    return edges.selectExpr(*group_cols, "stack(2, source, target) AS node").distinct()


def _find_busiest_source(edges: DataFrame) -> DataFrame:
    """Return the single ``node`` with the highest out-degree, using edge weights if present."""
    busiest = count_by(edges, "source").orderBy(F.desc(WEIGHT), "source").limit(1)
    return materialize(busiest.selectExpr("source AS node"))


def airport_pagerank(
    flights: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their distinct flights."""
    return pagerank(_build_weighted_route_edges(flights), iterations).toDF(
        "iata", "score"
    )


def airline_network_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each airline's route network, ignoring direction."""
    return connected_components(
        _build_flight_edges(flights), [AIRLINE]
    ).withColumnsRenamed({"node": "iata"})


def fewest_legs_from_hub(flights: DataFrame) -> DataFrame:
    """Compute the fewest legs from an airline's hub to each of its airports; null if unreachable.

    Paths use only the airline's own flights. The hub is its origin with the most distinct flights.
    """
    flight_edges = _build_flight_edges(flights)
    # Grouping sets give per-edge counts and per-origin totals (null target) in one pass.
    counts = materialize(
        flight_edges.groupingSets(
            [[AIRLINE, "source"], [AIRLINE, "source", "target"]],
            AIRLINE,
            "source",
            "target",
        ).agg(F.count_distinct("flight_id").alias("flights"))
    )
    edges = counts.filter("target IS NOT NULL")
    origins = counts.filter("target IS NULL")
    hubs = first_per_group(origins, [AIRLINE], [F.desc("flights"), "source"])
    start_nodes = hubs.selectExpr(AIRLINE, "source AS node", "0 AS cost")
    path_costs = shortest_path_costs(start_nodes, edges, F.col("cost") + 1, [AIRLINE])
    return (
        _get_distinct_nodes(edges, AIRLINE)
        .join(hubs, AIRLINE)
        .join(path_costs, [AIRLINE, "node"], "left")
        .selectExpr(AIRLINE, "node AS iata", "source AS hub", "cost AS legs")
    )


def shortest_distance_from_hub(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute shortest-path distances from the origin with the most routes; null if unreachable."""
    routes = count_by(clean_flights(flights), ORIGIN, DESTINATION).filter(
        f"{ORIGIN} != {DESTINATION}"
    )
    edges = materialize(
        with_known_distance(routes, airports)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("source", "target")
        .agg(F.min("distance").alias("length"))
    )
    hub = _find_busiest_source(edges)
    path_costs = shortest_path_costs(
        hub.withColumn("cost", F.lit(0.0)), edges, F.expr("cost + length")
    )
    return (
        _get_distinct_nodes(edges)
        .join(path_costs, "node", "left")
        .select("node", hub.scalar(), "cost")
        .toDF("iata", "hub", "path_km")
    )


def earliest_arrival_from_hub(
    flights: DataFrame, connection_minutes: int = MIN_CONNECTION_MINUTES
) -> DataFrame:
    """Compute the earliest arrival at each airport from the busiest origin on observed flights.

    A flight's first and last sightings are used as its departure and arrival times.
    """
    # Among flights with the same route and departure time, only the earliest arrival matters.
    timetable = materialize(
        summarize_flights(_build_flight_edges(flights), ["source", "target"])
        .groupBy("source", "target", F.unix_micros("first_seen").alias("departs"))
        .agg(
            F.min(F.unix_micros("last_seen")).alias("arrives"),
            F.count("*").alias(WEIGHT),
        )
    )
    hub = _find_busiest_source(timetable)
    is_valid_connection = (
        F.col("departs") >= F.col("cost") + connection_minutes * MINUTE_MICROS
    )
    start_nodes = hub.withColumn("cost", F.lit(_MIN_TIMESTAMP))
    return (
        shortest_path_costs(
            start_nodes, timetable, F.when(is_valid_connection, F.col("arrives"))
        )
        .filter(F.col("cost") > _MIN_TIMESTAMP)
        .select("node", hub.scalar(), F.timestamp_micros("cost"))
        .toDF("iata", "hub", "earliest_arrival")
    )


def airport_communities(flights: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Detect communities of densely connected airports with the Louvain algorithm.

    Returns one row per airport on a route. ``community`` is the community's busiest airport.
    ``flights`` counts the airport's arrivals and departures, and ``internal_share`` is the
    fraction of them that stay within the community.
    """
    routes = materialize(_build_weighted_route_edges(flights))
    labels = louvain(routes, resolution)
    members = materialize(
        add_reverse_edges(routes)
        .join(labels.toDF("source", "label"), "source")
        .join(labels.toDF("target", "other_label"), "target")
        .groupBy(F.col("source").alias("iata"), "label")
        .agg(
            F.sum(WEIGHT).alias("flights"),
            (weighted_count_if(F.expr("label = other_label")) / F.sum(WEIGHT)).alias(
                "internal_share"
            ),
        )
    )
    communities = members.groupBy("label").agg(
        F.expr("min_by(iata, struct(-flights, iata)) AS community"),
        F.count("*").alias("community_size"),
    )
    return members.join(communities, "label").select(
        "iata", "community", "community_size", "flights", "internal_share"
    )
