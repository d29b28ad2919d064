"""Route, airport and fleet traffic aggregates over all snapshots, using clean flights only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import format_epoch_day, epoch_day
from airtally.operators.cleaning import clean_flights
from airtally.operators.enrich import (
    with_airport_pair,
    with_distance,
    with_known_distance,
    with_origin,
)
from airtally.operators.lookup import WEIGHT, join_lookup, count_by, weighted_mean
from airtally.operators.quantiles import exact_quantiles
from airtally.operators.ranking import top_n_per_group
from airtally.operators.sightings import summarize_flights
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN

TOP_ROUTES_PER_DAY = 20


def _traffic_aggregates() -> list[Column]:
    return [
        F.sum(WEIGHT).alias("row_count"),
        F.count_distinct("flight_id").alias("flights"),
        F.count_distinct(AIRLINE).alias("airlines"),
    ]


def _with_continent_share(df: DataFrame, value_col: str) -> DataFrame:
    total = F.sum(value_col).over(Window.partitionBy("continent"))
    return df.withColumn("share", F.col(value_col) / total)


def continent_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute traffic, mean route length and ``share`` of origin traffic per continent pair."""
    traffic = count_by(
        clean_flights(flights), "flight_id", AIRLINE, ORIGIN, DESTINATION
    )
    routes = with_distance(
        traffic, airports, ["continent"], ["continent"], ("inner", "inner")
    )
    flows = routes.groupBy("continent", "dest_continent").agg(
        *_traffic_aggregates(), weighted_mean("distance").alias("avg_distance")
    )
    return _with_continent_share(flows, "row_count")


def traffic_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up outbound traffic by airport, country, continent and total, labelled by ``level``."""
    traffic = count_by(clean_flights(flights), "flight_id", AIRLINE, ORIGIN)
    outbound = with_origin(traffic, airports, ["continent", "country"], "inner")
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'airport' WHEN 1 THEN 'country'"
        " WHEN 3 THEN 'continent' ELSE 'total' END AS level"
    )
    return (
        outbound.withColumnsRenamed({ORIGIN: "iata"})
        .rollup("continent", "country", "iata")
        .agg(level, *_traffic_aggregates())
        .select(
            "level", "continent", "country", "iata", "row_count", "flights", "airlines"
        )
    )


def route_lengths(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each flown route's clean row count and length (null if an airport has no position).

    The minimum and maximum lengths differ when airports share a code; the count is unaffected.
    """
    route_counts = count_by(
        clean_flights(flights), ORIGIN, DESTINATION, name="row_count"
    )
    return (
        with_distance(route_counts, airports, how=("left", "left"))
        .groupBy(*route_counts.columns)
        .agg(
            F.min("distance").alias("least_km"), F.max("distance").alias("greatest_km")
        )
    )


def busiest_routes(flights: DataFrame, per_day: int = TOP_ROUTES_PER_DAY) -> DataFrame:
    """Return each date's top airport pairs by distinct flights, with the top airline on each."""
    route_keys = ["day", "airport_a", "airport_b"]
    route_flights = (
        with_airport_pair(clean_flights(flights))
        .withColumn("day", epoch_day("pulled_at"))
        .select(*route_keys, AIRLINE, "flight_id")
    )
    # Clean flights always have an airline, so a null airline identifies the route's subtotal row.
    counts = route_flights.groupingSets(
        [route_keys, [*route_keys, AIRLINE]], *route_keys, AIRLINE
    ).agg(F.count_distinct("flight_id").alias("flights"))
    airline_sort_key = (
        f"if({AIRLINE} IS NULL, NULL, struct(-flights AS behind, {AIRLINE}))"
    )
    routes = counts.groupBy(*route_keys).agg(
        F.max("flights").alias("flights"),
        F.count(AIRLINE).alias("airlines"),
        F.expr(f"min_by({AIRLINE}, {airline_sort_key}) AS top_airline_icao"),
    )
    order_by = [F.desc("flights"), "airport_a", "airport_b"]
    return top_n_per_group(routes, ["day"], order_by, per_day).select(
        format_epoch_day("day").alias("situationdate"), "rank", *routes.columns[1:]
    )


def airport_daily_movements(flights: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport and date.

    A flight departs when it is first seen and arrives when it is last seen, on its latest route.
    """
    legs = summarize_flights(clean_flights(flights), [ORIGIN, DESTINATION]).withColumns(
        {"first_day": epoch_day("first_seen"), "last_day": epoch_day("last_seen")}
    )
    movements = legs.selectExpr(
        f"stack(2, {ORIGIN}, first_day, true, {DESTINATION}, last_day, false)"
        " AS (iata, day, departs)"
    )
    return (
        movements.groupBy("iata", "day")
        .agg(
            F.expr("count_if(departs) AS departures"),
            F.expr("count_if(NOT departs) AS arrivals"),
        )
        .select(
            "iata",
            format_epoch_day("day").alias("situationdate"),
            "departures",
            "arrivals",
            F.expr("arrivals - departures AS balance"),
        )
    )


def manufacturer_share(
    flights: DataFrame, aircraft_types: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count distinct flights and models per origin continent and manufacturer (null if unknown)."""
    traffic = count_by(clean_flights(flights), "flight_id", ORIGIN, "aircraft_code")
    enriched = join_lookup(
        with_origin(traffic, airports, ["continent"], "inner"),
        aircraft_types,
        {"aircraft_code": "aircraft_code"},
        {"manufacturer": "manufacturer"},
    )
    manufacturer_counts = enriched.groupBy("continent", "manufacturer").agg(
        F.count_distinct("flight_id").alias("flights"),
        F.count_distinct("aircraft_code").alias("models"),
    )
    return _with_continent_share(manufacturer_counts, "flights")


def model_distance_percentiles(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute exact percentiles of the known route lengths for each aircraft model."""
    traffic = count_by(clean_flights(flights), "aircraft_code", ORIGIN, DESTINATION)
    quantiles = {"p10_km": 0.1, "median_km": 0.5, "p90_km": 0.9, "max_km": 1.0}
    routes = with_known_distance(traffic, airports)
    return exact_quantiles(routes, ["aircraft_code"], "distance", quantiles)
