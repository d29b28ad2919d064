"""Clean flights enriched from the lookup tables. Duplicate lookup keys multiply rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.geo import AIRCRAFT, haversine_km, is_valid_position
from airtally.operators.cleaning import clean_flights, filter_known
from airtally.operators.enrich import (
    DESTINATION_POSITION,
    ORIGIN_POSITION,
    filter_regional,
    with_airline,
    with_destination,
    with_distance,
    with_known_distance,
    with_origin,
)
from airtally.operators.lookup import join_lookup
from airtally.operators.sequences import order_by_snapshot
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN
from airtally.scratch import materialize

_FLIGHT_COLUMNS = [
    "flight_id",
    "pulled_at",
    AIRLINE,
    "aircraft_code",
    ORIGIN,
    DESTINATION,
]


def flights_with_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return flights from a known origin with airport names, origin continent and distance."""
    routes = with_distance(
        clean_flights(flights),
        airports,
        ["name_airport", "continent"],
        ["name_airport"],
    )
    return routes.select(
        *_FLIGHT_COLUMNS, "name_airport", "dest_airport_name", "continent", "distance"
    )


def flights_with_route_and_airline(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Left-join flights to their airline and both airports."""
    airport_cols = ["name_airport", "country", "continent"]
    routes = with_destination(
        with_origin(clean_flights(flights), airports, airport_cols),
        airports,
        airport_cols,
    )
    return with_airline(routes, airlines).select(
        *_FLIGHT_COLUMNS,
        *airport_cols,
        "dest_airport_name",
        "dest_country",
        "dest_continent",
        "airline_name",
    )


def regional_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return flights whose origin and destination are on the same ``continent``."""
    return filter_regional(clean_flights(flights), airports).select(
        *_FLIGHT_COLUMNS, "continent"
    )


def route_progress(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each position's distance to both airports, and the fraction of their sum flown."""
    positions = with_known_distance(
        clean_flights(flights).filter(is_valid_position()), airports
    )
    return positions.select(
        "flight_id",
        "pulled_at",
        ORIGIN,
        DESTINATION,
        haversine_km(AIRCRAFT, ORIGIN_POSITION).alias("from_origin_km"),
        haversine_km(AIRCRAFT, DESTINATION_POSITION).alias("to_destination_km"),
    ).selectExpr(
        "*",
        "try_divide(from_origin_km, from_origin_km + to_destination_km) AS progress",
    )


def flights_with_lists_as_of(
    flights: DataFrame, airport_pulls: DataFrame, airline_pulls: DataFrame
) -> DataFrame:
    """Add airport and airline names from the latest pull at or before each flight's snapshot.

    The applicable pull is resolved once per snapshot, which turns the as-of join of the flights
    into plain equi-joins.
    """
    flights = clean_flights(flights)
    lookups = {"airports_pulled_at": airport_pulls, "airlines_pulled_at": airline_pulls}
    as_of_pulls = _resolve_as_of_pulls(flights, lookups)
    enriched = join_lookup(
        flights,
        as_of_pulls,
        {"pulled_at": "pulled_at"},
        {name: name for name in lookups},
    )
    airports = filter_known(airport_pulls, "icao")
    airlines = filter_known(airline_pulls, "icao")
    for code_col, name_col in (
        (ORIGIN, "name_airport"),
        (DESTINATION, "dest_airport_name"),
    ):
        join_keys = {"airports_pulled_at": "pulled_at", code_col: "iata"}
        enriched = join_lookup(enriched, airports, join_keys, {name_col: "name"})
    join_keys = {"airlines_pulled_at": "pulled_at", AIRLINE: "icao"}
    return join_lookup(enriched, airlines, join_keys, {"airline_name": "name"}).select(
        "flight_id",
        "pulled_at",
        AIRLINE,
        ORIGIN,
        DESTINATION,
        *lookups,
        "name_airport",
        "dest_airport_name",
        "airline_name",
    )


def _resolve_as_of_pulls(
    flights: DataFrame, lookups: dict[str, DataFrame]
) -> DataFrame:
    """Build a timeline of all snapshots and pulls, forward-filling each lookup's latest pull."""
    events = flights.select("pulled_at")
    for name, pulls in lookups.items():
        pull_events = pulls.selectExpr("pulled_at", f"pulled_at AS {name}")
        events = events.unionByName(pull_events, allowMissingColumns=True)
    timeline = materialize(
        events.groupBy("pulled_at").agg(*(F.max(name).alias(name) for name in lookups))
    )
    return materialize(order_by_snapshot().with_running_max(timeline, *lookups))
