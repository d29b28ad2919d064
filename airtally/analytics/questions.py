"""The six traffic questions, answered for every snapshot.

Every clean row counts as an active flight, including duplicates and grounded aircraft. Ties are
broken by ascending code point order, nulls first. ``flights`` may also be pre-aggregated counts
(see ``report``).

With lookup tables of typical size, the flights are scanned, joined and counted in one stage, and
only the counts are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.geo import to_millimetres
from airtally.operators.cleaning import clean_flights
from airtally.operators.enrich import (
    filter_regional,
    with_airline,
    with_destination,
    with_distance,
    with_origin,
)
from airtally.operators.lookup import (
    join_lookup,
    count_by,
    count_for_lookup,
    weighted_mean,
)
from airtally.operators.ranking import first_per_group, top_n_per_group
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN

TOP_MODELS = 3


def _aggregate_traffic(
    flights: DataFrame, code_cols: list[str], *lookups: DataFrame
) -> DataFrame:
    return count_for_lookup(lookups, clean_flights(flights), "pulled_at", *code_cols)


def airline_counts(flights: DataFrame) -> DataFrame:
    """Count ``active_flights`` per snapshot and airline code."""
    return count_by(clean_flights(flights), "pulled_at", AIRLINE, name="active_flights")


def top_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the airline code with the most flights, and its first name in sort order.

    The lookup never changes a count. ``name`` and ``icao`` are null for an unmatched code.
    """
    enriched = join_lookup(
        airline_counts(flights),
        airlines,
        {AIRLINE: "icao"},
        {"name": "name", "icao": "icao"},
    )
    leaders = first_per_group(
        enriched, ["pulled_at"], [F.desc("active_flights"), AIRLINE, "name"]
    )
    return leaders.select("pulled_at", "name", "icao", "active_flights")


def regional_counts(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count flights that stay on one continent, per snapshot, continent and airline name."""
    traffic = _aggregate_traffic(
        flights, [ORIGIN, DESTINATION, AIRLINE], airlines, airports
    )
    enriched = with_airline(filter_regional(traffic, airports), airlines)
    return count_by(
        enriched, "pulled_at", "continent", "airline_name", name="num_regional_flights"
    )


def regional_leader(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each continent's top airline by regional flights. Null names rank as one group."""
    return first_per_group(
        regional_counts(flights, airlines, airports),
        ["pulled_at", "continent"],
        [F.desc("num_regional_flights"), "airline_name"],
    )


def longest_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the flight with the longest route distance; null distances rank last."""
    traffic = _aggregate_traffic(
        flights, [ORIGIN, DESTINATION, "aircraft_code"], airports
    )
    routes = with_distance(traffic, airports, ["name_airport"], ["name_airport"])
    sort_key = F.coalesce(-to_millimetres(F.col("distance")), F.lit(1)).alias(
        "shortness"
    )
    candidate = F.struct(
        sort_key, "aircraft_code", "name_airport", "dest_airport_name", "distance"
    )
    # Unlike a ranking window, min() doesn't have to sort each partition by distance.
    longest = routes.groupBy("pulled_at").agg(F.min(candidate).alias("entry"))
    return longest.select("pulled_at", "entry.*").drop("shortness")


def average_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the mean route distance per origin continent; null if no distance is known."""
    traffic = _aggregate_traffic(flights, [ORIGIN, DESTINATION], airports)
    routes = with_distance(traffic, airports, ["continent"])
    return routes.groupBy("pulled_at", "continent").agg(
        weighted_mean("distance").alias("avg_distance")
    )


def airline_name_counts(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Count flights per snapshot and airline name, combining codes that share a name."""
    enriched = with_airline(_aggregate_traffic(flights, [AIRLINE], airlines), airlines)
    return count_by(enriched, "pulled_at", "airline_name", name="active_flights_count")


def top_airline_name(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return the airline name with the most flights. Null names rank as one group."""
    counts = airline_name_counts(flights, airlines)
    return first_per_group(
        counts, ["pulled_at"], [F.desc("active_flights_count"), "airline_name"]
    )


def top_manufacturer(flights: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Return the known manufacturer with the most flights. A shared model counts for each one."""
    enriched = join_lookup(
        _aggregate_traffic(flights, ["aircraft_code"], aircraft_types),
        aircraft_types.filter("manufacturer IS NOT NULL"),
        {"aircraft_code": "aircraft_code"},
        {"manufacturer": "manufacturer"},
        "inner",
    )
    counts = count_by(
        enriched, "pulled_at", "manufacturer", name="active_flights_count"
    )
    return first_per_group(
        counts, ["pulled_at"], [F.desc("active_flights_count"), "manufacturer"]
    )


def model_counts(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count flights per snapshot, origin country and aircraft model.

    The counts match ``flights_with_route_and_airline``: a duplicate destination or airline key
    counts a flight twice, even though no columns from those joins are used.
    """
    traffic = _aggregate_traffic(
        flights, [ORIGIN, DESTINATION, AIRLINE, "aircraft_code"], airlines, airports
    )
    routes = with_destination(with_origin(traffic, airports, ["country"]), airports)
    joined = join_lookup(routes, airlines, {AIRLINE: "icao"}, {})
    return count_by(
        joined, "pulled_at", "country", "aircraft_code", name="num_active_flights"
    )


def _rank_top_models(counts: DataFrame, country_col: str) -> DataFrame:
    order_by = [F.desc("num_active_flights"), "aircraft_code"]
    return top_n_per_group(counts, ["pulled_at", country_col], order_by, TOP_MODELS)


def top_models(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the top three models per origin country; unmatched origins are grouped under null."""
    return _rank_top_models(model_counts(flights, airlines, airports), "country")


def top_models_by_airline_country(
    flights: DataFrame, airline_countries: DataFrame
) -> DataFrame:
    """Return the top three models per airline home country; unknown ones are grouped under null."""
    traffic = _aggregate_traffic(flights, [AIRLINE, "aircraft_code"], airline_countries)
    enriched = join_lookup(
        traffic, airline_countries, {AIRLINE: "icao"}, {"airline_country": "country"}
    )
    group_cols = ["pulled_at", "airline_country", "aircraft_code"]
    return _rank_top_models(
        count_by(enriched, *group_cols, name="num_active_flights"), "airline_country"
    )
