"""Jobs that parse, clean and enrich the input tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import enriched
from airtally.operators import cleaning
from airtally.sources.landed import AIRLINE_FEED, AIRPORT_FEED, FLIGHT_FEED
from airtally.sources.snapshots import with_snapshot_time
from airtally.sources.tables import InputTables


def parsed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed flight lines into typed rows, without storing them."""
    return FLIGHT_FEED.parse(InputTables(spark, data_dir).lines(FLIGHT_FEED)).drop(
        "extra"
    )


def parsed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed airport lines into string columns, without storing them."""
    return AIRPORT_FEED.parse(InputTables(spark, data_dir).lines(AIRPORT_FEED))


def parsed_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed airline lines into string columns, without storing them."""
    return AIRLINE_FEED.parse(InputTables(spark, data_dir).lines(AIRLINE_FEED))


def stamped_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the snapshot's timestamp, UTC date and hour to each flight."""
    return with_snapshot_time(InputTables(spark, data_dir)["flights"])


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with a known origin, destination and airline."""
    return cleaning.clean_flights(InputTables(spark, data_dir)["flights"])


def clean_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airlines that have a code."""
    return cleaning.clean_airlines(InputTables(spark, data_dir)["airlines"])


def airport_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every airport with its continent, or null if its country maps to none."""
    tables = InputTables(spark, data_dir)
    return cleaning.resolve_country(tables["airports"], tables.countries).drop(
        "source", "code"
    )


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airports that have an ICAO code and a continent, with the continent added."""
    tables = InputTables(spark, data_dir)
    return cleaning.clean_airports(tables["airports"], tables.countries)


def flights_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean flights with airport names, continent of origin and route length."""
    tables = InputTables(spark, data_dir)
    return enriched.flights_with_distance(tables["flights"], tables.clean_airports)


def flights_with_route_and_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean flights with their airline and the locations of both airports."""
    tables = InputTables(spark, data_dir)
    return enriched.flights_with_route_and_airline(
        tables["flights"], tables["airlines"], tables.clean_airports
    )


def flights_with_lists_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean flights with airport and airline names as of their snapshot time."""
    tables = InputTables(spark, data_dir)
    return enriched.flights_with_lists_as_of(
        tables["flights"], tables["airport_pulls"], tables["airline_pulls"]
    )


def regional_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean flights whose origin and destination are on the same continent."""
    tables = InputTables(spark, data_dir)
    return enriched.regional_flights(tables["flights"], tables.clean_airports)


def route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean flight's progress along its route."""
    tables = InputTables(spark, data_dir)
    return enriched.route_progress(tables["flights"], tables.clean_airports)
