"""Filter out rows that would distort the analyses, and resolve each airport's continent."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.codes import is_known
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN

FLIGHT_CODES = {"origin": ORIGIN, "destination": DESTINATION, "airline": AIRLINE}


class CountryLookups(NamedTuple):
    """Uniquely keyed lookup tables: two map ``country`` to ``code``, one ``code`` to ``continent``."""

    overrides: DataFrame
    codes: DataFrame
    continents: DataFrame


def is_clean_flight() -> Column:
    """Return whether a row's origin, destination and airline are all known."""
    return is_known(*FLIGHT_CODES.values())


def filter_known(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows in which none of ``columns`` is null or 'N/A'."""
    return df.filter(is_known(*columns))


def clean_flights(flights: DataFrame) -> DataFrame:
    """Keep flights whose origin, destination and airline are all known."""
    return flights.filter(is_clean_flight())


def clean_airlines(airlines: DataFrame) -> DataFrame:
    """Keep airlines with a known ICAO code, which is the join key to flights."""
    return filter_known(airlines, "icao")


def resolve_country(df: DataFrame, countries: CountryLookups) -> DataFrame:
    """Add the ``code`` of each row's ``country``, its ``source`` and its ``continent``.

    An override takes precedence even if its code has no continent. Unresolved rows are kept, with
    a null code and continent.
    """
    overrides = countries.overrides.selectExpr("country", "code AS override_code")
    standard_codes = countries.codes.selectExpr("country", "code AS standard_code")
    source_expr = (
        "CASE WHEN override_code IS NOT NULL THEN 'override'"
        " WHEN standard_code IS NOT NULL THEN 'standard' ELSE 'none' END AS source"
    )
    return (
        df.join(overrides, "country", "left")
        .join(standard_codes, "country", "left")
        .withColumn("code", F.expr("coalesce(override_code, standard_code)"))
        .join(countries.continents, "code", "left")
        .selectExpr(*df.columns, source_expr, "code", "continent")
    )


def clean_airports(raw_airports: DataFrame, countries: CountryLookups) -> DataFrame:
    """Keep airports with an ICAO code and a continent, renaming ``name`` to ``name_airport``."""
    return (
        resolve_country(filter_known(raw_airports, "icao"), countries)
        .filter("continent IS NOT NULL")
        .drop("source", "code")
        .withColumnsRenamed({"name": "name_airport"})
    )
