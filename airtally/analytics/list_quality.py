"""Data quality issues in the airport and airline lookup tables, and the traffic they affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.codes import MISSING, is_known
from airtally.functions.geo import is_valid_position, parse_degrees
from airtally.operators.cleaning import (
    FLIGHT_CODES,
    CountryLookups,
    clean_airlines,
    clean_flights,
    filter_known,
    resolve_country,
)
from airtally.operators.lookup import WEIGHT, join_lookup, count_by
from airtally.operators.sequences import order_by_snapshot
from airtally.schemas import AIRLINE, AIRPORTS_SCHEMA, DESTINATION, ORIGIN
from airtally.scratch import materialize


def country_resolution(raw_airports: DataFrame, countries: CountryLookups) -> DataFrame:
    """Report how each spelling of a country resolves, so that missing overrides can be added."""
    spellings = count_by(raw_airports, "country", name="airport_rows")
    return resolve_country(spellings, countries).select(
        "country", "source", "code", "continent", "airport_rows"
    )


def unmatched_codes(
    flights: DataFrame,
    airlines: DataFrame,
    raw_airports: DataFrame,
    countries: CountryLookups,
) -> DataFrame:
    """Report codes in clean flights that match no cleaned lookup, by ``role`` and ``reason``."""
    airport_status = (
        F.when(F.bool_or(is_known("icao") & F.isnotnull("continent")), "matched")
        .when(F.bool_or(is_known("icao")), "no_continent")
        .otherwise("no_icao")
    )
    match_statuses = (
        resolve_country(raw_airports, countries)
        .groupBy("iata")
        .agg(airport_status.alias("verdict"))
        .selectExpr(
            "explode(array('origin', 'destination')) AS role", "iata AS code", "verdict"
        )
        .union(airlines.selectExpr("'airline'", "icao", "'matched'").distinct())
    )
    role_cols = [F.col(code).alias(role) for role, code in FLIGHT_CODES.items()]
    flight_codes = clean_flights(flights).unpivot(
        "flight_id", role_cols, "role", "code"
    )
    return (
        join_lookup(
            flight_codes,
            match_statuses,
            {"role": "role", "code": "code"},
            {"reason": "verdict"},
        )
        .fillna({"reason": "not_listed"})
        .filter("reason != 'matched'")
        .groupBy("role", "code", "reason")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("flight_id").alias("flights"),
        )
    )


def repeated_lookup_keys(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Report duplicate keys in the cleaned lookup tables and the extra join matches they cause."""

    def find_duplicate_keys(lookup_name: str, lookup: DataFrame, key: str) -> DataFrame:
        return (
            count_by(lookup.filter(F.isnotnull(key)), *lookup.columns)
            .groupBy(F.lit(lookup_name).alias("lookup"), F.col(key).alias("code"))
            .agg(F.sum(WEIGHT).alias("copies"), F.count("*").alias("variants"))
            .filter("copies > 1")
        )

    duplicates = find_duplicate_keys("airports", airports, "iata").union(
        find_duplicate_keys("airlines", clean_airlines(airlines), "icao")
    )
    flight_codes = clean_flights(flights).selectExpr(
        f"stack(3, 'airports', {ORIGIN}, 'airports', {DESTINATION}, 'airlines', {AIRLINE})"
        " AS (lookup, code)"
    )
    return (
        duplicates.join(
            count_by(flight_codes, "lookup", "code", name="uses"),
            ["lookup", "code"],
            "left",
        )
        .fillna({"uses": 0})
        .selectExpr("*", "uses * (copies - 1) AS extra_matches")
    )


def airport_coordinate_faults(raw_airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Report airports with missing or invalid coordinates, and how many flight rows they affect."""

    def is_blank(name: str) -> Column:
        return F.isnull(name) | F.trim(name).isin("", MISSING)

    latitude = parse_degrees("latitude")
    longitude = parse_degrees("longitude")
    error_type = (
        F.when(is_blank("latitude") | is_blank("longitude"), "missing")
        .when(latitude.isNull() | longitude.isNull(), "not_numeric")
        .when(~is_valid_position((latitude, longitude)), "out_of_range")
    )
    endpoints = clean_flights(flights).selectExpr(
        f"stack(2, {ORIGIN}, nullif({DESTINATION}, {ORIGIN})) AS iata"
    )
    return (
        raw_airports.select(
            "iata", "icao", "name", "latitude", "longitude", error_type.alias("fault")
        )
        .filter("fault IS NOT NULL")
        .join(count_by(endpoints, "iata", name="flight_rows"), "iata", "left")
        .fillna({"flight_rows": 0})
    )


def airport_list_changes(airport_pulls: DataFrame) -> DataFrame:
    """Diff consecutive pulls to report added, removed and changed codes, and the changed columns.

    A column has changed if its set of values for the code differs. Each value is compared both as
    part of its own pull and against the next one; a value found on only one side is a change.
    """
    pull_times = airport_pulls.select("pulled_at").distinct()
    pull_pairs = (
        order_by_snapshot()
        .with_previous(pull_times, "pulled_at")
        .filter("previous_pulled_at IS NOT NULL")
    )
    comparison_sides = materialize(
        pull_pairs.selectExpr(
            "pulled_at AS compared_at",
            "stack(2, pulled_at, true, previous_pulled_at, false) AS (listed_at, is_later)",
        )
    )
    airport_versions = join_lookup(
        filter_known(airport_pulls, "iata"),
        comparison_sides,
        {"pulled_at": "listed_at"},
        {"compared_at": "compared_at", "is_later": "is_later"},
        "inner",
    )
    value_cols = [name for name in AIRPORTS_SCHEMA.names if name != "iata"]
    value_presence = (
        airport_versions.unpivot(
            ["compared_at", "iata", "is_later"], value_cols, "column_name", "value"
        )
        .groupBy("compared_at", "iata", "column_name", "value")
        .agg(
            F.expr("bool_or(is_later) AS later"),
            F.expr("bool_or(NOT is_later) AS earlier"),
        )
    )
    return (
        value_presence.groupBy("compared_at", "iata")
        .agg(
            F.expr(
                "CASE WHEN NOT bool_or(earlier) THEN 'added'"
                " WHEN NOT bool_or(later) THEN 'removed' ELSE 'changed' END AS change"
            ),
            F.expr("collect_set(if(earlier != later, column_name, NULL)) AS differing"),
        )
        .filter("size(differing) > 0")
        .selectExpr(
            "compared_at AS pulled_at",
            "iata",
            "change",
            "if(change = 'changed', concat_ws(',', sort_array(differing)), NULL)"
            " AS changed_columns",
        )
    )
