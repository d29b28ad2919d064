"""Test how the six questions handle missing values, duplicates and ties, using handcrafted rows."""

import math

import pytest

from airtally.analytics import questions, report
from airtally.functions.geo import EARTH_RADIUS_KM
from airtally.operators.cleaning import (
    CountryLookups,
    clean_airlines,
    clean_airports,
    clean_flights,
)
from airtally.plans.answers import airborne_report
from tests.builders import (
    COUNTRIES,
    make_edge_case_tables,
    make_flight,
    make_df,
    rows_of,
    write_tables,
)
from tests.comparison import query_duckdb, assert_same_rows, run_reference_sql

KM_PER_DEGREE = math.radians(1) * EARTH_RADIUS_KM


@pytest.fixture(scope="module")
def countries(spark):
    table_names = ("country_overrides", "country_codes", "code_continents")
    return CountryLookups(
        *(make_df(spark, name, COUNTRIES[name]) for name in table_names)
    )


@pytest.fixture(scope="module")
def airports(spark, countries):
    rows = [
        ("Aport", "AAA", "I1", "0", "0", "Norland"),
        ("Bport", "BBB", "I2", "0", "10", "Nordia"),
        ("Cport", "CCC", "I3", "0", "180", "Sudland"),
        ("Wordy", "WWW", "I4", "north", "0", "Sudland"),
    ]
    return clean_airports(make_df(spark, "airports", rows), countries)


def make_flights_for_airlines(spark, *codes):
    return make_df(
        spark,
        "flights",
        [make_flight(i, airline_icao=code) for i, code in enumerate(codes)],
    )


def make_flights_for_routes(spark, *routes):
    return make_df(
        spark,
        "flights",
        [make_flight(i, route=route) for i, route in enumerate(routes)],
    )


def make_airlines_df(spark, *names_and_codes):
    return make_df(
        spark, "airlines", [(name, None, code) for name, code in names_and_codes]
    )


def test_cleaning_drops_only_null_and_exact_na_placeholder(spark):
    codes = ["N/A", None, "", "n/a", " N/A", "ONE"]
    expected_rows = [("",), (" N/A",), ("ONE",), ("n/a",)]
    assert (
        rows_of(clean_flights(make_flights_for_airlines(spark, *codes)), "airline_icao")
        == expected_rows
    )
    airlines_df = make_airlines_df(spark, *(("Any", code) for code in codes))
    assert rows_of(clean_airlines(airlines_df), "icao") == expected_rows


def test_country_override_takes_precedence_is_case_sensitive_and_has_no_fallback(
    spark, countries
):
    country_names = [
        "Sud Land",
        "sud land",
        "SUD LAND",
        "Twice",
        "Nordia",
        "Atlantis",
        None,
    ]
    airports_df = make_df(
        spark, "airports", [{"icao": "I", "country": name} for name in country_names]
    )
    assert rows_of(clean_airports(airports_df, countries), "country", "continent") == [
        ("Nordia", "North"),
        ("Sud Land", "South"),
        ("sud land", "North"),
    ]


def test_airlines_with_same_name_count_separately_by_code_and_together_by_name(spark):
    flights_df = make_flights_for_airlines(
        spark, "ONE", "ONE", "TWO", "TWO", "TRI", "TRI", "TRI"
    )
    airlines_df = make_airlines_df(
        spark, ("Shared", "ONE"), ("Shared", "TWO"), ("Single", "TRI")
    )
    assert rows_of(questions.top_airline(flights_df, airlines_df))[0][1:] == (
        "Single",
        "TRI",
        3,
    )
    assert rows_of(questions.top_airline_name(flights_df, airlines_df))[0][1:] == (
        "Shared",
        4,
    )


def test_duplicate_airline_code_multiplies_counts_by_name_but_not_by_code(spark):
    flights_df = make_flights_for_airlines(spark, "ONE", "ONE")
    airlines_df = make_airlines_df(
        spark, ("Twice", "ONE"), ("Twice", "ONE"), (None, "ONE")
    )
    assert rows_of(questions.top_airline(flights_df, airlines_df))[0][1:] == (
        None,
        "ONE",
        2,
    )
    assert rows_of(questions.top_airline_name(flights_df, airlines_df))[0][1:] == (
        "Twice",
        4,
    )


def test_unmatched_airlines_can_rank_first(spark, airports):
    flights_df = make_flights_for_airlines(spark, "NEW", "OLD", "ONE")
    airlines_df = make_airlines_df(spark, ("Known", "ONE"))
    assert rows_of(questions.top_airline(flights_df, airlines_df))[0][1:] == (
        None,
        None,
        1,
    )
    leaders_df = questions.regional_leader(flights_df, airlines_df, airports)
    assert rows_of(leaders_df)[0][1:] == ("North", None, 2)


def test_ties_are_broken_by_smallest_code_point(spark):
    airlines_df = make_airlines_df(spark, ("apple", "ONE"), ("Zebra", "TWO"))
    top_airline_df = questions.top_airline_name(
        make_flights_for_airlines(spark, "ONE", "TWO"), airlines_df
    )
    assert rows_of(top_airline_df, "airline_name") == [("Zebra",)]


def test_longest_route_handles_antipodes_and_ranks_null_distances_last(spark, airports):
    flights_df = make_flights_for_routes(
        spark, "AAA-ZZZ", "CCC-AAA", "AAA-CCC", "AAA-WWW", "ZZZ-AAA"
    )
    [(*_, origin, destination, distance)] = rows_of(
        questions.longest_route(flights_df, airports)
    )
    assert (origin, destination) == ("Aport", "Cport")
    assert distance == pytest.approx(180 * KM_PER_DEGREE)


def test_average_distance_includes_zeros_and_ignores_nulls(spark, airports):
    flights_df = make_flights_for_routes(
        spark, "AAA-BBB", "AAA-AAA", "AAA-ZZZ", "WWW-AAA", "ZZZ-AAA"
    )
    averages = rows_of(
        questions.average_distance(flights_df, airports), "continent", "avg_distance"
    )
    assert averages == [("North", pytest.approx(5 * KM_PER_DEGREE)), ("South", None)]


def test_top_models_groups_unmatched_origins_under_null_country(spark, airports):
    aircraft_codes = ["M4", "M4", "M3", "M2", None]
    rows = [
        make_flight(i, route="ZZZ-AAA", aircraft_code=code)
        for i, code in enumerate(aircraft_codes)
    ]
    ranked_df = questions.top_models(
        make_df(spark, "flights", rows), make_airlines_df(spark), airports
    )
    assert rows_of(
        ranked_df, "rank", "country", "aircraft_code", "num_active_flights"
    ) == [
        (1, None, "M4", 2),
        (2, None, None, 1),
        (3, None, "M2", 1),
    ]


def test_airborne_answers_count_each_airborne_flight_once(spark, airports):
    rows = [
        *[make_flight(1)] * 3,
        make_flight(2),
        make_flight(2, delay=9, on_ground=1),
        make_flight(3, airline_icao="N/A"),
        make_flight(3, delay=9),
    ]
    airlines_df = make_airlines_df(spark, ("Uno", "ONE"), ("One", "ONE"), (None, "ONE"))
    duplicated_airports_df = airports.union(airports)
    answers = report.airborne_answers(
        make_df(spark, "flights", rows), airlines_df, duplicated_airports_df
    )
    assert rows_of(
        report.build_report(answers), "question", "scope", "name", "value"
    ) == [
        (1, None, "One", 2),
        (2, "North", "One", 2),
        (3, None, "Aport", pytest.approx(10 * KM_PER_DEGREE)),
        (4, "North", None, pytest.approx(10 * KM_PER_DEGREE)),
        (5, None, "One", 2),
        (6, "Norland", None, 2),
    ]


def test_airborne_report_matches_standard_report_on_deduplicated_airborne_data(
    spark, awkward_dir, tmp_path
):
    sorted_flights = sorted(
        make_edge_case_tables()["flights"], key=lambda row: row["landed_at"]
    )
    latest_by_key = {
        (row["flight_id"], row["pulled_at"]): row for row in sorted_flights
    }
    unique_airports_sql = """SELECT DISTINCT ON (iata) name, iata, icao, latitude, longitude, country
        FROM usable_airports ORDER BY icao"""
    deduplicated_dir = write_tables(
        tmp_path,
        flights=[row for row in latest_by_key.values() if row["on_ground"] == 0],
        airlines=query_duckdb(
            awkward_dir, "SELECT min(name), NULL, icao FROM airlines GROUP BY icao"
        ),
        airports=query_duckdb(awkward_dir, unique_airports_sql),
        **COUNTRIES,
    )
    expected = run_reference_sql("published_answers", deduplicated_dir)
    assert_same_rows(airborne_report(spark, awkward_dir), expected)
