"""Job tests on small synthetic inputs with hand-computed results, mostly boundary cases."""

import math

import pytest

from airtally.functions.geo import EARTH_RADIUS_KM
from airtally.plans import answers, markets, preparation, quality, routes
from tests.builders import (
    COUNTRIES,
    MICROSECOND_IN_MINUTES,
    at_minute,
    make_flight,
    rows_of,
    write_tables,
)

AIRPORTS = [
    ("Aport", "AAA", "I1", "0", "0", "Norland"),
    ("Bport", "BBB", "I2", "0", "10", "Nordia"),
    ("Cport", "CCC", "I3", "0", "30", "Sudland"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        return job(
            spark,
            write_tables(tmp_path, **{"airports": AIRPORTS, **COUNTRIES, **tables}),
        )

    return run_job


def degrees_to_km(degrees: float):
    """Convert degrees along the equator to kilometres, wrapped in `pytest.approx`."""
    return pytest.approx(math.radians(degrees) * EARTH_RADIUS_KM)


def test_top_models_are_sorted_by_snapshot_country_and_rank(run):
    cases = [(30, "AAA", "X"), (0, "CCC", "X"), (0, "AAA", "A"), (0, "ZZZ", "X")]
    cases += [(0, "AAA", "B")] * 2 + [(0, "AAA", None), (0, "AAA", "C")]
    rows = [
        make_flight(1, minute, route=f"{origin}-BBB", aircraft_code=model)
        for minute, origin, model in cases
    ]
    actual = run(answers.top_models, flights=rows).toArrow().to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        (at_minute(0), None, "X", 1, 1),
        (at_minute(0), "Norland", "B", 2, 1),
        (at_minute(0), "Norland", None, 1, 2),
        (at_minute(0), "Norland", "A", 1, 3),
        (at_minute(0), "Sudland", "X", 1, 1),
        (at_minute(30), "Norland", "X", 1, 1),
    ]


def test_model_with_two_manufacturers_counts_for_both(run):
    aircraft_types = [
        ("M1", "Zed"),
        ("M1", "Abel"),
        ("M2", "Zed"),
        ("M3", None),
        (None, "Nobody"),
    ]
    models = ["M1", "M2", *["M3", None, "unlisted"] * 3]
    rows = [make_flight(1, aircraft_code=model) for model in models] + [
        make_flight(1, 30)
    ]
    result = run(answers.top_manufacturer, flights=rows, aircraft_types=aircraft_types)
    assert rows_of(result) == [(at_minute(0), "Zed", 2), (at_minute(30), "Abel", 1)]


def test_unknown_home_countries_form_one_group(run):
    home_countries = [
        ("ONE", "Norland"),
        ("ONE", "Norland"),
        ("ONE", "Sudland"),
        ("TWO", None),
    ]
    rows = [make_flight(1, airline_icao=code) for code in ("ONE", "TWO", "NEW")]
    result = run(
        answers.top_models_by_airline_country,
        flights=rows,
        airline_homes=home_countries,
    )
    counts = rows_of(result, "airline_country", "num_active_flights", "rank")
    assert counts == [(None, 2, 1), ("Norland", 2, 1), ("Sudland", 1, 1)]


def test_trailing_window_excludes_snapshot_exactly_one_day_old(run):
    rows = [make_flight(1)] * 5 + [
        make_flight(1, 1440 - MICROSECOND_IN_MINUTES),
        make_flight(1, 1440, airline_icao="N/A"),
    ]
    assert rows_of(run(markets.airline_trailing_activity, flights=rows)) == [
        ("ONE", at_minute(0), 5, 5, 5),
        ("ONE", at_minute(1440 - MICROSECOND_IN_MINUTES), 1, 3, 5),
        ("ONE", at_minute(1440), 0, 0.5, 1),
    ]


def test_connection_requires_at_least_45_minutes(run):
    legs = [("AAA-BBB", 0, 60), ("AAA-BBB", 90, 99), ("BBB-CCC", 105, 200)]
    legs.append(("BBB-DDD", 105 - MICROSECOND_IN_MINUTES, 200))
    rows = [
        make_flight(n, minute, route=leg[0])
        for n, leg in enumerate(legs)
        for minute in leg[1:]
    ]
    result = run(routes.earliest_arrival_from_hub, flights=rows)
    assert rows_of(result) == [
        ("BBB", "AAA", at_minute(60)),
        ("CCC", "AAA", at_minute(200)),
    ]


def test_as_of_join_is_inclusive_of_pull_timestamp(run):
    pulls = [
        (at_minute(10), "Old", None, "ONE"),
        (at_minute(20), "New", None, "ONE"),
        (at_minute(30), "X", None, "TWO"),
    ]
    rows = [
        make_flight(n, minute)
        for n, minute in enumerate(
            [10 - MICROSECOND_IN_MINUTES, 20 - MICROSECOND_IN_MINUTES, 20, 30]
        )
    ]
    result = run(
        preparation.flights_with_lists_as_of, flights=rows, airline_pulls=pulls
    )
    actual = rows_of(result, "flight_id", "airlines_pulled_at", "airline_name")
    assert actual == [
        (0, None, None),
        (1, at_minute(10), "Old"),
        (2, at_minute(20), "New"),
        (3, at_minute(30), None),
    ]


def test_thin_status_applies_below_half_the_interpolated_median_size(run):
    snapshot_sizes = {0: 2, 60: 3, 180: 4, 190: 8, 200: 9, 210: 9}
    rows = [
        make_flight(n, minute, 30)
        for minute, size in snapshot_sizes.items()
        for n in range(size)
    ]
    result = run(
        quality.snapshot_completeness,
        flights=[*rows, make_flight(0, 0, 30 + MICROSECOND_IN_MINUTES)],
    )
    assert rows_of(result) == [
        (at_minute(0), 1, 3, 1, 2, "thin"),
        (at_minute(60), 1, 3, 0, 3, "ok"),
        (at_minute(120), 0, 0, 0, None, "missing"),
        (at_minute(180), 4, 30, 0, 4, "ok"),
    ]


def test_turnover_counts_new_continuing_dropped_and_returning_flights(run):
    ids_by_minute = {0: [1, 2, 2], 30: [2, 3], 5000: [1, 3, 4]}
    rows = [
        make_flight(flight_id, minute)
        for minute, flight_ids in ids_by_minute.items()
        for flight_id in flight_ids
    ]
    assert rows_of(run(quality.snapshot_turnover, flights=rows)) == [
        (at_minute(0), 2, 0, 2, 0, 0),
        (at_minute(30), 2, 1, 1, 0, 1),
        (at_minute(5000), 3, 1, 1, 1, 1),
    ]


def test_busiest_routes_count_distinct_flights_regardless_of_direction(run):
    rows = [
        make_flight(1),
        make_flight(1, 30),
        make_flight(2, route="BBB-AAA", airline_icao="AIR"),
    ]
    rows += [
        make_flight(3, route="CCC-BBB"),
        make_flight(3, 30, route="CCC-AAA"),
        make_flight(4, route="AAA-AAA"),
    ]
    assert rows_of(run(markets.busiest_routes, flights=rows)) == [
        ("2024-03-30", 1, "AAA", "BBB", 2, 2, "AIR"),
        ("2024-03-30", 2, "AAA", "CCC", 1, 1, "ONE"),
        ("2024-03-30", 3, "BBB", "CCC", 1, 1, "ONE"),
    ]


def test_rollup_recomputes_distinct_counts_at_each_level(run):
    rows = [
        make_flight(1),
        make_flight(1),
        make_flight(1, 30, route="BBB-AAA"),
        make_flight(3, route="ZZZ-AAA"),
    ]
    rows.append(make_flight(2, route="BBB-AAA", airline_icao="TWO"))
    assert rows_of(run(markets.traffic_rollup, flights=rows)) == [
        ("airport", "North", "Nordia", "BBB", 2, 2, 2),
        ("airport", "North", "Norland", "AAA", 2, 1, 1),
        ("continent", "North", None, None, 4, 2, 2),
        ("country", "North", "Nordia", None, 2, 2, 2),
        ("country", "North", "Norland", None, 2, 1, 1),
        ("total", None, None, None, 4, 2, 2),
    ]


def test_airport_list_changes_compare_distinct_values(run):
    previous_rows = [("Same", "AAA", "I1"), ("Old", "BBB", "I2"), ("Gone", "CCC", "I3")]
    current_rows = previous_rows[:1] * 2 + [
        ("New", "BBB", None),
        ("Come", "DDD", "I4"),
        ("X", "N/A", "I5"),
    ]
    pulls = [(at_minute(0), *row) for row in previous_rows] + [
        (at_minute(10), *row) for row in current_rows
    ]
    assert rows_of(run(quality.airport_list_changes, airport_pulls=pulls)) == [
        (at_minute(10), "BBB", "changed", "icao,name"),
        (at_minute(10), "CCC", "removed", None),
        (at_minute(10), "DDD", "added", None),
    ]


def test_route_counts_are_unaffected_by_duplicate_or_unmatched_airports(run):
    flown_routes = ["AAA-BBB", "AAA-BBB", "AAA-ZZZ", "ZZZ-AAA", "AAA-N/A"]
    airports = [*AIRPORTS, AIRPORTS[0], ("Other B", "BBB", "I9", "0", "20", "Nordia")]
    rows = [make_flight(1, route=route) for route in flown_routes]
    assert rows_of(run(markets.route_lengths, flights=rows, airports=airports)) == [
        ("AAA", "BBB", 2, degrees_to_km(10), degrees_to_km(20)),
        ("AAA", "ZZZ", 1, None, None),
        ("ZZZ", "AAA", 1, None, None),
    ]
