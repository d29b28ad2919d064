"""Tests that approximate aggregations stay within tolerance of the exact results."""

import math
from collections import defaultdict

import pytest

from airtally.analytics.estimates import PERCENTS, fleet_sizes, fleet_sketches
from airtally.plans import markets
from tests.builders import make_flight, make_df, rows_of
from tests.comparison import query_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_fleet_sizes_are_within_two_percent(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        "SELECT airline_icao, coalesce(situationdate, 'all'), count(DISTINCT icao_24bit) FROM clean"
        " WHERE regexp_full_match(icao_24bit, '[0-9A-F]{6}')"
        " GROUP BY airline_icao, ROLLUP (situationdate)",
    )
    expected = [
        (*key, pytest.approx(count, rel=0.02)) for *key, count in sorted(exact_counts)
    ]
    assert rows_of(markets.fleet_sizes(spark, data_dir)) == expected


def test_sketches_of_overlapping_batches_merge_without_double_counting(spark):
    first_df, second_df = (
        fleet_sketches(
            make_df(
                spark,
                "flights",
                [make_flight(n, icao_24bit=f"{n:06X}") for n in flight_ids],
            )
        )
        for flight_ids in (range(30), range(20, 50))
    )
    merged = rows_of(fleet_sizes(first_df.union(second_df)), "period", "aircraft")
    assert merged == [("2024-03-30", 50), ("all", 50)]


def test_distance_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    distances = defaultdict(list)
    distances_sql = "SELECT continent, distance FROM routed WHERE distance IS NOT NULL"
    for continent, distance in sorted(query_duckdb(data_dir, distances_sql)):
        distances[continent].append(distance)
    actual = rows_of(markets.distance_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, p) for name in distances for p in PERCENTS
    ]
    for continent, percentile, row_count, estimate in actual:
        sorted_distances = distances[continent]
        assert row_count == len(sorted_distances)
        lower_bound = sorted_distances[
            max(math.floor((percentile - 1) * row_count / 100), 1) - 1
        ]
        upper_bound = sorted_distances[
            math.ceil((percentile + 1) * row_count / 100) - 1
        ]
        assert lower_bound - 1e-3 <= estimate <= upper_bound + 1e-3
