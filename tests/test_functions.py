"""Tests for the geospatial and date/time column expressions."""

import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from airtally.functions import clock, geo
from tests.builders import rows_of
from tests.plain import great_circle_km

START = ("lat_a", "lon_a")
END = ("lat_b", "lon_b")
POSITION_PAIR_SCHEMA = "lat_a double, lon_a double, lat_b double, lon_b double"


def random_positions(count: int, seed: int = 0) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    return [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]


def test_haversine_is_symmetric_and_matches_reference_implementation(spark):
    pairs = [
        (*a, *b) for a, b in zip(random_positions(300, 1), random_positions(300, 2))
    ]
    distance_cols = geo.haversine_km(START, END), geo.haversine_km(END, START)
    for *pair, forward_km, reverse_km in (
        spark.createDataFrame(pairs, POSITION_PAIR_SCHEMA)
        .select("*", *distance_cols)
        .collect()
    ):
        assert (
            forward_km
            == pytest.approx(reverse_km)
            == pytest.approx(great_circle_km(pair[:2], pair[2:]))
        )


@pytest.mark.parametrize(
    ("other", "expected"),
    [
        (lambda lat, lon: (-lat, lon + 180), math.pi * geo.EARTH_RADIUS_KM),
        (lambda lat, lon: (lat, lon), 0),
        (lambda lat, lon: (180 - lat, lon + 180), 0),
    ],
    ids=["antipodes", "equal", "equal_beyond_the_pole"],
)
def test_haversine_rounding_error_does_not_produce_nan(spark, other, expected):
    pairs_df = spark.createDataFrame(
        [(*point, *other(*point)) for point in random_positions(500)],
        POSITION_PAIR_SCHEMA,
    )
    distances = [
        row[0] for row in pairs_df.select(geo.haversine_km(START, END)).collect()
    ]
    assert distances == pytest.approx([expected] * 500, abs=1e-3)


def test_haversine_returns_null_for_null_coordinate(spark):
    pairs_df = spark.createDataFrame(
        [(None, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, None)], POSITION_PAIR_SCHEMA
    )
    assert rows_of(pairs_df.select(geo.haversine_km(START, END))) == [(None,), (None,)]


def test_destination_point_round_trips_bearing_and_distance(spark):
    pairs = [
        (*a, *b) for a, b in zip(random_positions(100, 3), random_positions(100, 4))
    ]
    bearings_df = spark.createDataFrame(pairs, POSITION_PAIR_SCHEMA).withColumns(
        {"course": geo.bearing(START, END), "km": geo.haversine_km(START, END)}
    )
    destination = geo.destination_point(START, F.col("course"), F.col("km"))
    assert (
        bearings_df.select(F.max(geo.haversine_km(destination, END))).first()[0] < 1e-3
    )


def test_parse_degrees_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1e2": 100.0, "400": 400.0}
    invalid_inputs = [
        "",
        "N/A",
        "NaN",
        "Infinity",
        "1e999",
        "3,5",
        "5d",
        "0x10",
        "1 2",
        "--1",
        None,
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in [*valid_cases, *invalid_inputs]], "text string"
    )
    parsed = dict(texts_df.select("text", geo.parse_degrees("text")).collect())
    assert parsed == valid_cases | dict.fromkeys(invalid_inputs)


def test_dates_and_hours_are_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 2, 29, 7, 8, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    timestamps_df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "at timestamp"
    )
    result = timestamps_df.select(
        clock.utc_date("at").alias("date"), clock.utc_hour("at").alias("hour")
    )
    assert rows_of(result) == [
        ("1969-12-31", "23"),
        ("2024-02-29", "07"),
        ("2024-03-31", "23"),
    ]
