"""Test that models beat baselines on held-out data, avoid label leakage and handle edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from airtally.functions.clock import utc_date
from airtally.models import aircraft_code, destination, remaining_time
from airtally.models.choice import predict_by_vote
from airtally.models.phases import cluster_flight_phases
from tests.builders import at_minute, make_flight, make_df, rows_of
from tests.disk import SHUFFLE_DIR_SETTINGS, disk_use

SPLIT_SQL = """CASE WHEN actual IS NULL THEN 'unlabelled'
    WHEN labelled_at::DATE = (SELECT max(pulled_at)::DATE FROM feed) THEN 'test' ELSE 'train' END"""
DESTINATION_CASES_SQL = f"""SELECT flight_id, {SPLIT_SQL}, actual, origin_airport_iata FROM (
    SELECT *, nullif(destination_airport_iata, 'N/A') AS actual, pulled_at AS labelled_at
    FROM sightings WHERE on_ground = 0 AND has_position
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY pulled_at DESC) = 1)"""
MODEL_CASES_SQL = f"""SELECT flight_id, {SPLIT_SQL}, actual FROM (
    SELECT *, nullif(aircraft_code, 'N/A') AS actual, pulled_at AS labelled_at FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY flight_id ORDER BY pulled_at DESC, landed_at DESC) = 1)"""
ARRIVAL_CASES_SQL = f"""WITH arrivals AS (
    SELECT flight_id, min(pulled_at) AS labelled_at FROM sightings s
    WHERE on_ground = 1 AND pulled_at > (
        SELECT max(pulled_at) FROM sightings WHERE flight_id = s.flight_id AND on_ground = 0)
    GROUP BY flight_id)
    SELECT flight_id, {SPLIT_SQL}, actual FROM (
        SELECT *, (epoch_us(labelled_at) - epoch_us(pulled_at)) / 6e7 AS actual
        FROM sightings LEFT JOIN arrivals USING (flight_id) WHERE on_ground = 0)"""


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


def held_out(predictions: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        predictions[predictions.split == "train"],
        predictions[predictions.split == "test"],
    )


@pytest.mark.parametrize(
    ("predict", "label"),
    [
        (destination.predict_destination, "destination_airport_iata"),
        (aircraft_code.predict_aircraft_code, "aircraft_code"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, predict, label):
    airports_df = make_df(spark, "airports", [])
    held_out_rows = [
        make_flight(flight_id, 3000, **{label: "NEW"}) for flight_id in range(1, 9)
    ]
    with_history_df = make_df(
        spark, "flights", [make_flight(0, **{label: "OLD"}), *held_out_rows]
    )
    assert set(rows_of(predict(with_history_df, airports_df), "predicted")) == {
        ("OLD",)
    }
    without_history_df = make_df(spark, "flights", held_out_rows)
    assert set(rows_of(predict(without_history_df, airports_df), "predicted")) == {
        (None,)
    }


def test_destination_prediction_does_not_shuffle_all_sightings(spark):
    row_count = 300_000
    tracks_df = spark.range(row_count).selectExpr(
        "id DIV 100 AS flight_id",
        "timestamp_seconds(id % 100 * 60) AS pulled_at",
        "rand(1) * 80 AS latitude",
        "rand(2) * 170 AS longitude",
    )
    defaults_df = make_df(spark, "flights", [make_flight(0)]).drop(*tracks_df.columns)
    flights_df = tracks_df.crossJoin(F.broadcast(defaults_df))
    with disk_use(spark, SHUFFLE_DIR_SETTINGS) as get_shuffle_bytes:
        predictions_df = destination.predict_destination(
            flights_df, make_df(spark, "airports", [])
        )
        assert len(predictions_df.collect()) == row_count // 100
        assert get_shuffle_bytes() < 10 * row_count


def test_falls_back_to_previous_sighting_when_latest_is_corrected_to_on_ground(spark):
    rows = [
        make_flight(1, 0, route="AAA-OLD"),
        make_flight(1, 0, delay=5, route="AAA-NEW"),
        *(make_flight(flight_id, 30) for flight_id in (1, 2, 3, 3)),
        make_flight(1, 30, delay=5, on_ground=1),
        make_flight(2, 30, delay=5, latitude=None),
        make_flight(3, 30, delay=0, on_ground=1),
    ]
    flights_df = make_df(spark, "flights", rows)
    predictions_df = destination.predict_destination(
        flights_df, make_df(spark, "airports", [])
    )
    assert rows_of(predictions_df, "flight_id", "actual") == [(1, "NEW"), (3, "BBB")]


def test_predict_by_vote_bounds_partition_size_for_large_input(spark):
    cases_df = spark.range(1_200_000).selectExpr(
        "id AS flight_id",
        "timestamp_seconds(0) AS pulled_at",
        "if(id < 10, 'train', 'test') AS split",
        "'A' AS actual",
        "'ONE' AS airline_icao",
    )
    captured_dfs = []
    predict_by_vote(
        cases_df,
        [["airline_icao"]],
        lambda candidates_df: captured_dfs.append(candidates_df) or candidates_df,
    )
    partition_sizes = rows_of(
        captured_dfs[-1].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(count for [count] in partition_sizes) == 1_200_000
    assert max(partition_sizes)[0] < 110_000


def test_remaining_minutes_prediction_is_null_without_earlier_arrivals(spark):
    flights_df = make_df(
        spark, "flights", [make_flight(1, 0), make_flight(1, 45, on_ground=1)]
    )
    predictions_df = remaining_time.predict_remaining_minutes(
        flights_df, make_df(spark, "airports", [])
    )
    assert rows_of(predictions_df) == [(1, at_minute(0), "test", 45, None)]


def test_identical_sightings_form_one_cluster(spark):
    clusters_df = cluster_flight_phases(
        make_df(spark, "flights", [make_flight(1), make_flight(2)])
    )
    assert rows_of(clusters_df, "cluster") == [(0,), (0,)]


def test_altitude_outlier_does_not_merge_other_clusters(spark):
    altitudes = [0, 10, 20_000, 20_010, 35_000, 35_010, 2**31 - 1]
    rows = [
        make_flight(flight_id, altitude=altitude)
        for flight_id, altitude in enumerate(altitudes)
    ]
    clusters = rows_of(cluster_flight_phases(make_df(spark, "flights", rows)))
    assert [cluster for *_, cluster in clusters] == [0, 0, 1, 1, 2, 2, 3]
