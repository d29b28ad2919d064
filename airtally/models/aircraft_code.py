"""Predict a flight's aircraft model without using features that identify the aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.codes import known_or_null
from airtally.models.choice import predict_by_vote
from airtally.models.inputs import cruise_profile, located_airports, newest_day, split
from airtally.operators.enrich import with_distance
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN
from airtally.scratch import materialize

_CONTEXTS = [
    [AIRLINE],
    [AIRLINE, ORIGIN],
    [AIRLINE, DESTINATION],
    [AIRLINE, "airport_a", "airport_b"],
    [AIRLINE, "airport_a", "airport_b", "speed_class"],
    [AIRLINE, "airport_a", "airport_b", "altitude_band"],
    [AIRLINE, "speed_band"],
    [AIRLINE, "altitude_band"],
    [AIRLINE, "length_band"],
    [AIRLINE, "altitude_band", "length_band"],
    [AIRLINE, "altitude_band", "speed_class"],
    [AIRLINE, "altitude_band", "speed_band"],
    ["altitude_band", "speed_band"],
]


def predict_aircraft_code(flights: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Predict each flight's aircraft model, holding out the latest date as the 'test' split.

    The prediction is a vote among the airline's earlier flights with the same route or airports,
    or with similar cruise speed, cruise altitude and route length. Unseen airlines fall back to
    flights from any airline with a similar cruise profile.
    """
    latest_record = F.max_by(
        F.struct("pulled_at", AIRLINE, ORIGIN, DESTINATION, "aircraft_code"),
        F.struct("pulled_at", "landed_at"),
    )
    profiles = flights.groupBy("flight_id").agg(
        latest_record.alias("newest"), *cruise_profile()
    )
    routes = with_distance(
        profiles.select("*", "newest.*"),
        located_airports(raw_airports),
        how=("left", "left"),
    )
    features = materialize(
        routes.withColumn("actual", known_or_null("aircraft_code"))
        .withColumn("split", split("actual", "pulled_at", newest_day(flights)))
        .selectExpr(
            "flight_id",
            "pulled_at",
            "split",
            "actual",
            AIRLINE,
            ORIGIN,
            DESTINATION,
            f"least({ORIGIN}, {DESTINATION}) AS airport_a",
            f"greatest({ORIGIN}, {DESTINATION}) AS airport_b",
            "floor(cruise_altitude / 1000) AS altitude_band",
            "floor(cruise_speed / 15) AS speed_band",
            "floor(cruise_speed / 60) AS speed_class",
            "floor(2 * log2(1 + distance)) AS length_band",
        )
    )
    return predict_by_vote(features, _CONTEXTS)
