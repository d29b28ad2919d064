"""Predict an airborne flight's destination without using its filed destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.codes import known_or_null
from airtally.functions.geo import (
    AIRCRAFT,
    Position,
    angle_between,
    bearing,
    cartesian_km,
    haversine_km,
    is_valid_position,
    destination_point,
)
from airtally.models.choice import predict_by_vote
from airtally.models.inputs import located_airports, newest_day, split
from airtally.operators.lookup import join_lookup
from airtally.operators.sightings import get_latest_sightings
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN
from airtally.scratch import materialize

# Ground distance covered per foot of altitude in a typical descent of about two degrees.
_GLIDE_KM_PER_FOOT = 0.008
_ASSUMED_ALTITUDE = 20_000
_AIRPORT_POSITION: Position = ("airport_latitude", "airport_longitude")

# 3D grids for bucketing the projected touchdown point: (cell size in km, offset in cells).
_GRIDS = {
    "spot": (40, 0.0),
    "locality": (110, 0.25),
    "other_locality": (110, 0.75),
    "area": (320, 0.0),
    "other_area": (320, 0.5),
    "region": (900, 0.25),
    "other_region": (900, 0.75),
}
_CONTEXTS = [
    ["spot"],
    ["locality"],
    ["other_locality"],
    ["area"],
    [AIRLINE, "area"],
    [AIRLINE, "other_area"],
    [ORIGIN, "other_area"],
    [AIRLINE, ORIGIN, "region"],
    [AIRLINE, ORIGIN, "other_region"],
    [AIRLINE, ORIGIN, "sector"],
    [AIRLINE, ORIGIN],
    ["callsign", ORIGIN],
]


def predict_destination(flights: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Predict from each flight's latest airborne position. The latest date is held out as 'test'.

    Earlier flights with a nearby projected touchdown point vote for their destinations, especially
    those with the same airline and origin. The votes are combined with features measuring how well
    each airport matches the aircraft's heading and altitude.
    """
    examples = materialize(_build_examples(flights))
    airports = located_airports(raw_airports)

    def add_approach_features(candidates: DataFrame) -> DataFrame:
        with_position = join_lookup(
            candidates,
            airports,
            {"candidate": "iata"},
            dict(zip(_AIRPORT_POSITION, AIRCRAFT)),
        )
        features = F.concat("features", F.array(*_approach_features()))
        return with_position.withColumn("features", features)

    return predict_by_vote(
        examples, _CONTEXTS, add_approach_features, [*AIRCRAFT, "heading", "glide_km"]
    )


def _build_examples(flights: DataFrame) -> DataFrame:
    columns = [
        AIRLINE,
        ORIGIN,
        DESTINATION,
        "callsign",
        *AIRCRAFT,
        "altitude",
        "heading",
    ]
    is_airborne = (F.col("on_ground") == 0) & is_valid_position()
    altitude = F.greatest(F.coalesce("altitude", F.lit(_ASSUMED_ALTITUDE)), F.lit(0))
    touchdown = cartesian_km(
        destination_point(AIRCRAFT, F.zeroifnull("heading"), F.col("glide_km"))
    )
    grid_cells = {
        name: F.xxhash64(
            *(F.floor(F.col(axis) / cell_size_km + offset) for axis in touchdown)
        )
        for name, (cell_size_km, offset) in _GRIDS.items()
    }
    return (
        get_latest_sightings(flights, columns, is_airborne)
        .withColumn("actual", known_or_null(DESTINATION))
        .withColumn("split", split("actual", "pulled_at", newest_day(flights)))
        .withColumn("glide_km", altitude * _GLIDE_KM_PER_FOOT)
        .withColumns(touchdown)
        .withColumns(grid_cells | {"sector": F.expr("heading DIV 20")})
        .drop(DESTINATION, *touchdown)
    )


def _approach_features() -> list[Column]:
    distance = haversine_km(AIRCRAFT, _AIRPORT_POSITION)
    heading_error = angle_between(
        bearing(AIRCRAFT, _AIRPORT_POSITION), F.col("heading")
    )
    log_distance_ratio = F.log((distance + 20) / (F.col("glide_km") + 20))
    return [
        F.isnotnull(_AIRPORT_POSITION[0]).cast("double"),
        F.zeroifnull(-F.log1p(heading_error / 3)),
        -F.greatest(log_distance_ratio, F.lit(0)),
        F.least(log_distance_ratio, F.lit(0)),
        F.zeroifnull(F.exp(F.pow(log_distance_ratio, 2) * -4)),
    ]
