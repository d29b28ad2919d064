"""Predict the time remaining until an airborne flight is observed on the ground."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.analytics.tracks import get_trailing_ground_records
from airtally.functions.clock import minutes_between
from airtally.functions.geo import (
    AIRCRAFT,
    angle_between,
    bearing,
    haversine_km,
    is_valid_position,
)
from airtally.models.inputs import (
    LEVEL_FLIGHT_RATE,
    located_airports,
    newest_day,
    split,
    weighted_sum,
)
from airtally.operators.enrich import DESTINATION_POSITION, with_destination
from airtally.operators.sightings import SIGHTING_KEY, deduplicate_sightings
from airtally.schemas import DESTINATION
from airtally.scratch import materialize

_ON_COURSE_DEGREES = 20

# Distance is only predictive to the extent that the heading agrees with the filed destination.
_NO_BEARING, _OFF_COURSE, _ON_COURSE = range(3)
_TERMS = {
    _NO_BEARING: ["1", "feet"],
    _OFF_COURSE: ["1", "feet", "km_to_go"],
    _ON_COURSE: ["1", "feet", "km_to_go", "km_to_go / knots"],
}
_FEATURES = [
    f"double(if(guidance = {course_status} AND trend = {trend}, {term}, 0))"
    for course_status, terms in _TERMS.items()
    for trend in (-1, 0, 1)
    for term in terms
]


def predict_remaining_minutes(flights: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Predict for every airborne sighting. Arrivals on the latest date are held out as 'test'.

    A flight's arrival is its first on-ground sighting after its last airborne one. The model is
    linear within each flight phase, and is fitted in a single pass using the normal equations.
    """
    columns = [
        DESTINATION,
        *AIRCRAFT,
        "altitude",
        "heading",
        "ground_speed",
        "vertical_speed",
    ]
    sightings = materialize(deduplicate_sightings(flights, [*columns, "on_ground"]))
    airborne = sightings.filter("on_ground = 0")
    landings = get_trailing_ground_records(sightings).filter("last_aloft IS NOT NULL")
    arrivals = landings.groupBy("flight_id").agg(F.min("pulled_at").alias("arrival"))
    enriched = with_destination(airborne, located_airports(raw_airports), located=True)
    remaining_km = F.when(
        is_valid_position(), haversine_km(AIRCRAFT, DESTINATION_POSITION)
    )
    enriched = enriched.withColumn("to_go", remaining_km)
    examples = materialize(
        enriched.join(arrivals, "flight_id", "left").select(
            *SIGHTING_KEY,
            split("arrival", "arrival", newest_day(flights)).alias("split"),
            minutes_between("pulled_at", "arrival").alias("actual_minutes"),
            *_sighting_features(),
        )
    )

    output_columns = [*SIGHTING_KEY, "split", "actual_minutes"]
    training = examples.filter("split = 'train'")
    if training.isEmpty():
        return examples.selectExpr(*output_columns, "double(NULL) AS predicted_minutes")
    estimator = LinearRegression(
        labelCol="actual_minutes", solver="normal", regParam=1e-3
    )
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    model = estimator.fit(training.withColumn("features", features))
    predicted = F.greatest(
        weighted_sum(_FEATURES, model.coefficients) + model.intercept, F.lit(0)
    )
    return examples.select(*output_columns, predicted.alias("predicted_minutes"))


def _sighting_features() -> list[Column]:
    """Build finite numeric features, imputing typical values for nulls and clipping outliers.

    ``trend`` is 1 in a climb, -1 in a descent and otherwise 0.
    """
    heading_error = angle_between(
        bearing(AIRCRAFT, DESTINATION_POSITION), F.col("heading")
    )
    course_status = (
        F.when(F.isnull("to_go"), _NO_BEARING)
        .when(heading_error <= _ON_COURSE_DEGREES, _ON_COURSE)
        .otherwise(_OFF_COURSE)
    )
    climb_rate = F.col("vertical_speed")
    trend = (
        F.when(climb_rate > LEVEL_FLIGHT_RATE, 1)
        .when(climb_rate < -LEVEL_FLIGHT_RATE, -1)
        .otherwise(0)
    )
    return [
        course_status.alias("guidance"),
        trend.alias("trend"),
        F.expr("coalesce(to_go, 0) AS km_to_go"),
        F.expr("least(greatest(coalesce(altitude, 20000), 0), 50000) AS feet"),
        F.expr("least(greatest(coalesce(ground_speed, 400), 100), 700) AS knots"),
    ]
