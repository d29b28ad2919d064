"""Compute all six answers in one pass over the flights and combine them into a report table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.analytics import questions
from airtally.concurrency import run_concurrently
from airtally.operators.cleaning import clean_airlines, clean_flights
from airtally.operators.lookup import count_by
from airtally.operators.ranking import first_per_group
from airtally.operators.sightings import deduplicate_sightings
from airtally.schemas import (
    AIRLINE,
    DESTINATION,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    ORIGIN,
    TEXT,
    schema,
)
from airtally.scratch import materialize

_CODE_COLUMNS = [ORIGIN, DESTINATION, AIRLINE, "aircraft_code"]

ANSWER_SCHEMAS = {
    "top_airline": schema(
        pulled_at=TIMESTAMP, name=TEXT, icao=TEXT, active_flights=LONG
    ),
    "regional_leader": schema(
        pulled_at=TIMESTAMP,
        continent=TEXT,
        airline_name=TEXT,
        num_regional_flights=LONG,
    ),
    "longest_route": schema(
        pulled_at=TIMESTAMP,
        aircraft_code=TEXT,
        name_airport=TEXT,
        dest_airport_name=TEXT,
        distance=DOUBLE,
    ),
    "average_distance": schema(
        pulled_at=TIMESTAMP, continent=TEXT, avg_distance=DOUBLE
    ),
    "top_airline_name": schema(
        pulled_at=TIMESTAMP, airline_name=TEXT, active_flights_count=LONG
    ),
    "top_models": schema(
        pulled_at=TIMESTAMP,
        country=TEXT,
        aircraft_code=TEXT,
        num_active_flights=LONG,
        rank=INT,
    ),
}
REPORT_SCHEMA = schema(
    pulled_at=TIMESTAMP,
    question=INT,
    scope=TEXT,
    rank=INT,
    name=TEXT,
    code=TEXT,
    dest_airport_name=TEXT,
    value=DOUBLE,
)

# Maps report fields to answer columns for questions 1 to 6, in order.
_REPORT_FIELD_MAPPING = {
    "top_airline": {"name": "name", "code": "icao", "value": "active_flights"},
    "regional_leader": {
        "scope": "continent",
        "name": "airline_name",
        "value": "num_regional_flights",
    },
    "longest_route": {
        "name": "name_airport",
        "code": "aircraft_code",
        "dest_airport_name": "dest_airport_name",
        "value": "distance",
    },
    "average_distance": {"scope": "continent", "value": "avg_distance"},
    "top_airline_name": {"name": "airline_name", "value": "active_flights_count"},
    "top_models": {
        "scope": "country",
        "rank": "rank",
        "code": "aircraft_code",
        "value": "num_active_flights",
    },
}


def snapshot_traffic(flights: DataFrame) -> DataFrame:
    """Pre-aggregate flights into the counts all six questions need. These can be re-aggregated."""
    return count_by(clean_flights(flights), "pulled_at", *_CODE_COLUMNS)


def six_answers(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    """Return the six answers by name, scanning the flights once into a shared aggregate."""
    writes = (partial(materialize, df) for df in (snapshot_traffic(flights), airports))
    traffic, airports = run_concurrently(flights.sparkSession, writes)
    return compute_answers(traffic, airlines, airports)


def compute_answers(
    traffic: DataFrame, airlines: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    """Return the answers by name. Each scans ``traffic``, a materialized ``snapshot_traffic``."""
    airlines = clean_airlines(airlines)
    return {
        "top_airline": questions.top_airline(traffic, airlines),
        "regional_leader": questions.regional_leader(traffic, airlines, airports),
        "longest_route": questions.longest_route(traffic, airports),
        "average_distance": questions.average_distance(traffic, airports),
        "top_airline_name": questions.top_airline_name(traffic, airlines),
        "top_models": questions.top_models(traffic, airlines, airports),
    }


def airborne_answers(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> dict[str, DataFrame]:
    """Return the six answers, counting each airborne flight exactly once per snapshot.

    Duplicate deliveries and grounded aircraft are excluded. Each lookup table is deduplicated by
    code, keeping the first airline by name and the first airport by icao, then its other columns.
    """
    airborne = deduplicate_sightings(flights, [*_CODE_COLUMNS, "on_ground"]).filter(
        "on_ground = 0"
    )
    return six_answers(
        airborne,
        airlines.groupBy("icao").agg(F.min("name").alias("name")),
        first_per_group(airports, ["iata"], ["icao", *airports.columns]),
    )


def build_report(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Union the answers into one table, numbered by ``question``. Inapplicable fields are null."""
    column_types = [
        (field.name, field.dataType.simpleString()) for field in REPORT_SCHEMA
    ]
    sections = []
    for number, (question, field_mapping) in enumerate(
        _REPORT_FIELD_MAPPING.items(), start=1
    ):
        source_exprs = {
            "pulled_at": "pulled_at",
            "question": number,
            "rank": 1,
            **field_mapping,
        }
        columns = (
            f"cast({source_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in column_types
        )
        sections.append(answers[question].selectExpr(*columns))
    return reduce(DataFrame.union, sections)
