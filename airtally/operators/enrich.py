"""Enrich flights, or weighted flight counts, with airports, airlines and route distances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.geo import Position, haversine_km, parse_degrees
from airtally.operators.lookup import join_lookup
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN

ORIGIN_POSITION: Position = ("origin_latitude", "origin_longitude")
DESTINATION_POSITION: Position = ("dest_latitude", "dest_longitude")

_DESTINATION_NAMES = {
    "name_airport": "dest_airport_name",
    "country": "dest_country",
    "continent": "dest_continent",
}


def _parse_coordinates(position: Position) -> dict[str, Column]:
    return dict(zip(position, (parse_degrees("latitude"), parse_degrees("longitude"))))


def with_origin(
    df: DataFrame,
    airports: DataFrame,
    columns: Sequence[str] = (),
    how: str = "left",
    located: bool = False,
) -> DataFrame:
    """Add the origin airport's ``columns`` and, if ``located``, ``ORIGIN_POSITION``."""
    projection = {name: name for name in columns} | (
        _parse_coordinates(ORIGIN_POSITION) if located else {}
    )
    return join_lookup(df, airports, {ORIGIN: "iata"}, projection, how)


def with_destination(
    df: DataFrame,
    airports: DataFrame,
    columns: Sequence[str] = (),
    how: str = "left",
    located: bool = False,
) -> DataFrame:
    """Add the destination's ``columns`` as ``dest_*`` and, if ``located``, its position."""
    projection = {_DESTINATION_NAMES[name]: name for name in columns}
    projection |= _parse_coordinates(DESTINATION_POSITION) if located else {}
    return join_lookup(df, airports, {DESTINATION: "iata"}, projection, how)


def with_distance(
    df: DataFrame,
    airports: DataFrame,
    origin_columns: Sequence[str] = (),
    destination_columns: Sequence[str] = (),
    how: tuple[str, str] = ("inner", "left"),
) -> DataFrame:
    """Add columns of both airports, their positions and the ``distance`` between them.

    ``how`` gives the origin and destination join types. By default the origin must match, while an
    unmatched destination or unparseable coordinates leave the distance null.
    """
    routes = with_origin(df, airports, origin_columns, how[0], located=True)
    routes = with_destination(
        routes, airports, destination_columns, how[1], located=True
    )
    return routes.withColumn(
        "distance", haversine_km(ORIGIN_POSITION, DESTINATION_POSITION)
    )


def with_known_distance(
    df: DataFrame, airports: DataFrame, origin_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply ``with_distance`` and keep only the rows with a non-null distance."""
    routes = with_distance(df, airports, origin_columns, how=("inner", "inner"))
    # Filter on the coordinates, not the distance, to keep the trigonometry out of the predicate.
    for name in (*ORIGIN_POSITION, *DESTINATION_POSITION):
        routes = routes.filter(F.isnotnull(name))
    return routes


def filter_regional(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep rows whose airports both match and are on the same continent, adding ``continent``."""
    routes = with_origin(df, airports, ["continent"], "inner")
    return join_lookup(
        routes, airports, {DESTINATION: "iata", "continent": "continent"}, {}, "inner"
    )


def with_airline(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name``, once per matching row in ``airlines``; null if there is no match."""
    return join_lookup(df, airlines, {AIRLINE: "icao"}, {"airline_name": "name"})


def with_airline_label(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the minimum non-null name per airline code as ``airline_name``; never duplicates rows."""
    return with_airline(df, airlines.groupBy("icao").agg(F.min("name").alias("name")))


def with_airport_pair(df: DataFrame) -> DataFrame:
    """Add both codes, sorted, as ``airport_a`` and ``airport_b``; drop same-airport flights."""
    pair = {
        "airport_a": F.least(ORIGIN, DESTINATION),
        "airport_b": F.greatest(ORIGIN, DESTINATION),
    }
    return df.filter(F.col(ORIGIN) != F.col(DESTINATION)).withColumns(pair)
