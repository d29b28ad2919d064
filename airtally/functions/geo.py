"""Geospatial functions on a spherical Earth. Angles are in degrees, distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All published route lengths are based on this radius.
EARTH_RADIUS_KM = 6373.0

Position = tuple[Column | str, Column | str]
AIRCRAFT: Position = ("latitude", "longitude")

_DECIMAL_PATTERN = (
    r"\A *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"
)


def parse_degrees(text: Column | str) -> Column:
    """Parse a coordinate string, ignoring surrounding spaces; null unless a finite decimal."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def is_valid_position(position: Position = AIRCRAFT) -> Column:
    """Check that latitude and longitude are in range; false for NaN, never true for null."""
    latitude, longitude = position
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def haversine_km(start: Position, end: Position) -> Column:
    """Compute great-circle distance; null if a coordinate is null, never NaN for finite inputs.

    Floating-point error can push the haversine outside [0, 1] for antipodal or identical points.
    ``greatest`` skips nulls, so only one of the two clamps may use it.
    """
    start_lat, start_lon, end_lat, end_lon = (
        F.radians(angle) for angle in (*start, *end)
    )
    sin_half_dlat = F.sin((end_lat - start_lat) * 0.5)
    sin_half_dlon = F.sin((end_lon - start_lon) * 0.5)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(start_lat) * F.cos(end_lat) * F.pow(
        sin_half_dlon, 2
    )
    sin_half_arc = F.sqrt(F.when(haversine < 0, 0.0).otherwise(haversine))
    cos_half_arc = F.sqrt(F.greatest(1 - haversine, F.lit(0.0)))
    return F.atan2(sin_half_arc, cos_half_arc) * (2 * EARTH_RADIUS_KM)


def to_millimetres(distance_km: Column) -> Column:
    """Round to integer millimetres, so equal routes tie despite floating-point error."""
    return F.floor(distance_km * 1e6 + 0.5)


def bearing(start: Position, end: Position) -> Column:
    """Return the initial bearing from ``start`` to ``end``, clockwise from north in [-180, 180]."""
    start_lat, start_lon, end_lat, end_lon = (
        F.radians(angle) for angle in (*start, *end)
    )
    dlon = end_lon - start_lon
    east = F.sin(dlon) * F.cos(end_lat)
    north = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(dlon)
    return F.degrees(F.atan2(east, north))


def destination_point(start: Position, course: Column, distance_km: Column) -> Position:
    """Return the end point of a great-circle path; longitude is not wrapped at the antimeridian."""
    latitude = F.radians(start[0])
    course_rad = F.radians(course)
    arc = distance_km / EARTH_RADIUS_KM
    north = F.sin(arc) * F.cos(course_rad)
    x = F.cos(latitude) * F.cos(arc) - F.sin(latitude) * north
    z = F.sin(latitude) * F.cos(arc) + F.cos(latitude) * north
    y = F.sin(arc) * F.sin(course_rad)
    return (
        F.degrees(F.atan2(z, F.hypot(x, y))),
        F.degrees(F.radians(start[1]) + F.atan2(y, x)),
    )


def angle_between(first: Column, second: Column) -> Column:
    """Return the smaller angle between two bearings, in [0, 180]."""
    return F.abs(F.pmod(first - second + 180.0, F.lit(360.0)) - 180.0)


def cartesian_km(position: Position) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, avoiding antimeridian and pole discontinuities."""
    latitude, longitude = (F.radians(angle) for angle in position)
    xy_radius = F.cos(latitude) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_KM,
    }
