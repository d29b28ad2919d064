"""Brute-force Python reference implementations for logic the reference SQL does not cover."""

import json
import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

import numpy as np

from airtally.functions.geo import EARTH_RADIUS_KM
from airtally.schemas import DOUBLE, TIMESTAMP, INT, TEXT
from airtally.sources.landed import Feed


def great_circle_km(start: Sequence[float], end: Sequence[float]) -> float:
    """Return the great-circle distance in km, computed from the angle between two unit vectors.

    This shares no steps with the haversine formula, so it serves as an independent check.
    """
    start_vector, end_vector = (
        np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        for lat, lon in np.radians([start, end])
    )
    return EARTH_RADIUS_KM * math.atan2(
        np.linalg.norm(np.cross(start_vector, end_vector)), start_vector @ end_vector
    )


class _Number(str):
    """The raw text of a JSON number literal."""


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_line(payload: str, feed: Feed) -> dict | None:
    """Parse a line into the feed's declared columns, or return None if it is not a JSON object.

    Assumes that no declared key holds an array or object.
    """
    try:
        record = json.loads(
            payload,
            parse_int=_Number,
            parse_float=_Number,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    for name, fallback_key in feed.fallback_keys.items():
        if record.get(name) is None:
            record[name] = record.get(fallback_key)
    return {
        field.name: _cast_value(record.get(field.name), field.dataType)
        for field in feed.columns
    }


def _cast_value(value, data_type):
    if data_type == TEXT:
        return json.dumps(value) if isinstance(value, bool) else value and str(value)
    if not isinstance(value, _Number):
        return None
    if data_type == DOUBLE:
        return float(value) if math.isfinite(float(value)) else None
    limit = 2**31 if data_type == INT else 2**63
    if not value.lstrip("-").isdigit() or not -limit <= int(value) < limit:
        return None
    if data_type != TIMESTAMP:
        return int(value)
    try:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=int(value))
    except OverflowError:
        return None
