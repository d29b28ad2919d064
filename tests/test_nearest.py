"""Test nearest-neighbour and nearest-site lookups against a brute-force search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from airtally.functions.geo import EARTH_RADIUS_KM
from airtally.operators.nearest_site import find_site_candidates, with_nearest_site
from tests.builders import rows_of
from tests.plain import great_circle_km


def random_clustered_positions(
    rng: random.Random, count: int
) -> list[tuple[float, float]]:
    """Generate clusters of varying density, including polar, antimeridian and duplicate points."""

    def random_position() -> tuple[float, float]:
        latitude, longitude = rng.choice([(0, 0), (89.9, 0), (-30, 179.99), (48, 2)])
        spread = rng.choice([0, 1e-8, 1e-4, 0.01, 0.3, 3, 200])
        latitude = max(-90.0, min(90.0, latitude + rng.uniform(-spread, spread) / 2))
        return latitude, (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180

    return [random_position() for _ in range(count)] + [
        (5.0, 180.0),
        (5.0, -180.0),
        (5.0, 180.0),
    ]


def find_nearest(position, candidates: dict) -> tuple:
    return min(
        (round(great_circle_km(position, coords), 6), name)
        for name, coords in candidates.items()
    )


@pytest.mark.parametrize("site_count", [0, 1, 60])
def test_nearest_site_matches_brute_force_at_any_distance(spark, site_count):
    rng = random.Random(site_count)
    sites = {
        f"S{i:02}": coords
        for i, coords in enumerate(random_clustered_positions(rng, 60)[:site_count])
    }
    positions = dict(enumerate(random_clustered_positions(rng, 300)))
    points_df, sites_df = (
        spark.createDataFrame(
            [(key, *coords) for key, coords in coords_by_key.items()],
            f"{key_ddl}, latitude double, longitude double",
        )
        for coords_by_key, key_ddl in ((positions, "id int"), (sites, "site string"))
    )
    result_df = with_nearest_site(
        points_df, ["id"], find_site_candidates(sites_df, points_df)
    )
    assert rows_of(result_df, "id", "site") == [
        (point_id, find_nearest(coords, sites)[1] if sites else None)
        for point_id, coords in positions.items()
    ]
