"""Exact nearest-neighbour join from positions to sites, with no limit on distance or input size.

A site can be nearest to a point in a grid cell only if it is at most one cell diameter further
from the cell's centre than the centre's own nearest site. That leaves a few candidates per cell,
which are matched to positions in one equi-join. Candidates are pruned from coarse cells to fine
ones, and only for cells that contain a position.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.geo import (
    AIRCRAFT,
    EARTH_RADIUS_KM,
    Position,
    haversine_km,
    to_millimetres,
)
from airtally.operators.lookup import join_lookup
from airtally.operators.ranking import first_per_group
from airtally.scratch import materialize

_COARSE_ROWS = 8
_SPLIT_FACTOR = 8
_REFINEMENTS = 2
_FINE_ROWS = _COARSE_ROWS * _SPLIT_FACTOR**_REFINEMENTS
_TOLERANCE_KM = 0.01

_SITE_POSITION: Position = ("site_latitude", "site_longitude")


def _fine_cell() -> dict[str, Column]:
    cells_per_degree = _FINE_ROWS / 180
    return {
        "cell_row": F.least(
            F.floor((F.col("latitude") + 90) * cells_per_degree), F.lit(_FINE_ROWS - 1)
        ),
        "cell_column": F.floor((F.col("longitude") + 180) * cells_per_degree)
        % (2 * _FINE_ROWS),
    }


def find_site_candidates(sites: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the candidate nearest sites for each grid cell that contains one of ``positions``.

    Both DataFrames must have a valid ``latitude`` and ``longitude``. The ``site`` column
    identifies each of the ``sites``.
    """
    occupied_cells = materialize(
        positions.withColumns(_fine_cell()).select(*_fine_cell()).distinct()
    )
    candidates = (
        sites.groupBy(*AIRCRAFT)
        .agg(F.min("site"))
        .toDF(*_SITE_POSITION, "site")
        .selectExpr("*", f"explode(sequence(0L, {_COARSE_ROWS - 1})) AS cell_row")
        .selectExpr(
            "*", f"explode(sequence(0L, {2 * _COARSE_ROWS - 1})) AS cell_column"
        )
    )
    for level in range(_REFINEMENTS + 1):
        grid_rows = _COARSE_ROWS * _SPLIT_FACTOR**level
        cell_span = _FINE_ROWS // grid_rows
        split_factor = _SPLIT_FACTOR if level else 1
        cells = occupied_cells.selectExpr(
            f"cell_row DIV {cell_span} AS cell_row",
            f"cell_column DIV {cell_span} AS cell_column",
            f"cell_row DIV {cell_span * split_factor} AS parent_row",
            f"cell_column DIV {cell_span * split_factor} AS parent_column",
        ).distinct()
        parent_keys = {"cell_row": "parent_row", "cell_column": "parent_column"}
        parent_candidates = cells.join(
            candidates.withColumnsRenamed(parent_keys), list(parent_keys.values())
        )
        candidates = _prune_candidates(parent_candidates, 180 / grid_rows)
    return materialize(candidates)


def _prune_candidates(candidates: DataFrame, cell_degrees: float) -> DataFrame:
    centre = (
        (F.col("cell_row") + 0.5) * cell_degrees - 90,
        (F.col("cell_column") + 0.5) * cell_degrees - 180,
    )
    diameter_km = (
        math.radians(cell_degrees) * math.sqrt(2) * EARTH_RADIUS_KM + _TOLERANCE_KM
    )
    cell_window = Window.partitionBy("cell_row", "cell_column")
    return (
        candidates.withColumn("from_centre", haversine_km(centre, _SITE_POSITION))
        .withColumn("limit", F.min("from_centre").over(cell_window) + diameter_km)
        .filter("from_centre <= limit")
        .select("cell_row", "cell_column", *_SITE_POSITION, "site")
    )


def with_nearest_site(
    points: DataFrame, key: Sequence[str], candidates: DataFrame
) -> DataFrame:
    """Add the nearest ``site`` and its ``distance_km``; both are null if there are no sites.

    ``points`` must be unique on ``key``. Distances are compared at millimetre precision, and ties
    are broken by the smallest ``site``.
    """
    cell_columns = _fine_cell()
    candidate_pairs = join_lookup(
        points.withColumns(cell_columns),
        candidates,
        {name: name for name in cell_columns},
        {name: name for name in (*_SITE_POSITION, "site")},
    ).select(
        *points.columns,
        "site",
        haversine_km(AIRCRAFT, _SITE_POSITION).alias("distance_km"),
    )
    return first_per_group(
        candidate_pairs, key, [to_millimetres(F.col("distance_km")), "site"]
    )
