"""Cluster sightings into flight phases such as taxi, climb, cruise and descent with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.concurrency import run_concurrently
from airtally.operators.lookup import WEIGHT
from airtally.operators.sightings import SIGHTING_KEY, deduplicate_sightings
from airtally.scratch import materialize

NUM_PHASES = 4

_FEATURE_COLUMNS = ["altitude", "ground_speed", "vertical_speed"]
_SCALED_COLUMNS = [f"scaled_{name}" for name in _FEATURE_COLUMNS]
_CELLS_PER_STDDEV = 10
_NUM_RESTARTS = 6


def cluster_flight_phases(
    flights: DataFrame, num_phases: int = NUM_PHASES
) -> DataFrame:
    """Assign each sighting a ``cluster`` by standardised altitude, ground speed and vertical speed.

    Clusters are numbered from 0 by ascending mean altitude. Rows with missing features are dropped.
    """
    sightings = materialize(
        deduplicate_sightings(flights, _FEATURE_COLUMNS).dropna(subset=_FEATURE_COLUMNS)
    )
    stat_exprs = (f"(avg({name}), stddev_pop({name}))" for name in _FEATURE_COLUMNS)
    feature_stats = sightings.selectExpr(*stat_exprs).first()
    if feature_stats[0][0] is None:
        return sightings.selectExpr(*SIGHTING_KEY, "0 AS cluster")
    scaled = sightings.withColumns(
        {
            scaled_name: (F.col(name) - mean) / (stddev or 1.0)
            for name, scaled_name, (mean, stddev) in zip(
                _FEATURE_COLUMNS, _SCALED_COLUMNS, feature_stats
            )
        }
    )
    assigned = scaled.withColumn(
        "centre", _nearest_centroid(_fit_centroids(scaled, num_phases))
    )
    mean_altitudes = assigned.groupBy("centre").agg(F.avg("altitude").alias("feet"))
    ids_by_altitude = [
        centroid_id
        for _, centroid_id in sorted(mean_altitudes.select("feet", "centre").collect())
    ]
    cluster = F.array_position(F.lit(ids_by_altitude), F.col("centre")) - 1
    return assigned.select(*SIGHTING_KEY, cluster.cast("int").alias("cluster"))


def _fit_centroids(scaled: DataFrame, num_phases: int) -> list[list[float]]:
    """Return the best centroids of several restarts, fitted on a fine weighted grid, not all rows."""
    cells = _aggregate_grid_cells(
        scaled, [F.floor(F.col(name) * _CELLS_PER_STDDEV) for name in _SCALED_COLUMNS]
    )
    if cells.count() <= num_phases:
        # Outliers can compress all other rows into one cell, so fall back to the exact values.
        cells = _aggregate_grid_cells(scaled, [F.col(name) for name in _SCALED_COLUMNS])
        if len(rows := cells.take(num_phases + 1)) <= num_phases:
            return [row["mean"] for row in rows]
    grid = cells.select(array_to_vector(F.col("mean")).alias("features"), WEIGHT)
    fit_jobs = (
        partial(
            KMeans(k=num_phases, seed=seed, weightCol=WEIGHT, maxIter=50, tol=1e-3).fit,
            grid,
        )
        for seed in range(_NUM_RESTARTS)
    )
    best_model = min(
        run_concurrently(grid.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _aggregate_grid_cells(scaled: DataFrame, coordinates: list[Column]) -> DataFrame:
    return materialize(
        scaled.groupBy(F.array(*coordinates).alias("cell"))
        .agg(
            F.array(*map(F.avg, _SCALED_COLUMNS)).alias("mean"),
            F.count("*").alias(WEIGHT),
        )
        .sortWithinPartitions("cell")
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(F.col(name) - value, 2)
            for name, value in zip(_SCALED_COLUMNS, centroid)
        )

    distances = F.array(*map(squared_distance, centroids))
    return F.array_position(distances, F.array_min(distances))
