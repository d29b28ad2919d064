"""Statistics over all clean flights, computed from small, mergeable summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import format_epoch_day, epoch_day
from airtally.functions.codes import is_aircraft_address
from airtally.operators.cleaning import clean_flights
from airtally.operators.enrich import with_known_distance
from airtally.operators.lookup import count_by
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN
from airtally.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14
PERCENTS = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MIN_ROUTE_SHARE = 0.0015


def fleet_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of aircraft addresses per airline and ``situationdate``."""
    return (
        clean_flights(flights)
        .filter(is_aircraft_address())
        .groupBy(AIRLINE, epoch_day("pulled_at").alias("day"))
        .agg(F.hll_sketch_agg("icao_24bit", SKETCH_PRECISION).alias("sketch"))
        .select(AIRLINE, "sketch", format_epoch_day("day").alias("situationdate"))
    )


def fleet_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``aircraft`` per airline and ``period`` (each date, plus 'all').

    Sketches of the same date are merged, so a late or duplicate delivery can append its own.
    """
    return (
        sketches.selectExpr(
            AIRLINE, "sketch", "stack(2, situationdate, 'all') AS period"
        )
        .groupBy(AIRLINE, "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"))
    )


def distance_quantiles(
    flights: DataFrame, airports: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of the known route distances per origin continent.

    Each task keeps one quantile sketch per continent, and only those are shuffled.
    """
    routes = with_known_distance(clean_flights(flights), airports, ["continent"])
    fractions = [percent / 100 for percent in percents]
    return (
        routes.groupBy("continent")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("distance", fractions, QUANTILE_ACCURACY).alias(
                "distance_km"
            ),
        )
        .withColumn("percent", F.lit(list(percents)))
        .selectExpr(
            "continent", "row_count", "inline(arrays_zip(percent, distance_km))"
        )
        .select("continent", "percent", "row_count", "distance_km")
    )


def frequent_routes(flights: DataFrame, share: float = MIN_ROUTE_SHARE) -> DataFrame:
    """Return the routes that account for at least ``share`` of all rows.

    Uses one counter per route, partially aggregated before the shuffle. This is barely larger
    than a sketch, merges in parallel and makes ``estimated_rows`` exact.
    """
    routes = materialize(
        count_by(clean_flights(flights), ORIGIN, DESTINATION, name="estimated_rows")
    )
    return routes.withColumn(
        "total_rows", routes.select(F.sum("estimated_rows")).scalar()
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * share)
