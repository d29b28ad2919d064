"""Forecast next-day traffic per continent from the daily seasonality of previous days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day
from airtally.operators.cleaning import is_clean_flight
from airtally.operators.enrich import with_origin
from airtally.schemas import ORIGIN
from airtally.scratch import materialize

_SLOT_MINUTES = 10
_SLOTS_PER_DAY = 24 * 60 // _SLOT_MINUTES
_SMOOTHING_MINUTES = 40
_SMOOTHING_RADIUS_SLOTS = 3 * _SMOOTHING_MINUTES // _SLOT_MINUTES
# Prior weight of the continent's overall mean, in snapshots; it fills time slots with no history.
_MEAN_WEIGHT = 0.01


def forecast_continent_traffic(
    flights: DataFrame, airports: DataFrame, code_continents: DataFrame
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` counts of distinct clean flights on the latest date.

    One row per snapshot and origin continent. The forecast is the mean of the earlier dates'
    snapshots, weighted by a Gaussian kernel centred on the same time of day.
    """
    series = materialize(
        _count_flights_per_continent(flights, airports, code_continents)
    ).withColumns(
        {
            "day": epoch_day("pulled_at"),
            "slot": F.expr(
                f"pmod(unix_seconds(pulled_at), 86400) DIV {60 * _SLOT_MINUTES}"
            ),
        }
    )
    latest_day = series.select(F.max("day")).scalar()
    history = series.filter(F.col("day") < latest_day)
    daily_profile = (
        history.selectExpr(
            "*",
            f"explode(sequence(-{_SMOOTHING_RADIUS_SLOTS}, {_SMOOTHING_RADIUS_SLOTS})) AS shift",
        )
        .selectExpr(
            "continent",
            "actual",
            f"pmod(slot + shift, {_SLOTS_PER_DAY}) AS slot",
            f"exp(-pow(shift * {_SLOT_MINUTES} / {_SMOOTHING_MINUTES}, 2) / 2) AS nearness",
        )
        .groupBy("continent", "slot")
        .agg(
            F.expr("sum(actual * nearness) AS total"),
            F.expr("sum(nearness) AS support"),
        )
    )
    return (
        series.filter(F.col("day") == latest_day)
        .join(daily_profile, ["continent", "slot"], "left")
        .join(
            history.groupBy("continent").agg(F.avg("actual").alias("mean")),
            "continent",
            "left",
        )
        .fillna({"total": 0, "support": 0})
        .selectExpr(
            "pulled_at",
            "continent",
            "actual",
            f"(total + mean * {_MEAN_WEIGHT}) / (support + {_MEAN_WEIGHT}) AS forecast",
        )
    )


def _count_flights_per_continent(
    flights: DataFrame, airports: DataFrame, code_continents: DataFrame
) -> DataFrame:
    """Count distinct clean flights for every snapshot and continent, including zero counts."""
    # Null out the origin of invalid rows instead of dropping them, to preserve their snapshots.
    departures = flights.withColumn(ORIGIN, F.when(is_clean_flight(), F.col(ORIGIN)))
    counts = materialize(
        with_origin(
            departures, airports.select("iata", "continent").distinct(), ["continent"]
        )
        .groupBy("pulled_at", "continent")
        .agg(F.count_distinct("flight_id").alias("actual"))
    )
    zero_counts = (
        counts.select("pulled_at")
        .distinct()
        .withColumn(
            "continents", code_continents.select(F.collect_set("continent")).scalar()
        )
        .selectExpr("pulled_at", "explode(continents) AS continent", "0L AS actual")
    )
    return (
        counts.filter("continent IS NOT NULL")
        .union(zero_counts)
        .groupBy("pulled_at", "continent")
        .agg(F.sum("actual").alias("actual"))
    )
