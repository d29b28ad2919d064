"""Data quality metrics for the raw flight feed. No cleaning is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import format_epoch_day, epoch_day, epoch_hour, is_late
from airtally.functions.codes import MISSING
from airtally.operators.lookup import WEIGHT, count_by, weighted_count_if
from airtally.operators.quantiles import exact_quantiles
from airtally.operators.sequences import order_by_snapshot
from airtally.operators.sightings import SIGHTING_KEY
from airtally.schemas import FLIGHTS_SCHEMA, TEXT
from airtally.scratch import materialize

LOW_VOLUME_MEDIAN_RATIO = 0.5


def snapshot_completeness(flights: DataFrame) -> DataFrame:
    """Assign each UTC hour in the feed's time range a ``status``: 'missing', 'thin' or 'ok'.

    An hour is 'thin' if one of its snapshots has under half the flights of the median snapshot.
    """
    snapshots = materialize(
        flights.groupBy("pulled_at")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late()).alias("late_rows"),
            F.count_distinct("flight_id").alias("size"),
        )
        .withColumn("hour", epoch_hour("pulled_at"))
    )
    hourly = snapshots.groupBy("hour").agg(
        F.count("*").alias("snapshots"),
        F.sum("row_count").alias("row_count"),
        F.sum("late_rows").alias("late_rows"),
        F.min("size").alias("smallest_snapshot"),
    )
    # Generate hours one day at a time, so that an outlier timestamp can't create a huge array.
    all_hours = (
        snapshots.selectExpr("min(hour) AS first", "max(hour) AS last")
        .selectExpr("explode(sequence(first, last, 24)) AS start", "last")
        .selectExpr("explode(sequence(start, least(start + 23, last))) AS hour")
    )
    size_threshold = snapshots.select(
        F.median("size") * LOW_VOLUME_MEDIAN_RATIO
    ).scalar()
    min_size = F.col("smallest_snapshot")
    status = F.when(min_size.isNull(), "missing").when(
        min_size < size_threshold, "thin"
    )
    return all_hours.join(hourly, "hour", "left").select(
        F.expr("timestamp_seconds(hour * 3600) AS hour_start"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("snapshots", "row_count", "late_rows")
        ),
        min_size,
        status.otherwise("ok").alias("status"),
    )


def flight_column_profile(flights: DataFrame) -> DataFrame:
    """Count null, sentinel, empty and distinct values per date and string column."""
    string_cols = [field.name for field in FLIGHTS_SCHEMA if field.dataType == TEXT]
    unpivoted = flights.unpivot(
        epoch_day("pulled_at").alias("day"), string_cols, "column_name", "value"
    )
    value = F.col("value")
    return (
        count_by(unpivoted, "day", "column_name", "value")
        .groupBy("day", "column_name")
        .agg(
            F.sum(WEIGHT).alias("row_count"),
            weighted_count_if(value.isNull()).alias("null_rows"),
            weighted_count_if(value == MISSING).alias("sentinel_rows"),
            weighted_count_if(value == "").alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
        .select(format_epoch_day("day").alias("situationdate"), "*")
        .drop("day")
    )


def snapshot_turnover(flights: DataFrame) -> DataFrame:
    """Count flights that continued, started, returned or vanished since the previous snapshot."""
    sightings = flights.select(*SIGHTING_KEY).distinct()
    lagged = order_by_snapshot("flight_id").with_previous(sightings, "pulled_at")
    transitions = materialize(
        count_by(lagged, "pulled_at", F.col("previous_pulled_at").alias("last_seen"))
    )
    active_counts = count_by(transitions, "pulled_at", name="active")
    return (
        transitions.join(
            order_by_snapshot().with_previous(active_counts, "pulled_at", "active"),
            "pulled_at",
        )
        .groupBy("pulled_at", "active", "previous_active")
        .agg(
            weighted_count_if(F.expr("last_seen = previous_pulled_at")).alias(
                "continued"
            ),
            weighted_count_if(F.expr("last_seen IS NULL")).alias("started"),
            weighted_count_if(F.expr("last_seen < previous_pulled_at")).alias(
                "returned"
            ),
        )
        .withColumn("vanished", F.expr("coalesce(previous_active, 0) - continued"))
        .drop("previous_active")
    )


def delivery_delays(flights: DataFrame) -> DataFrame:
    """Compute exact quantiles of snapshot-to-storage latency per date, in whole seconds.

    They show how long a report must wait for a given share of its snapshot to arrive.
    """
    delay_seconds = F.expr(
        "(unix_micros(landed_at) - unix_micros(pulled_at)) DIV 1000000 AS seconds"
    )
    delays = count_by(flights, epoch_day("pulled_at").alias("day"), delay_seconds)
    fractions = {
        "p50_seconds": 0.5,
        "p95_seconds": 0.95,
        "p99_seconds": 0.99,
        "max_seconds": 1.0,
    }
    return exact_quantiles(delays, ["day"], "seconds", fractions).select(
        format_epoch_day("day").alias("situationdate"), "row_count", *fractions
    )
