"""Airline comparisons over time and across route networks, all based on clean flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.analytics.questions import airline_counts
from airtally.functions.clock import DAY_MICROS, format_epoch_day, epoch_day
from airtally.operators.cleaning import clean_flights, is_clean_flight
from airtally.operators.enrich import (
    with_airline_label,
    with_airport_pair,
    with_distance,
)
from airtally.operators.lookup import count_by, weighted_count_if, weighted_mean
from airtally.operators.ranking import first_per_group
from airtally.operators.sequences import order_by_snapshot
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN
from airtally.scratch import materialize
from airtally.session import shuffle_partitions

AIRLINES_PER_BLOCK = 256


def airline_daily_ranking(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank airlines by distinct flights per date, with share and day-over-day rank gain."""
    daily_counts = (
        clean_flights(flights)
        .groupBy(epoch_day("pulled_at").alias("day"), AIRLINE)
        .agg(F.count_distinct("flight_id").alias("flights"))
    )
    day_window = Window.partitionBy("day")
    ranked = daily_counts.withColumns(
        {
            "share": F.col("flights") / F.sum("flights").over(day_window),
            "rank": F.rank().over(day_window.orderBy(F.desc("flights"))),
        }
    )
    previous_day_window = (
        Window.partitionBy(AIRLINE).orderBy("day").rangeBetween(-1, -1)
    )
    return with_airline_label(ranked, airlines).select(
        format_epoch_day("day").alias("situationdate"),
        AIRLINE,
        "airline_name",
        "flights",
        "share",
        "rank",
        (F.max("rank").over(previous_day_window) - F.col("rank")).alias("rank_gain"),
    )


def airline_leader_streaks(flights: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots in which the same airline had the most flights."""
    leaders = materialize(
        first_per_group(
            airline_counts(flights), ["pulled_at"], [F.desc("active_flights"), AIRLINE]
        )
    )
    snapshot_order = order_by_snapshot()
    flagged_leaders = snapshot_order.with_previous(leaders, AIRLINE).selectExpr(
        "*", f"if({AIRLINE} <=> previous_{AIRLINE}, NULL, pulled_at) AS first_snapshot"
    )
    return (
        snapshot_order.with_running_max(flagged_leaders, "first_snapshot")
        .groupBy("first_snapshot", AIRLINE)
        .agg(
            F.max("pulled_at").alias("last_snapshot"),
            F.count("*").alias("snapshots"),
            F.max("active_flights").alias("peak_flights"),
        )
        .select("first_snapshot", "last_snapshot", AIRLINE, "snapshots", "peak_flights")
    )


def airline_trailing_activity(flights: DataFrame) -> DataFrame:
    """Compute the rolling 24-hour mean and peak per airline and snapshot, including zero counts.

    The window is split into today so far and the rest of yesterday. Both are running aggregates
    within one day, so the cost per row is independent of snapshot frequency.
    """
    stacked = _build_activity_grid(flights).selectExpr(
        AIRLINE,
        "pulled_at",
        f"pmod(unix_micros(pulled_at), {DAY_MICROS}) AS time",
        "stack(2, day, active_flights, NULL, day + 1, NULL, active_flights)"
        " AS (day, today, yesterday)",
    )
    day_window = Window.partitionBy(AIRLINE, "day")
    until_now = day_window.orderBy("time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after_now = day_window.orderBy(F.desc("time")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("today").over(until_now) + F.zeroifnull(
        F.sum("yesterday").over(after_now)
    )
    num_snapshots = F.count("today").over(until_now) + F.count("yesterday").over(
        after_now
    )
    peak = F.greatest(
        F.max("today").over(until_now), F.max("yesterday").over(after_now)
    )
    return (
        stacked.select(
            AIRLINE, "pulled_at", "today", F.try_divide(total, num_snapshots), peak
        )
        .toDF(AIRLINE, "pulled_at", "active_flights", "avg_24h", "peak_24h")
        .filter("active_flights IS NOT NULL")
    )


def _build_activity_grid(flights: DataFrame) -> DataFrame:
    """Build a zero-filled airline-by-snapshot grid of flight counts, joining snapshots by day."""
    # Rejected rows are counted under a null airline, so that their snapshots aren't lost.
    airline = F.when(is_clean_flight(), F.col(AIRLINE)).alias(AIRLINE)
    counts = materialize(count_by(flights, "pulled_at", airline, name="active_flights"))
    counts = counts.withColumn("day", epoch_day("pulled_at"))
    # Fix the partition count, or Spark would coalesce these few rows before the join fans out.
    num_partitions = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        counts.select(AIRLINE)
        .dropna()
        .distinct()
        .withColumn("days", counts.select(F.collect_set("day")).scalar())
        .select(AIRLINE, F.explode("days").alias("day"))
        .repartition(num_partitions, AIRLINE, "day")
        .join(counts.select("pulled_at", "day").distinct(), "day")
        .join(counts.drop("day"), [AIRLINE, "pulled_at"], "left")
        .fillna({"active_flights": 0})
    )


def airline_route_mix(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count each airline's rows by route type, with its mean and maximum route distance."""
    location_cols = ["country", "continent"]
    traffic = count_by(clean_flights(flights), AIRLINE, ORIGIN, DESTINATION)
    routes = with_distance(
        traffic, airports, location_cols, location_cols, how=("left", "left")
    )
    route_types = {
        "unresolved": "continent IS NULL OR dest_continent IS NULL",
        "domestic": "country = dest_country",
        "cross_border_regional": "country != dest_country AND continent = dest_continent",
        "intercontinental": "continent != dest_continent",
    }
    return routes.groupBy(AIRLINE).agg(
        *(
            weighted_count_if(F.expr(condition)).alias(name)
            for name, condition in route_types.items()
        ),
        weighted_mean("distance").alias("avg_distance"),
        F.max("distance").alias("max_distance"),
    )


def find_airline_pairs_by_route(
    airline_routes: DataFrame, block_size: int = AIRLINES_PER_BLOCK
) -> DataFrame:
    """Self-join distinct ``airline_routes`` to list the pairs of airlines on each airport pair.

    To limit skew, a route's airlines are hashed into blocks of about ``block_size``, which are
    joined in separate tasks.
    """
    route_keys = ["airport_a", "airport_b"]
    shared_routes = (
        count_by(airline_routes, *route_keys, name="rivals")
        .filter("rivals > 1")
        .select(*route_keys, F.ceil(F.col("rivals") / block_size).alias("blocks"))
    )
    competitors = airline_routes.join(shared_routes, route_keys)
    salted = competitors.selectExpr(
        *route_keys,
        f"pmod(xxhash64({AIRLINE}), blocks) AS block",
        f"{AIRLINE} AS airline_a",
    )
    replicated = competitors.selectExpr(
        *route_keys,
        "explode(sequence(0, blocks - 1)) AS block",
        f"{AIRLINE} AS airline_b",
    )
    # Repartition explicitly: the inputs are tiny relative to the output, so Spark would use one task.
    join_keys = [*route_keys, "block"]
    num_partitions = shuffle_partitions(airline_routes.sparkSession)
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in (salted, replicated)
    )
    return left.join(right, join_keys).filter("airline_a < airline_b")


def airline_route_overlap(
    flights: DataFrame, block_size: int = AIRLINES_PER_BLOCK
) -> DataFrame:
    """Compute the Jaccard ``overlap`` of route networks for airlines that share an airport pair.

    Flights are first reduced to distinct airlines per route and then self-joined on the route, so
    every generated pair contributes to the result.
    """
    routes = with_airport_pair(clean_flights(flights))
    airline_routes = materialize(
        routes.select("airport_a", "airport_b", AIRLINE).distinct()
    )
    airline_pairs = find_airline_pairs_by_route(airline_routes, block_size)
    route_counts = count_by(airline_routes, AIRLINE)
    return (
        count_by(airline_pairs, "airline_a", "airline_b", name="shared_routes")
        .join(route_counts.toDF("airline_a", "routes_a"), "airline_a")
        .join(route_counts.toDF("airline_b", "routes_b"), "airline_b")
        .selectExpr(
            "airline_a",
            "airline_b",
            "routes_a",
            "routes_b",
            "shared_routes",
            "shared_routes / (routes_a + routes_b - shared_routes) AS overlap",
        )
    )
