"""Per-flight and per-aircraft analytics across consecutive snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day, epoch_hour, minutes_between
from airtally.functions.codes import is_aircraft_address, known_or_null
from airtally.functions.geo import AIRCRAFT, Position, haversine_km, is_valid_position
from airtally.operators.cleaning import (
    FLIGHT_CODES,
    clean_flights,
    is_clean_flight,
    filter_known,
)
from airtally.operators.sequences import order_by_snapshot, assign_range_slices
from airtally.operators.sightings import (
    SIGHTING_KEY,
    deduplicate_sightings,
    summarize_flights,
)
from airtally.schemas import AIRLINE, DESTINATION, ORIGIN

MAX_PLAUSIBLE_SPEED_KMH = 1500
SESSION_GAP_MINUTES = 90
MIN_PARKED_HOURS = 6

_PREVIOUS_POSITION: Position = ("previous_latitude", "previous_longitude")
_FIRST_POSITION: Position = ("first_latitude", "first_longitude")
_LAST_POSITION: Position = ("last_latitude", "last_longitude")


def position_jumps(
    flights: DataFrame, limit_kmh: float = MAX_PLAUSIBLE_SPEED_KMH
) -> DataFrame:
    """Find consecutive valid positions of a flight that imply a speed above ``limit_kmh``."""
    columns = ["reported_at", *AIRCRAFT]
    positions = deduplicate_sightings(flights, columns).filter(
        is_valid_position() & F.isnotnull("reported_at")
    )
    elapsed_hours = minutes_between("previous_reported_at", "reported_at") / 60
    return (
        order_by_snapshot("flight_id")
        .with_previous(positions, "pulled_at", *columns)
        .filter("reported_at > previous_reported_at")
        .withColumn("distance_km", haversine_km(_PREVIOUS_POSITION, AIRCRAFT))
        .withColumn("speed_kmh", F.try_divide("distance_km", elapsed_hours))
        .filter(F.col("speed_kmh") > limit_kmh)
        .select(
            "flight_id", "pulled_at", "previous_pulled_at", "distance_km", "speed_kmh"
        )
    )


def flight_tracks(flights: DataFrame) -> DataFrame:
    """Return each flight's time span, distance along its valid positions and direct distance.

    Aggregation runs in two stages, per flight and day and then per flight, so an aircraft that
    stays in the feed for months doesn't skew a single task.
    """
    sightings = deduplicate_sightings(flights, ["altitude", *AIRCRAFT]).withColumns(
        {"day": epoch_day("pulled_at"), "is_placed": is_valid_position()}
    )
    point_segments = sightings.selectExpr(
        "flight_id",
        "day",
        "1 AS sightings",
        "pulled_at AS first_seen",
        "pulled_at AS last_seen",
        "if(is_placed, 1, 0) AS positions",
        "0D AS flown_km",
        "altitude AS max_altitude",
        *(f"if(is_placed, {axis}, NULL) AS first_{axis}" for axis in AIRCRAFT),
        *(f"if(is_placed, {axis}, NULL) AS last_{axis}" for axis in AIRCRAFT),
    )
    tracks = _merge_track_segments(
        _merge_track_segments(point_segments, "flight_id", "day"), "flight_id"
    )
    return tracks.select(
        "flight_id",
        "sightings",
        "first_seen",
        "last_seen",
        "positions",
        "flown_km",
        F.zeroifnull(haversine_km(_FIRST_POSITION, _LAST_POSITION)).alias("direct_km"),
        "max_altitude",
    )


def _merge_track_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive track segments into one per key, adding the distance between them."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first_seen")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = (
        F.last(name, ignorenulls=True).over(preceding_window) for name in _LAST_POSITION
    )
    gap_km = haversine_km(_PREVIOUS_POSITION, _FIRST_POSITION)
    position_time = F.expr("if(positions > 0, first_seen, NULL)")
    return (
        segments.withColumns(dict(zip(_PREVIOUS_POSITION, previous_end)))
        .groupBy(*keys)
        .agg(
            F.sum("sightings").alias("sightings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("positions").alias("positions"),
            F.sum(F.col("flown_km") + F.zeroifnull(gap_km)).alias("flown_km"),
            *(F.min_by(name, position_time).alias(name) for name in _FIRST_POSITION),
            *(F.max_by(name, position_time).alias(name) for name in _LAST_POSITION),
            F.max("max_altitude").alias("max_altitude"),
        )
    )


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Number each aircraft's clean flights in order and compute the gap since the previous one.

    ``connects`` indicates whether a flight's origin is the previous flight's destination.
    """
    summaries = summarize_flights(
        clean_flights(flights), ["icao_24bit", ORIGIN, DESTINATION]
    )
    legs, ordering = assign_range_slices(
        summaries.filter(is_aircraft_address()),
        ["icao_24bit"],
        ["first_seen", "flight_id"],
    )
    numbered_legs = ordering.with_running_sum(legs.withColumn("leg", F.lit(1)), "leg")
    return ordering.with_previous(
        numbered_legs, "flight_id", "last_seen", DESTINATION
    ).select(
        "flight_id",
        "icao_24bit",
        F.col("leg").cast("int"),
        "first_seen",
        "last_seen",
        "previous_flight_id",
        minutes_between("previous_last_seen", "first_seen").alias("gap_minutes"),
        F.expr(f"{ORIGIN} = previous_{DESTINATION} AS connects"),
    )


def recovered_sightings(flights: DataFrame) -> DataFrame:
    """Recover sightings dropped by cleaning, imputing missing codes from the flight's other rows.

    A code is imputed only if the flight has exactly one distinct known value for it.
    """
    codes = list(FLIGHT_CODES.values())

    def unique_value_or_null(code: str) -> Column:
        known = known_or_null(code)
        return F.when(F.min(known) == F.max(known), F.min(known)).alias(f"sole_{code}")

    distinct_codes = flights.select("flight_id", *codes).distinct()
    fill_values = distinct_codes.groupBy("flight_id").agg(
        *map(unique_value_or_null, codes)
    )
    imputed_cols = (
        F.coalesce(known_or_null(code), f"sole_{code}").alias(code) for code in codes
    )
    rejected = deduplicate_sightings(flights, codes).filter(~is_clean_flight())
    return clean_flights(
        rejected.join(fill_values, "flight_id").select(*SIGHTING_KEY, *imputed_cols)
    )


def get_trailing_ground_records(sightings: DataFrame) -> DataFrame:
    """Return the on-ground sightings with no later airborne sighting of the same flight.

    ``last_aloft`` is the flight's last airborne snapshot, or null if there is none.
    """
    last_airborne = sightings.groupBy("flight_id").agg(
        F.expr("max(pulled_at) FILTER (WHERE on_ground = 0) AS last_aloft")
    )
    ground_records = sightings.filter("on_ground = 1").join(last_airborne, "flight_id")
    return ground_records.filter("last_aloft IS NULL OR pulled_at > last_aloft")


def parked_aircraft(
    flights: DataFrame, min_hours: float = MIN_PARKED_HOURS
) -> DataFrame:
    """Find ground stops of at least ``min_hours`` during which a flight counts as in progress.

    A stop is a run of on-ground sightings with no airborne one between them: before take-off,
    between two legs or after landing. It is included if at least one of its sightings is clean.
    """
    sightings = deduplicate_sightings(
        flights, ["on_ground", *FLIGHT_CODES.values()]
    ).select(
        *SIGHTING_KEY,
        *("on_ground", AIRLINE),
        is_clean_flight().alias("is_clean"),
        F.expr("if(on_ground = 0, pulled_at, NULL) AS last_aloft"),
    )
    return (
        order_by_snapshot("flight_id")
        .with_running_max(sightings, "last_aloft")
        .filter("on_ground = 1")
        .groupBy("flight_id", "last_aloft")
        .agg(
            F.expr(
                f"max_by({AIRLINE}, pulled_at) FILTER (WHERE is_clean) AS {AIRLINE}"
            ),
            F.min("pulled_at").alias("parked_since"),
            F.max("pulled_at").alias("last_seen"),
            F.count("*").alias("snapshots"),
        )
        .withColumn("parked_hours", minutes_between("parked_since", "last_seen") / 60)
        .filter(F.isnotnull(AIRLINE) & (F.col("parked_hours") >= min_hours))
        .drop("last_aloft")
    )


def destination_changes(flights: DataFrame) -> DataFrame:
    """Find sightings whose known destination differs from the flight's previous known one."""
    known_destinations = filter_known(
        deduplicate_sightings(flights, [DESTINATION]), DESTINATION
    )
    return (
        order_by_snapshot("flight_id")
        .with_previous(known_destinations, "pulled_at", DESTINATION)
        .selectExpr(
            "flight_id",
            "pulled_at",
            "previous_pulled_at",
            f"previous_{DESTINATION} AS old_destination",
            f"{DESTINATION} AS new_destination",
        )
        .filter("old_destination != new_destination")
    )


def extend_sessions(
    sessions: DataFrame, appearances: DataFrame, new_snapshots: DataFrame
) -> DataFrame:
    """Merge appearances into per-``icao_24bit`` sessions of snapshots at most 90 minutes apart.

    ``sessions`` and the result have one row per session and ``flight_id``. ``new_snapshots`` holds
    the distinct (address, snapshot) pairs in ``appearances`` not yet counted in any session.

    A session gap can't fall within one hour, so stored sessions and appearances are pre-aggregated
    by start hour. A single task then sorts only those buckets, at most 24 per aircraft and day.
    """
    hour_keys = ["icao_24bit", "hour"]

    def to_intervals(df: DataFrame, *bound_and_count_exprs: str) -> DataFrame:
        projected = df.selectExpr("icao_24bit", *bound_and_count_exprs)
        return projected.toDF("icao_24bit", "first", "last", "counted", "added")

    def select_flight_hours(df: DataFrame, start_col: str) -> DataFrame:
        return df.select("icao_24bit", epoch_hour(start_col).alias("hour"), "flight_id")

    aircraft_window = Window.partitionBy("icao_24bit").orderBy("hour")
    previous_end = F.max("last").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = minutes_between(previous_end, "first") <= SESSION_GAP_MINUTES
    session_window = Window.partitionBy("icao_24bit", "session_start")
    session_bounds = (
        to_intervals(sessions, "session_start", "session_end", "snapshots", "0L")
        .union(to_intervals(appearances, "pulled_at", "pulled_at", "0L", "0L"))
        .union(to_intervals(new_snapshots, "pulled_at", "pulled_at", "0L", "1L"))
        .groupBy("icao_24bit", epoch_hour("first").alias("hour"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.expr("max(counted) + sum(added) AS snapshots"),
        )
        .withColumn("opens", F.when(is_same_session, None).otherwise(F.col("first")))
        .withColumn("session_start", F.max("opens").over(aircraft_window))
        .select(
            *hour_keys,
            "session_start",
            F.max("last").over(session_window).alias("session_end"),
            F.sum("snapshots").over(session_window).alias("snapshots"),
        )
    )
    flights = select_flight_hours(sessions, "session_start").union(
        select_flight_hours(appearances, "pulled_at")
    )
    return flights.distinct().join(session_bounds, hour_keys).drop("hour").distinct()
