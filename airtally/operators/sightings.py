"""Reduce delivered rows, including duplicates and corrections, to sightings and flight summaries.

A sighting is one flight in one snapshot. All reductions deduplicate map-side, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.lookup import broadcast_if_small
from airtally.operators.ranking import first_per_group
from airtally.schemas import TEXT
from airtally.scratch import materialize

SIGHTING_KEY = ("flight_id", "pulled_at")


def deduplicate_sightings(
    flights: DataFrame, columns: Sequence[str] | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` (all by default) of the latest delivery for each flight and snapshot.

    A delivery holds one version of a flight, so rows that tie on ``landed_at`` are identical.
    ``within`` lists columns that are functionally dependent on the key; input already partitioned
    by them needs no shuffle.
    """
    key = (*within, *SIGHTING_KEY)
    if columns is None:
        columns = [name for name in flights.columns if name not in key]
    # Spark can't hash-aggregate string values, and a window is cheaper than a sort aggregate.
    if any(flights.schema[name].dataType == TEXT for name in columns):
        latest_df = first_per_group(flights, key, [F.desc("landed_at")])
        return latest_df.select(*key, *columns)
    latest_values = (
        F.expr(f"max_by(`{name}`, landed_at) AS `{name}`") for name in columns
    )
    return flights.groupBy(*key).agg(*latest_values)


def get_latest_sightings(
    flights: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Return ``columns`` of each flight's latest sighting that matches ``condition``, if any.

    This is the latest matching row, unless a later delivery corrects it so it no longer matches.
    Only flights with such a correction have all of their sightings shuffled.
    """
    key = list(SIGHTING_KEY)
    flagged_df = flights.select(
        *key, "landed_at", *columns, condition.eqNullSafe(True).alias("is_wanted")
    )
    latest_first = [F.desc("pulled_at"), F.desc("landed_at")]
    latest_df = materialize(
        first_per_group(flagged_df.filter("is_wanted"), ["flight_id"], latest_first)
    )
    non_matching_df = flagged_df.filter("NOT is_wanted").selectExpr(
        *key, "landed_at AS corrected_at"
    )
    superseded = latest_df.join(non_matching_df.hint("merge"), key).filter(
        "corrected_at > landed_at"
    )
    superseded = broadcast_if_small(
        materialize(superseded.select("flight_id").distinct())
    )
    fallback_df = deduplicate_sightings(
        flagged_df.join(superseded, "flight_id", "semi")
    ).filter("is_wanted")
    return (
        latest_df.join(superseded, "flight_id", "anti")
        .unionByName(first_per_group(fallback_df, ["flight_id"], latest_first))
        .select(*key, *columns)
    )


def summarize_flights(flights: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each flight's ``first_seen``, ``last_seen`` and ``columns`` of its latest row."""
    return merge_flight_spans(to_flight_spans(flights), columns)


def to_flight_spans(flights: DataFrame) -> DataFrame:
    """Convert each row to a span whose ``first_seen`` and ``last_seen`` are its snapshot time."""
    return flights.selectExpr("*", "pulled_at AS first_seen", "pulled_at AS last_seen")


def merge_flight_spans(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge spans, in any order, into one row per flight.

    Also accepts results of ``summarize_flights`` that include ``landed_at``.
    """
    latest_values = F.max_by(F.struct(*columns), F.struct("last_seen", "landed_at"))
    return (
        spans.groupBy("flight_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            latest_values.alias("newest"),
        )
        .select("flight_id", "first_seen", "last_seen", "newest.*")
    )
