"""Streaming jobs whose earlier results can be invalidated by late data.

Each job stores only the history it needs to recompute them, partitioned so that a batch reads and
rewrites only the dates it affects, regardless of how long the history is.
"""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.analytics.tracks import (
    SESSION_GAP_MINUTES,
    destination_changes,
    extend_sessions,
)
from airtally.concurrency import run_concurrently
from airtally.functions.clock import utc_date
from airtally.functions.codes import is_aircraft_address, known_or_null
from airtally.operators.lookup import broadcast_if_small
from airtally.schemas import DESTINATION, TIMESTAMP, LONG, TEXT, schema
from airtally.scratch import staged
from airtally.sources.flight_index import FlightIndex
from airtally.sources.partitioned import PartitionedTable
from airtally.streaming.job import StreamJob

_SESSION_SCHEMA = schema(
    icao_24bit=TEXT, session_start=TIMESTAMP, session_end=TIMESTAMP, snapshots=LONG
)


class AircraftSessions(StreamJob):
    """Sessionize each aircraft's snapshots into periods of continuous activity.

    Sessions are stored with one row per flight and partitioned by ``dates``, their start and end
    dates. A batch extends and merges the stored sessions that overlap its dates, using only their
    bounds and flights. ``log`` records which snapshots have already been counted per aircraft.
    """

    columns = ("icao_24bit", "pulled_at", "flight_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        log_schema = schema(icao_24bit=TEXT, pulled_at=TIMESTAMP, date=TEXT)
        session_flight_schema = schema(_SESSION_SCHEMA, flight_id=LONG, dates=TEXT)
        self.log = PartitionedTable(
            spark, f"{folder}/appearances", log_schema, ["date"]
        )
        self.sessions = PartitionedTable(
            spark, f"{folder}/sessions", session_flight_schema, ["dates"]
        )

    def prepare(self, flights: DataFrame) -> DataFrame:
        return flights.filter(is_aircraft_address()).withColumn(
            "date", utc_date("pulled_at")
        )

    def apply(self, rows: DataFrame, change_id: str) -> None:
        gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
        date_bounds = utc_date(F.col("pulled_at") - gap), utc_date(
            F.col("pulled_at") + gap
        )
        date_rows = rows.select("date", *date_bounds).distinct().collect()
        if not date_rows:
            return
        with self.sessions.writing(), self.log.writing():
            seen_df = self.log.read(f"date={row.date}" for row in date_rows)
            unseen_df = rows.select(*seen_df.columns).subtract(seen_df)
            with staged(self.spark, unseen_df) as new_snapshots:
                partitions = self._spans_reaching(
                    sorted({date for row in date_rows for date in row})
                )
                extended_df = extend_sessions(
                    self.sessions.read(partitions), rows, new_snapshots
                )
                date_range = F.concat_ws(
                    "_", utc_date("session_start"), utc_date("session_end")
                )
                # Write the log last so that a retried batch still sees the same snapshots as new.
                self.sessions.replace(
                    partitions, extended_df.withColumn("dates", date_range), change_id
                )
                self.log.append(new_snapshots, change_id)

    def _spans_reaching(self, sorted_dates: list[str]) -> list[str]:
        def contains_any_date(partition: str) -> bool:
            start_date, end_date = partition.removeprefix("dates=").split("_")
            index = bisect_left(sorted_dates, start_date)
            return index < len(sorted_dates) and sorted_dates[index] <= end_date

        return list(filter(contains_any_date, self.sessions.partitions()))

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .groupBy(*_SESSION_SCHEMA.names)
            .agg(F.count("*").alias("flights"))
        )


class DestinationChanges(StreamJob):
    """Track flight diversions. A late or corrected row can add, move or retract one.

    Only the few flights with more than one distinct destination can have changes. ``index``
    identifies those flights in a batch and the ``log`` date partitions that contain their rows.
    """

    columns = ("flight_id", "pulled_at", "landed_at", DESTINATION)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        destination_schema = schema(destination_airport_iata=TEXT, date=TEXT)
        log_schema = schema(
            schema(flight_id=LONG, pulled_at=TIMESTAMP, landed_at=TIMESTAMP),
            destination_schema,
        )
        diversion_schema = schema(
            flight_id=LONG,
            pulled_at=TIMESTAMP,
            previous_pulled_at=TIMESTAMP,
            old_destination=TEXT,
            new_destination=TEXT,
            date=TEXT,
        )
        self.index = FlightIndex(spark, f"{folder}/index", destination_schema)
        self.log = PartitionedTable(
            spark, f"{folder}/destinations", log_schema, ["date"]
        )
        self.changes = PartitionedTable(
            spark, f"{folder}/changes", diversion_schema, ["date"]
        )

    def apply(self, rows: DataFrame, change_id: str) -> None:
        log_df = rows.withColumn("date", utc_date("pulled_at"))
        index_df = log_df.select(
            "flight_id", known_or_null(DESTINATION).alias(DESTINATION), "date"
        )
        appends = [
            lambda: self.log.append(log_df, change_id),
            lambda: self.index.add(index_df.distinct(), change_id),
        ]
        run_concurrently(self.spark, appends)
        history_df = self.index.around(rows).join(
            rows.select("flight_id").distinct(), "flight_id"
        )
        multi_destination_df = (
            history_df.groupBy("flight_id")
            .agg(
                F.collect_set("date").alias("dates"),
                (F.min(DESTINATION) != F.max(DESTINATION)).alias("wavers"),
            )
            .filter("wavers")
        )
        with staged(
            self.spark, multi_destination_df
        ) as affected_df, self.changes.writing():
            if partitions := self.log.partitions_of(
                affected_df.select(F.explode("dates").alias("date"))
            ):
                self._recompute(
                    broadcast_if_small(affected_df.select("flight_id")),
                    partitions,
                    change_id,
                )

    def _recompute(
        self, flight_ids: DataFrame, partitions: list[str], change_id: str
    ) -> None:
        log_df = self.log.read(partitions).join(flight_ids, "flight_id", "semi")
        updated_df = destination_changes(log_df).withColumn(
            "date", utc_date("pulled_at")
        )
        unchanged_df = self.changes.read(partitions).join(
            flight_ids, "flight_id", "anti"
        )
        self.changes.replace(
            partitions, unchanged_df.unionByName(updated_df), change_id
        )

    def result(self) -> DataFrame:
        return self.changes.read().drop("date")
