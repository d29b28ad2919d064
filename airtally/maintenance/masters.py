"""Master tables that consolidate all batches to date and are updated incrementally."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.concurrency import run_concurrently
from airtally.functions.clock import (
    format_epoch_day,
    epoch_day,
    timestamp_literal,
    utc_date,
)
from airtally.operators.cleaning import clean_airlines, filter_known
from airtally.operators.sequences import order_by_snapshot
from airtally.operators.sightings import to_flight_spans, merge_flight_spans
from airtally.schemas import DOUBLE, BOOLEAN, TIMESTAMP, INT, LONG, TEXT, schema
from airtally.scratch import staged
from airtally.sources.flight_index import FlightIndex
from airtally.sources.partitioned import PartitionedTable

_SEEN_RANGE_SCHEMA = schema(first_seen=TIMESTAMP, last_seen=TIMESTAMP)
_FLIGHT_STATE_SCHEMA = schema(
    landed_at=TIMESTAMP,
    airline_icao=TEXT,
    origin_airport_iata=TEXT,
    destination_airport_iata=TEXT,
    aircraft_code=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    on_ground=INT,
)
_AIRPORT_SCHEMA = schema(
    name=TEXT, icao=TEXT, latitude=TEXT, longitude=TEXT, country=TEXT, altitude=TEXT
)
_NAME_PERIOD_SCHEMA = schema(
    icao=TEXT, name=TEXT, valid_from=TIMESTAMP, valid_to=TIMESTAMP, pulls=LONG
)

_PULL_PREFIX = "pull_"


def _get_latest_pull(table: PartitionedTable) -> int | None:
    """Return the latest applied pull time.

    It is parsed from the change IDs, since a pull with no valid rows adds no rows to the table.
    """
    return max(
        (int(change.removeprefix(_PULL_PREFIX)) for change in table.applied_changes()),
        default=None,
    )


class FlightStates:
    """The latest record for each flight, with its first and last seen timestamps.

    The table is partitioned by the date of ``last_seen``. An index maps flights to dates, so an
    upsert reads and rewrites only the partitions that contain or receive the batch's flights.
    """

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(
            schema(flight_id=LONG),
            _SEEN_RANGE_SCHEMA,
            _FLIGHT_STATE_SCHEMA,
            last_date=TEXT,
        )
        self.table = PartitionedTable(spark, path, table_schema, ["last_date"])
        self.index = FlightIndex(
            spark, f"{path}/_index", schema(from_day=INT, to_day=INT)
        )

    def upsert(self, flights: DataFrame) -> None:
        """Upsert a batch of rows. Idempotent and independent of batch order.

        A partition move is indexed before it is committed, so an indexed move may not have
        completed. However, a flight is guaranteed to have been in the ``from_day`` partition, and
        it only ever moves to later dates.
        """
        table = self.table
        batch_days = flights.groupBy("flight_id").agg(
            epoch_day(F.max("pulled_at")).alias("to_day")
        )
        with table.writing(), self.index.writing():
            indexed_moves = (
                self.index.around(flights)
                .join(batch_days, "flight_id", "semi")
                .groupBy("flight_id")
                .agg(
                    F.collect_set("to_day").alias("days"),
                    F.max("from_day").alias("surely"),
                )
            )
            candidate_days = indexed_moves.selectExpr(
                "explode(filter(days, day -> nvl(day >= surely, true)))"
            )
            affected_days = batch_days.select("to_day").union(candidate_days)
            partitions = table.partitions_of(
                affected_days.select(format_epoch_day("to_day").alias("last_date"))
            )
            existing = table.read(partitions).drop("last_date")

            existing_days = existing.select(
                "flight_id", epoch_day("last_seen").alias("from_day")
            )
            spans = existing.union(to_flight_spans(flights).to(existing.schema))
            merged = merge_flight_spans(spans, _FLIGHT_STATE_SCHEMA.names)
            output_df = merged.withColumn("last_date", utc_date("last_seen"))
            writes = [
                lambda: table.stage(output_df, uuid4().hex, partitions),
                lambda: self.index.add(
                    batch_days.join(existing_days, "flight_id", "left")
                ),
            ]
            table.begin(run_concurrently(table.spark, writes)[0])
            table.finish()

    def read(self) -> DataFrame:
        """Return one row per flight."""
        return self.table.read().drop("last_date")


class AirportMaster:
    """Every airport ever listed, keyed by ``iata``; ``active`` marks those in the latest pull."""

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(
            schema(iata=TEXT), _AIRPORT_SCHEMA, _SEEN_RANGE_SCHEMA, active=BOOLEAN
        )
        self.table = PartitionedTable(spark, path, table_schema, ["active"])

    def upsert(self, airport_pulls: DataFrame, pulled_at: int) -> None:
        """Upsert the pull taken at ``pulled_at`` (epoch microseconds), unless already applied.

        Rows missing ``iata`` or ``icao`` are skipped. Duplicates of an ``iata`` are resolved by
        keeping the first row when ordered by ``icao`` and then by the remaining columns.
        """
        with self.table.writing():
            merged = self._with_pull(airport_pulls, pulled_at)
            self.table.replace(
                self.table.partitions(), merged, f"{_PULL_PREFIX}{pulled_at}"
            )

    def _with_pull(self, airport_pulls: DataFrame, pulled_at: int) -> DataFrame:
        table = self.table
        pull = airport_pulls.filter(F.col("pulled_at") == timestamp_literal(pulled_at))
        incoming = filter_known(pull, "iata", "icao").selectExpr(
            "iata",
            *_AIRPORT_SCHEMA.names,
            "pulled_at AS first_seen",
            "pulled_at AS last_seen",
        )
        details = F.struct(*_AIRPORT_SCHEMA.names)
        precedence = F.struct(-F.unix_micros("last_seen"), "icao", details)
        last_applied = _get_latest_pull(table)
        latest_pull_time = timestamp_literal(
            pulled_at if last_applied is None else max(last_applied, pulled_at)
        )
        return (
            incoming.unionByName(table.read().drop("active"))
            .groupBy("iata")
            .agg(
                F.min_by(details, precedence).alias("details"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select(
                "*",
                "details.*",
                (F.col("last_seen") == latest_pull_time).alias("active"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per airport."""
        return self.table.read()


class AirlineNameHistory:
    """SCD Type 2 history: one period per run of consecutive pulls with the same code and name.

    Open periods are stored in their own partition. An update rewrites that partition and appends
    newly closed periods, so its cost doesn't grow with the history.
    """

    _OPEN = "closed_on=open"

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(_NAME_PERIOD_SCHEMA, closed_on=TEXT)
        self.table = PartitionedTable(spark, path, table_schema, ["closed_on"])

    def extend(self, airline_pulls: DataFrame, end_micros: int) -> None:
        """Apply all pulls after the last applied one in a single pass.

        ``end_micros`` is the inclusive upper bound, in epoch microseconds.
        """
        with self.table.writing():
            self._extend(airline_pulls, end_micros)

    def _extend(self, airline_pulls: DataFrame, end_micros: int) -> None:
        table = self.table
        last_applied = _get_latest_pull(table)
        pulls = airline_pulls.filter(
            F.col("pulled_at") <= timestamp_literal(end_micros)
        )
        if last_applied is not None:
            if end_micros <= last_applied:
                return
            pulls = pulls.filter(F.col("pulled_at") > timestamp_literal(last_applied))
        pull_times = pulls.select("pulled_at").distinct().withColumn("number", F.lit(1))
        with staged(
            table.spark, order_by_snapshot().with_running_sum(pull_times, "number")
        ) as pull_numbers:
            periods = _build_name_periods(table.read([self._OPEN]), pulls, pull_numbers)
            closed_on = F.coalesce(utc_date("valid_to"), F.lit("open"))
            table.replace(
                [self._OPEN],
                periods.withColumn("closed_on", closed_on),
                f"{_PULL_PREFIX}{end_micros}",
            )

    def read(self) -> DataFrame:
        """Return one row per period; ``valid_to`` is exclusive, and null for open periods."""
        return self.table.read().drop("closed_on")


def _build_name_periods(
    open_periods: DataFrame, pulls: DataFrame, pull_numbers: DataFrame
) -> DataFrame:
    """Group consecutive pulls with the same code and name into periods (gaps and islands).

    Pulls are numbered from 1, and existing open periods are treated as pull 0.
    """
    listings = (
        clean_airlines(pulls)
        .groupBy("icao", "pulled_at")
        .agg(F.min("name").alias("name"))
        .join(pull_numbers, "pulled_at")
        .selectExpr("icao", "name", "pulled_at AS valid_from", "1L AS pulls", "number")
        .union(open_periods.selectExpr("icao", "name", "valid_from", "pulls", "0L"))
    )
    # Each code has at most one row per pull here, even if the source contains duplicates.
    row_number = F.row_number().over(
        Window.partitionBy("icao", "name").orderBy("number")
    )
    periods = (
        listings.withColumn("run", F.col("number") - row_number)
        .groupBy("icao", "name", "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("pulls").alias("pulls"),
            F.expr("max(number) + 1 AS number"),
        )
    )
    return periods.join(
        pull_numbers.withColumnsRenamed({"pulled_at": "valid_to"}), "number", "left"
    )
