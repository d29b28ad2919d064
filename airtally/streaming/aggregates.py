"""Streaming jobs that maintain counts and means, rewriting only the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.analytics.questions import airline_counts
from airtally.concurrency import run_concurrently
from airtally.functions.clock import epoch_hour, is_late, utc_date
from airtally.operators.cleaning import clean_flights
from airtally.operators.enrich import (
    filter_regional,
    with_airline,
    with_airline_label,
    with_known_distance,
)
from airtally.operators.lookup import WEIGHT, count_for_lookup
from airtally.operators.ranking import top_n_per_group
from airtally.schemas import (
    AIRLINE,
    DESTINATION,
    DOUBLE,
    FLIGHTS_SCHEMA,
    TIMESTAMP,
    INT,
    LONG,
    ORIGIN,
    TEXT,
    schema,
)
from airtally.scratch import staged
from airtally.sources.partitioned import PartitionedTable
from airtally.streaming.job import StreamJob

LEADERBOARD_PLACES = 3
OVERDUE_AFTER_MINUTES = 120

_CODE_COLUMNS = ("pulled_at", ORIGIN, DESTINATION, AIRLINE)


class RunningSums(PartitionedTable):
    """Running sums per key. The first key must be a timestamp; it sets the ``date`` partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: StructType,
        sum_schema: StructType,
    ):
        super().__init__(
            spark, path, schema(key_schema, sum_schema, date=TEXT), ["date"]
        )
        self._keys = key_schema.names
        self._sums = sum_schema.names

    def add(self, df: DataFrame, change_id: str) -> list[str]:
        """Merge a batch's sums into the stored totals and return the affected partitions."""
        dated_df = df.withColumn("date", utc_date(self._keys[0]))
        with staged(self.spark, self._totals(dated_df)) as batch_totals, self.writing():
            partitions = self.partitions_of(batch_totals)
            self.replace(
                partitions,
                self._totals(self.read(partitions).unionByName(batch_totals)),
                change_id,
            )
        return partitions

    def _totals(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys, "date").agg(
            *(F.sum(c).alias(c) for c in self._sums)
        )


class AirlineLeaderboard(StreamJob):
    """Maintain the top three airlines by active flights per snapshot, with no lateness limit."""

    columns = _CODE_COLUMNS

    def __init__(self, spark: SparkSession, folder: str, airlines: DataFrame):
        super().__init__(spark, folder)
        self._airlines = airlines
        key_schema = schema(pulled_at=TIMESTAMP, airline_icao=TEXT)
        sum_schema = schema(active_flights=LONG)
        rank_schema = schema(
            pulled_at=TIMESTAMP, rank=INT, airline_icao=TEXT, airline_name=TEXT
        )
        leaderboard_schema = schema(rank_schema, sum_schema, date=TEXT)
        self.counts = RunningSums(spark, f"{folder}/counts", key_schema, sum_schema)
        self.board = PartitionedTable(
            spark, f"{folder}/leaderboard", leaderboard_schema, ["date"]
        )

    def apply(self, rows: DataFrame, change_id: str) -> None:
        partitions = self.counts.add(airline_counts(rows), change_id)
        order_by = [F.desc("active_flights"), AIRLINE]
        top_airlines = top_n_per_group(
            self.counts.read(partitions), ["pulled_at"], order_by, LEADERBOARD_PLACES
        )
        self.board.replace(
            partitions, with_airline_label(top_airlines, self._airlines), change_id
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("date")


class RegionalCounts(StreamJob):
    """Count regional flight rows per hour, continent and airline name.

    Rows that arrive more than two hours after their snapshot go to the ``overdue`` table instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, airlines: DataFrame, airports: DataFrame
    ):
        super().__init__(spark, folder)
        self._airlines = airlines
        self._airports = airports
        key_schema = schema(hour_start=TIMESTAMP, continent=TEXT, airline_name=TEXT)
        self.counts = RunningSums(
            spark, f"{folder}/counts", key_schema, schema(regional_rows=LONG)
        )
        overdue_schema = schema(FLIGHTS_SCHEMA, landing_date=TEXT)
        self.overdue = PartitionedTable(
            spark, f"{folder}/overdue", overdue_schema, ["landing_date"]
        )

    def apply(self, rows: DataFrame, change_id: str) -> None:
        is_overdue = is_late(OVERDUE_AFTER_MINUTES)
        overdue_df = rows.filter(is_overdue).withColumn(
            "landing_date", utc_date("landed_at")
        )
        updates = [
            lambda: self.overdue.append(overdue_df, change_id),
            lambda: self._count(clean_flights(rows.filter(~is_overdue)), change_id),
        ]
        run_concurrently(self.spark, updates)

    def _count(self, on_time_df: DataFrame, change_id: str) -> None:
        hour_start = F.timestamp_seconds(epoch_hour("pulled_at") * 3600).alias(
            "hour_start"
        )
        lookup_tables = [self._airlines, self._airports]
        traffic = count_for_lookup(
            lookup_tables, on_time_df, hour_start, ORIGIN, DESTINATION, AIRLINE
        )
        enriched_df = with_airline(
            filter_regional(traffic, self._airports), self._airlines
        )
        self.counts.add(
            enriched_df.withColumnsRenamed({WEIGHT: "regional_rows"}), change_id
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("date")


class SlidingDistance(StreamJob):
    """Maintain the mean route distance per origin continent in three-hour windows sliding hourly."""

    columns = _CODE_COLUMNS

    def __init__(self, spark: SparkSession, folder: str, airports: DataFrame):
        super().__init__(spark, folder)
        self._airports = airports
        key_schema = schema(window_start=TIMESTAMP, continent=TEXT)
        sum_schema = schema(row_count=LONG, total_km=DOUBLE)
        self.windows = RunningSums(spark, f"{folder}/windows", key_schema, sum_schema)

    def apply(self, rows: DataFrame, change_id: str) -> None:
        snapshot_totals = (
            with_known_distance(clean_flights(rows), self._airports, ["continent"])
            .groupBy("pulled_at", "continent")
            .agg(F.count("*").alias("row_count"), F.sum("distance").alias("total_km"))
        )
        window = F.window("pulled_at", "3 hours", "1 hour")
        self.windows.add(
            snapshot_totals.withColumn("window_start", window["start"]), change_id
        )

    def result(self) -> DataFrame:
        avg_distance = F.expr("total_km / row_count AS avg_distance")
        return self.windows.read().select(
            "window_start", "continent", "row_count", avg_distance
        )
