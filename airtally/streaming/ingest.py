"""Append-only streaming ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from airtally.functions.clock import epoch_hour, utc_date
from airtally.maintenance.loading import FeedArchive
from airtally.schemas import DOUBLE, TIMESTAMP, INT, LONG, TABLE_SCHEMAS, TEXT, schema
from airtally.sources.landed import FLIGHT_FEED, Feed, read_landed_files, with_line_ids
from airtally.sources.partitioned import PartitionedTable
from airtally.sources.snapshots import SnapshotStore
from airtally.streaming.job import StreamJob

_REPORT_SCHEMA = schema(
    flight_id=LONG,
    reported_at=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
)


class SnapshotIngest(StreamJob):
    """Append incoming rows to a snapshot store with their snapshot time, exactly once per file.

    The store has the same layout as a batch load's, so it supports merges and compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = SnapshotStore(spark, f"{folder}/flights")

    def apply(self, rows: DataFrame, change_id: str) -> None:
        self.store.add(rows, change_id)

    def result(self) -> DataFrame:
        return self.store.read().drop("pulled_at")


class LandedLineIngest(StreamJob):
    """Store or quarantine each line of a feed's incoming JSON files, exactly once per file.

    ``folder`` gets the same layout as the output of a scheduled run.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = FLIGHT_FEED):
        super().__init__(spark, f"{folder}/streams/{feed.name}")
        self._feed = feed
        self.archive = FeedArchive(spark, folder, feed)

    def source(self, reader: DataStreamReader, landing_path: str) -> DataFrame:
        return read_landed_files(reader, landing_path, self._feed)

    def apply(self, rows: DataFrame, change_id: str) -> None:
        self.archive.ingest(with_line_ids(rows), change_id)

    def result(self) -> DataFrame:
        return self.archive.store.read()


class LandedTableIngest(LandedLineIngest):
    """Like ``LandedLineIngest``, but reads raw lines from Parquet files of the feed's table."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = FLIGHT_FEED):
        super().__init__(spark, folder, feed)
        self.columns = TABLE_SCHEMAS[feed.table].names

    def source(self, reader: DataStreamReader, landing_path: str) -> DataFrame:
        return self._feed.own_lines(
            reader.schema(TABLE_SCHEMAS[self._feed.table]).parquet(landing_path)
        )

    def apply(self, rows: DataFrame, change_id: str) -> None:
        self.archive.ingest(rows, change_id)


class DistinctReports(StreamJob):
    """Deduplicate position reports, treating null as equal to null and NaN as equal to NaN.

    A duplicate can arrive at any time, so streaming state would have to hold every report ever
    seen. Instead, each batch is deduplicated against the stored reports for the hours it covers.
    """

    columns = tuple(_REPORT_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_schema = schema(_REPORT_SCHEMA, report_hour=LONG, report_date=TEXT)
        self.reports = PartitionedTable(
            spark, f"{folder}/reports", table_schema, ["report_date"]
        )

    def prepare(self, flights: DataFrame) -> DataFrame:
        return flights.filter("reported_at IS NOT NULL").select(
            *_REPORT_SCHEMA.names,
            epoch_hour("reported_at").alias("report_hour"),
            utc_date("reported_at").alias("report_date"),
        )

    def apply(self, rows: DataFrame, change_id: str) -> None:
        date_hours = rows.select("report_date", "report_hour").distinct().collect()
        stored_df = self.reports.read({f"report_date={date}" for date, _ in date_hours})
        existing_df = stored_df.filter(
            F.col("report_hour").isin([hour for _, hour in date_hours])
        )
        self.reports.append(rows.distinct().subtract(existing_df), change_id)

    def result(self) -> DataFrame:
        return self.reports.read().select(*_REPORT_SCHEMA.names)
