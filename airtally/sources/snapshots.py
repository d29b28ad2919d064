"""Snapshot store: raw rows partitioned by the UTC date and hour at which they were pulled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.clock import utc_date, utc_hour
from airtally.schemas import FLIGHTS_SCHEMA, TIMESTAMP, TEXT, schema
from airtally.sources.partitioned import PartitionedTable

HOUR_PARTITION_COLUMNS = ("situationdate", "heure")


def with_snapshot_time(df: DataFrame, snapshot_time: Column | None = None) -> DataFrame:
    """Add ``current_datetime`` (default: ``pulled_at``) and its UTC date and hour as strings."""
    timestamp = F.col("pulled_at") if snapshot_time is None else snapshot_time
    return df.withColumns(
        {
            "current_datetime": timestamp,
            "situationdate": utc_date(timestamp),
            "heure": utc_hour(timestamp),
        }
    )


class SnapshotStore(PartitionedTable):
    """Hourly partitioned table of one feed's snapshots.

    ``input_schema`` must include ``pulled_at``; the store adds the snapshot time columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, input_schema: StructType = FLIGHTS_SCHEMA
    ):
        table_schema = schema(
            input_schema, current_datetime=TIMESTAMP, situationdate=TEXT, heure=TEXT
        )
        super().__init__(spark, path, table_schema, HOUR_PARTITION_COLUMNS)

    def add(
        self, df: DataFrame, change_id: str | None = None, arranged: bool = False
    ) -> None:
        """Add the snapshot time columns and append the rows without deduplicating them."""
        self.append(with_snapshot_time(df), change_id, arranged)

    def latest(self) -> DataFrame:
        """Return the latest snapshot, reading only the last partition by directory name."""
        last_hour_df = self.read(self.last_partitions(1))
        latest_time = last_hour_df.select(F.max("current_datetime")).scalar()
        return last_hour_df.filter(F.col("current_datetime") == latest_time)

    def snapshots_of(self, snapshots: DataFrame) -> DataFrame:
        """Return stored rows whose ``pulled_at`` is in ``snapshots``, pruning other partitions."""
        return self.read(self.partitions_of(with_snapshot_time(snapshots))).join(
            snapshots, "pulled_at", "semi"
        )

    def inventory(self) -> DataFrame:
        """Return the row count, distinct snapshot count and latest snapshot time per partition."""
        return (
            self.read()
            .groupBy(*HOUR_PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("current_datetime").alias("snapshots"),
                F.max("current_datetime").alias("newest"),
            )
        )
