"""Retention policy for the flight store: roll up expired dates into a daily summary."""

from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.schemas import AIRLINE, DESTINATION, TIMESTAMP, LONG, ORIGIN, TEXT, schema
from airtally.sources.files import Location
from airtally.sources.partitioned import PartitionedTable
from airtally.sources.snapshots import SnapshotStore

RETENTION_DAYS = 2

_GROUP_KEYS = ("situationdate", AIRLINE, ORIGIN, DESTINATION, "aircraft_code")
_SUMMARY_SCHEMA = schema(
    **dict.fromkeys(_GROUP_KEYS, TEXT),
    row_count=LONG,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)


class RetainedFlights:
    """A flight store with detail rows for the latest ``days`` and a ``summary`` of older dates.

    Expiration first removes old partitions from the store, then aggregates exactly those files
    into the summary. Both steps share a change ID, so the next expiration resumes an interrupted
    one. Late rows that arrive between the steps are left for a subsequent expiration.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        summary_path: str,
        days: int = RETENTION_DAYS,
    ):
        if days < 1:
            raise ValueError("At least the newest date must be retained")
        self._spark = spark
        self._days = days
        self.store = SnapshotStore(spark, store_path)
        self.summary = PartitionedTable(
            spark, summary_path, _SUMMARY_SCHEMA, ["situationdate"]
        )

    def expire(self) -> list[Location]:
        """Roll up expired rows into the summary, leaving the files of retained dates untouched.

        Returns the directories that now hold the expired files, for the store's owner to delete.
        """
        expired_dirs = []
        with self.store.writing(), self.summary.writing():
            for sequence_number in count(len(self.summary.applied_changes())):
                change = f"expiry-{sequence_number}"
                if not self.store.has_applied(change):
                    if not (hours := self._expired_hours()):
                        return expired_dirs
                    self.store.replace(hours, self.store.read([]), change)
                expired_dir = self.store.retired_by(change)
                self._add_to_summary(
                    SnapshotStore(self._spark, expired_dir.path), change
                )
                expired_dirs.append(expired_dir)

    def daily_traffic(self) -> DataFrame:
        """Return row counts by date, airline, route and aircraft model, with the source ``tier``."""
        tiers = {
            "summary": self.summary.read(),
            "detail": _aggregate_summary(_to_summary_rows(self.store.read())),
        }
        columns = [*_GROUP_KEYS, "tier", "row_count", "first_seen", "last_seen"]
        summary, detail = (
            df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items()
        )
        return summary.union(detail).select(*columns)

    def _expired_hours(self) -> list[str]:
        hours = self.store.partitions()
        if not hours:
            return []
        latest_date = date.fromisoformat(
            _get_date_partition(hours[-1]).removeprefix("situationdate=")
        )
        first_retained = f"situationdate={latest_date - timedelta(self._days - 1)}"
        return [hour for hour in hours if hour < first_retained]

    def _add_to_summary(self, expired_store: SnapshotStore, change: str) -> None:
        date_partitions = {
            _get_date_partition(hour) for hour in expired_store.partitions()
        }
        summary_rows = self.summary.read(date_partitions).union(
            _to_summary_rows(expired_store.read())
        )
        self.summary.replace(date_partitions, _aggregate_summary(summary_rows), change)


def _get_date_partition(hour_partition: str) -> str:
    return hour_partition.partition("/")[0]


def _to_summary_rows(flights: DataFrame) -> DataFrame:
    return flights.selectExpr(*_GROUP_KEYS, "1L", "pulled_at", "pulled_at").toDF(
        *_SUMMARY_SCHEMA.names
    )


def _aggregate_summary(summary_rows: DataFrame) -> DataFrame:
    aggregates = F.sum("row_count"), F.min("first_seen"), F.max("last_seen")
    return (
        summary_rows.groupBy(*_GROUP_KEYS).agg(*aggregates).toDF(*_SUMMARY_SCHEMA.names)
    )
