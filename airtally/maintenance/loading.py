"""Load feeds into the snapshot store."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.concurrency import run_concurrently
from airtally.schemas import TABLE_SCHEMAS, TEXT, schema
from airtally.scratch import staged
from airtally.sources.landed import Feed
from airtally.sources.partitioned import PartitionedTable
from airtally.sources.snapshots import (
    HOUR_PARTITION_COLUMNS,
    SnapshotStore,
    with_snapshot_time,
)

MAX_CONCURRENT_BATCHES = 6


class FeedArchive:
    """Storage for one feed: parsed rows in ``store`` and raw invalid lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, base_path: str, feed: Feed):
        self.feed = feed
        self.store = SnapshotStore(spark, f"{base_path}/{feed.name}", feed.row_schema)
        self.quarantine = PartitionedTable(
            spark,
            f"{base_path}/quarantine/{feed.name}",
            schema(TABLE_SCHEMAS["flight_lines"], fault=TEXT, situationdate=TEXT),
            ["situationdate"],
        )

    def ingest(self, lines: DataFrame, change: str | None = None) -> None:
        """Parse and append the lines. Pass a ``change`` ID to make retries idempotent."""
        with self.parsed(lines) as parsed_df:
            self.keep(parsed_df, change)

    def parsed(self, lines: DataFrame) -> AbstractContextManager[DataFrame]:
        """Step 1: parse the lines once into a staging table scoped to the ``with`` block."""
        return staged(self.store.spark, self.feed.sort_out(lines))

    def keep(self, parsed_df: DataFrame, change: str | None = None) -> None:
        """Step 2: append valid rows to the store and invalid rows to the quarantine."""
        writes = [
            lambda: self.store.add(parsed_df.filter("fault IS NULL"), change),
            lambda: self.quarantine.append(
                with_snapshot_time(parsed_df.filter("fault IS NOT NULL")), change
            ),
        ]
        run_concurrently(self.store.spark, writes)

    def lines(self) -> DataFrame:
        """Read all stored and quarantined lines with snapshot time, ``feed`` and ``status``."""
        stored = self.store.read().withColumn("status", F.lit("stored"))
        quarantined = with_snapshot_time(self.quarantine.read()).withColumn(
            "status", F.lit("quarantined")
        )
        all_lines = stored.unionByName(quarantined, allowMissingColumns=True)
        return all_lines.withColumn("feed", F.lit(self.feed.name))


def union_feed_lines(
    flights: FeedArchive, airports: FeedArchive, airlines: FeedArchive
) -> DataFrame:
    """Union the lines of all three feeds; columns that don't apply to a feed are null.

    Airport positions are strings, so they are prefixed to keep them apart from aircraft positions.
    """
    position_renames = {
        name: f"airport_{name}" for name in ("latitude", "longitude", "altitude")
    }
    lines = flights.lines()
    for feed_lines in (
        airports.lines().withColumnsRenamed(position_renames),
        airlines.lines(),
    ):
        lines = lines.unionByName(feed_lines, allowMissingColumns=True)
    return lines.select(
        *(
            "feed",
            "line_id",
            "status",
            "file_name",
            "payload",
            "current_datetime",
            *HOUR_PARTITION_COLUMNS,
        ),
        *flights.feed.columns.names,
        *("name", "code", "iata", "icao", "country", *position_renames.values()),
    )


def append_feeds(
    spark: SparkSession,
    base_path: str,
    batches_by_feed: Mapping[str, Sequence[DataFrame]],
) -> DataFrame:
    """Append each feed's batches, in order, to the store named after the feed.

    Returns the resulting hourly inventory of the stores, with the feed name as ``dataset``.
    """

    def append_feed(name: str) -> DataFrame:
        store = SnapshotStore(
            spark, f"{base_path}/{name}", batches_by_feed[name][0].schema
        )
        for batch in batches_by_feed[name]:
            store.add(batch)
        return store.inventory().select(F.lit(name).alias("dataset"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(append_feed, name) for name in batches_by_feed)
        ),
    )


def load_batches(store: SnapshotStore, batches: Mapping[str, DataFrame]) -> list[str]:
    """Append the batches that have not been committed yet, and return their names.

    Batches are staged concurrently but committed one at a time, in order. Every row is stored
    exactly once, regardless of where a previous load was interrupted. Pass only complete batches:
    a committed batch is never reprocessed.
    """
    with store.writing():
        pending = [name for name in batches if not store.has_applied(name)]
        for start in range(0, len(pending), MAX_CONCURRENT_BATCHES):
            names = pending[start : start + MAX_CONCURRENT_BATCHES]
            writes = (
                partial(store.stage, with_snapshot_time(batches[name]), name)
                for name in names
            )
            for plan in run_concurrently(store.spark, writes):
                store.begin(plan)
                store.finish()
    return pending
