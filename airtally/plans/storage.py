"""Jobs that load, store, maintain and publish tables. Each reads its output back and returns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.analytics.report import build_report, six_answers
from airtally.functions.clock import is_late, utc_date
from airtally.maintenance.loading import FeedArchive, append_feeds, load_batches
from airtally.maintenance.masters import AirlineNameHistory, AirportMaster, FlightStates
from airtally.maintenance.retention import RetainedFlights
from airtally.maintenance.rewriting import compact, load_sightings, merge_flights
from airtally.operators.lookup import count_by
from airtally.run import run_traffic
from airtally.scratch import materialize, scratch_folder
from airtally.sources.csv_answers import publish_answers, read_answers
from airtally.sources.deliveries import (
    split_by_landing_date,
    split_by_arrival_period,
    list_pull_times,
)
from airtally.sources.landed import AIRLINE_FEED, AIRPORT_FEED, FLIGHT_FEED, Feed
from airtally.sources.snapshots import (
    HOUR_PARTITION_COLUMNS,
    SnapshotStore,
    with_snapshot_time,
)
from airtally.sources.tables import InputTables


def traffic_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw lines to the six answers for every snapshot."""
    return build_report(run_traffic(spark, data_dir, scratch_folder(spark, "run")))


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    archive = FeedArchive(spark, scratch_folder(spark, "archive"), feed)
    archive.ingest(InputTables(spark, data_dir).lines(feed))
    return archive.store.read().drop("pulled_at", "extra")


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw flight lines as typed, timestamped rows; quarantine malformed lines."""
    return _ingest(spark, data_dir, FLIGHT_FEED)


def ingest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw airport lines as timestamped rows of strings; quarantine malformed lines."""
    return _ingest(spark, data_dir, AIRPORT_FEED)


def ingest_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw airline lines with lower-case column names; quarantine malformed lines."""
    return _ingest(spark, data_dir, AIRLINE_FEED)


def _create_empty_store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, scratch_folder(spark, "flights"))


def _store_and_read_latest(spark: SparkSession, flights: DataFrame) -> DataFrame:
    store = _create_empty_store(spark)
    store.add(flights)
    return store.latest()


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all flights and read the latest snapshot back."""
    return _store_and_read_latest(spark, InputTables(spark, data_dir)["flights"]).drop(
        "pulled_at"
    )


def latest_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all flights and answer the six questions for the latest snapshot."""
    tables = InputTables(spark, data_dir)
    snapshot = _store_and_read_latest(spark, tables["flights"])
    return build_report(
        six_answers(snapshot, tables["airlines"], tables.clean_airports)
    )


def published_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every snapshot's six answers as CSV and read them back as one report."""
    tables = InputTables(spark, data_dir)
    answers = six_answers(tables["flights"], tables["airlines"], tables.clean_airports)
    folder = scratch_folder(spark, "answers")
    publish_answers(spark, answers, folder)
    schemas = {name: df.schema for name, df in answers.items()}
    return build_report(read_answers(spark, schemas, folder))


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all snapshots of the three feeds to their stores and summarize each hour partition."""
    feeds = {
        name: [df] for name, df in InputTables(spark, data_dir).pulled_feeds().items()
    }
    return append_feeds(spark, scratch_folder(spark, "stores"), feeds)


def resumed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop a daily load with a batch written but uncommitted; restart."""
    batches = split_by_landing_date(InputTables(spark, data_dir)["flights"])
    folder = scratch_folder(spark, "flights")
    if batches:
        *committed_dates, uncommitted_date = list(batches)[: len(batches) // 2 + 1]
        interrupted_store = SnapshotStore(spark, folder)
        load_batches(
            interrupted_store, {date: batches[date] for date in committed_dates}
        )
        with interrupted_store.writing():
            interrupted_store.begin(
                interrupted_store.stage(
                    with_snapshot_time(batches[uncommitted_date]), uncommitted_date
                )
            )
            interrupted_store.publish()
    restarted_store = SnapshotStore(spark, folder)
    load_batches(restarted_store, batches)
    return (
        restarted_store.read()
        .groupBy(utc_date("landed_at").alias("landing_date"), *HOUR_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("flight_id").alias("flights"),
        )
    )


def merge_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store on-time rows, upsert late-arriving rows and report the row counts per snapshot."""
    flights = InputTables(spark, data_dir)["flights"]
    store = _create_empty_store(spark)
    load_sightings(store, flights.filter(~is_late()))
    counts_before = materialize(count_by(store.read(), "pulled_at", name="rows_before"))
    merge_stats = merge_flights(store, flights.filter(is_late()))
    counts_after = count_by(store.read(), "pulled_at", name="rows_after")
    return (
        counts_after.join(counts_before, "pulled_at", "left")
        .join(merge_stats, "pulled_at", "left")
        .select(
            "pulled_at", "rows_before", "inserted", "updated", "unchanged", "rows_after"
        )
        .fillna(0)
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight store in several appends, compact it and report stats per hour partition."""
    store = _create_empty_store(spark)
    load_batches(
        store, split_by_arrival_period(InputTables(spark, data_dir)["flights"], waves=3)
    )
    compaction_stats = compact(store)
    return compaction_stats.join(
        count_by(store.read(), *HOUR_PARTITION_COLUMNS, name="rows_after"),
        list(HOUR_PARTITION_COLUMNS),
        "left",
    )


def retained_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flights in batches, retain two dates of detail rows and roll up older dates."""
    folder = scratch_folder(spark, "retained")
    retained = RetainedFlights(spark, f"{folder}/flights", f"{folder}/daily_traffic")
    for name, batch in split_by_arrival_period(
        InputTables(spark, data_dir)["flights"], waves=3
    ).items():
        retained.store.add(batch, name)
        # This job created the store, so it can safely delete the expired files.
        for expired in retained.expire():
            expired.remove()
    return retained.daily_traffic()


def flight_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's deliveries and return the current state of every flight."""
    states = FlightStates(spark, scratch_folder(spark, "states"))
    for batch in split_by_landing_date(
        InputTables(spark, data_dir)["flights"]
    ).values():
        states.upsert(batch)
    return states.read()


def airport_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport master table by upserting each pull of the airport feed."""
    pulls = InputTables(spark, data_dir)["airport_pulls"]
    master = AirportMaster(spark, scratch_folder(spark, "airports"))
    for pulled_at in list_pull_times(pulls):
        master.upsert(pulls, pulled_at)
    return master.read()


def airline_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the airline name history from earlier pulls, then extend it with the latest."""
    pulls = InputTables(spark, data_dir)["airline_pulls"]
    history = AirlineNameHistory(spark, scratch_folder(spark, "names"))
    for cutoff in list_pull_times(pulls)[-2:]:
        history.extend(pulls, cutoff)
    return history.read()
