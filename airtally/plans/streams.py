"""Streaming jobs that replay stored rows in arrival order and restart mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.concurrency import run_concurrently
from airtally.maintenance.loading import union_feed_lines
from airtally.scratch import scratch_folder
from airtally.sources.landed import FEEDS
from airtally.sources.tables import InputTables
from airtally.streaming.aggregates import (
    AirlineLeaderboard,
    RegionalCounts,
    SlidingDistance,
)
from airtally.streaming.answers import LiveAnswers
from airtally.streaming.ingest import DistinctReports, LandedTableIngest, SnapshotIngest
from airtally.streaming.job import replay
from airtally.streaming.timelines import AircraftSessions, DestinationChanges


def streamed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming flight files to the snapshot store, each exactly once."""
    job = SnapshotIngest(spark, scratch_folder(spark, "ingest"))
    return replay(job, InputTables(spark, data_dir)["flights"])


def streamed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store or quarantine the incoming lines of all three feeds, each file exactly once."""
    tables = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "lines")
    jobs = [LandedTableIngest(spark, folder, feed) for feed in FEEDS]
    replays = (
        partial(replay, job, tables.lines(job.archive.feed), "pulled_at")
        for job in jobs
    )
    run_concurrently(spark, replays)
    return union_feed_lines(*(job.archive for job in jobs))


def live_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each snapshot's six answers as rows arrive."""
    tables = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "answers")
    job = LiveAnswers(spark, folder, tables["airlines"], tables.clean_airports)
    return replay(job, tables["flights"])


def airline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each snapshot's three busiest airlines as rows arrive."""
    tables = InputTables(spark, data_dir)
    job = AirlineLeaderboard(
        spark, scratch_folder(spark, "leaderboard"), tables["airlines"]
    )
    return replay(job, tables["flights"])


def hourly_regional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly regional traffic per continent and airline, dropping overly late rows."""
    tables = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "regional")
    job = RegionalCounts(spark, folder, tables["airlines"], tables.clean_airports)
    return replay(job, tables["flights"])


def sliding_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean route length per continent of origin over sliding three-hour windows."""
    tables = InputTables(spark, data_dir)
    job = SlidingDistance(
        spark, scratch_folder(spark, "distance"), tables.clean_airports
    )
    return replay(job, tables["flights"])


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate position reports across snapshots and deliveries."""
    job = DistinctReports(spark, scratch_folder(spark, "reports"))
    return replay(job, InputTables(spark, data_dir)["flights"])


def aircraft_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's rows into periods of continuous activity."""
    job = AircraftSessions(spark, scratch_folder(spark, "sessions"))
    return replay(job, InputTables(spark, data_dir)["flights"])


def destination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flights whose destination changes between snapshots."""
    job = DestinationChanges(spark, scratch_folder(spark, "diversions"))
    return replay(job, InputTables(spark, data_dir)["flights"])
