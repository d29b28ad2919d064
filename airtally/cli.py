"""The command line: ``python -m airtally <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.maintenance.loading import load_batches
from airtally.maintenance.masters import AirlineNameHistory, AirportMaster, FlightStates
from airtally.maintenance.retention import RETENTION_DAYS, RetainedFlights
from airtally.maintenance.rewriting import compact, merge_flights, compact_small_files
from airtally.plans.catalog import all_jobs
from airtally.run import run_traffic
from airtally.scratch import release_scratch
from airtally.session import build_session
from airtally.sources.csv_answers import write_csv
from airtally.sources.deliveries import split_by_landing_date, list_pull_times
from airtally.sources.landed import FEEDS
from airtally.sources.snapshots import SnapshotStore
from airtally.sources.tables import InputTables
from airtally.streaming.aggregates import (
    AirlineLeaderboard,
    RegionalCounts,
    SlidingDistance,
)
from airtally.streaming.answers import LiveAnswers
from airtally.streaming.ingest import DistinctReports, LandedLineIngest, SnapshotIngest
from airtally.streaming.timelines import AircraftSessions, DestinationChanges

log = logging.getLogger(__name__)

Options = argparse.Namespace

# Each streaming job, and the lists that it needs.
_STREAMING_JOBS = {
    "landed_lines": (LandedLineIngest, []),
    "snapshots": (SnapshotIngest, []),
    "distinct_reports": (DistinctReports, []),
    "answers": (LiveAnswers, ["airlines", "airports"]),
    "airline_leaderboard": (AirlineLeaderboard, ["airlines"]),
    "regional_counts": (RegionalCounts, ["airlines", "airports"]),
    "sliding_distance": (SlidingDistance, ["airports"]),
    "aircraft_sessions": (AircraftSessions, []),
    "destination_changes": (DestinationChanges, []),
}


def _show_result(title: str, rows: DataFrame, options: Options) -> None:
    print(title)
    rows.show(options.rows, truncate=40)


def _run(spark: SparkSession, options: Options) -> None:
    """Store the newly landed files and answer the six questions."""
    answers = run_traffic(
        spark,
        options.input,
        options.output,
        options.run_id,
        options.landed,
        options.csv,
    )
    for question, rows in answers.items():
        _show_result(
            question, rows.orderBy(rows["pulled_at"].desc(), *rows.columns[1:]), options
        )


def _job(spark: SparkSession, options: Options) -> None:
    """Run one of the listed jobs, and show or save its result."""
    result = all_jobs()[options.name](spark, options.input)
    if options.parquet:
        result.write.parquet(options.parquet)
    elif options.csv:
        write_csv(result, options.csv, "errorifexists")
    else:
        _show_result(options.name, result, options)


def _load(spark: SparkSession, options: Options) -> None:
    """Append the complete days of deliveries that a flight store doesn't hold yet."""
    batches = split_by_landing_date(InputTables(spark, options.input)["flights"])
    complete = {
        day: rows for day, rows in batches.items() if day < options.before.isoformat()
    }
    log.info(
        "Loaded %s",
        load_batches(SnapshotStore(spark, options.store), complete) or "nothing",
    )


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge late and corrected flights into a compacted flight store."""
    flights = InputTables(spark, options.input)["flights"]
    _show_result(
        "merged", merge_flights(SnapshotStore(spark, options.store), flights), options
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a flight store without repeated and superseded rows."""
    store = SnapshotStore(spark, options.store)
    hours = [
        hour for hour in store.partitions() if hour >= f"situationdate={options.since}"
    ]
    if options.keep_rows:
        log.info(
            "Merged the small files of %d hours", len(compact_small_files(store, hours))
        )
    else:
        _show_result("compacted", compact(store, hours), options)


def _expire(spark: SparkSession, options: Options) -> None:
    """Fold the old dates of a flight store into a daily summary, and set their files aside."""
    for folder in RetainedFlights(
        spark, options.store, options.summary, options.days
    ).expire():
        log.info("Summarised, and safe to delete: %s", folder.path)


def _masters(spark: SparkSession, options: Options) -> None:
    """Update the tables of flight states, airports and airline names."""
    tables = InputTables(spark, options.input)
    FlightStates(spark, f"{options.output}/flight_states").upsert(tables["flights"])
    airports = AirportMaster(spark, f"{options.output}/airport_master")
    for pulled_at in list_pull_times(tables["airport_pulls"]):
        airports.upsert(tables["airport_pulls"], pulled_at)
    names = AirlineNameHistory(spark, f"{options.output}/airline_names")
    for newest in list_pull_times(tables["airline_pulls"])[-1:]:
        names.extend(tables["airline_pulls"], newest)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a streaming job's tables current from the files that land in a folder."""
    job_class, needed = _STREAMING_JOBS[options.name]
    if needed and not options.input:
        raise SystemExit(f"{options.name} needs --input for its {' and '.join(needed)}")
    tables = InputTables(spark, options.input) if needed else None
    lists = [
        tables.clean_airports if name == "airports" else tables[name] for name in needed
    ]
    arguments = [[feed] for feed in FEEDS] if job_class is LandedLineIngest else [lists]
    for job in (job_class(spark, options.output, *own) for own in arguments):
        if options.every:
            job.start(options.landing, options.max_files, processingTime=options.every)
        else:
            job.catch_up(options.landing, options.max_files)
    if options.every:
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "airtally", description="Spark jobs for air-traffic snapshots"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name the ready-made jobs.")
    folders = {
        "--input": "folder of the input tables",
        "--output": "folder of the tables to keep",
        "--store": "folder of the flight store",
        "--summary": "folder of the daily summary of expired dates",
        "--landing": "folder in which files arrive",
    }

    def command(action: Callable[[SparkSession, Options], None], *required: str):
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        arguments = commands.add_parser(name, help=purpose, description=purpose)
        arguments.set_defaults(action=action)
        for flag in required:
            arguments.add_argument(flag, required=True, help=folders[flag])
        arguments.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        return arguments

    run = command(_run, "--input", "--output")
    run.add_argument(
        "--landed", help="read this folder's JSON-lines files instead of the tables"
    )
    run.add_argument(
        "--run-id", help="repeat it after a failure to do only what is missing"
    )
    run.add_argument("--csv", help="also publish the answers as CSV in this folder")

    job = command(_job, "--input")
    job.add_argument("name", choices=all_jobs(), metavar="name")
    target = job.add_mutually_exclusive_group()
    target.add_argument("--parquet", help="save the result in this new folder")
    target.add_argument("--csv", help="save the result in this new folder")

    command(_load, "--input", "--store").add_argument(
        "--before",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="the first UTC date whose deliveries are incomplete; today by default",
    )
    command(_merge, "--input", "--store")
    compaction = command(_compact, "--store")
    compaction.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="leave earlier dates alone",
    )
    compaction.add_argument(
        "--keep-rows",
        action="store_true",
        help="only merge small files; suits the stores of run",
    )
    command(_expire, "--store", "--summary").add_argument(
        "--days",
        type=int,
        default=RETENTION_DAYS,
        help="how many dates to keep in detail",
    )
    command(_masters, "--input", "--output")

    stream = command(_stream, "--landing", "--output")
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument("--input", help=folders["--input"])
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument(
        "--max-files", type=int, help="most files to take into one batch"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with its error."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        print("\n".join(f"{name:32}{job.__doc__}" for name, job in all_jobs().items()))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    spark = build_session()
    try:
        options.action(spark, options)
    finally:
        release_scratch(spark)
