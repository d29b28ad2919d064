"""Test that streaming jobs match batch results despite out-of-order data, failures and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtally.concurrency import run_concurrently
from airtally.sources.tables import InputTables
from airtally.streaming.aggregates import (
    AirlineLeaderboard,
    RegionalCounts,
    SlidingDistance,
)
from airtally.streaming.answers import LiveAnswers
from airtally.streaming.ingest import DistinctReports, LandedLineIngest, SnapshotIngest
from airtally.streaming.job import StreamJob
from airtally.streaming.timelines import AircraftSessions, DestinationChanges
from tests.builders import (
    MICROSECOND_IN_MINUTES,
    make_arrow_table,
    at_minute,
    make_edge_case_tables,
    make_flight,
    make_df,
    rows_of,
)
from tests.comparison import (
    query_duckdb,
    assert_same_rows,
    list_data_files,
    run_reference_sql,
)

STREAM_JOB_FACTORIES = {
    "streamed_store": lambda spark, job_dir, _: SnapshotIngest(spark, job_dir),
    "distinct_reports": lambda spark, job_dir, _: DistinctReports(spark, job_dir),
    "aircraft_sessions": lambda spark, job_dir, _: AircraftSessions(spark, job_dir),
    "destination_changes": lambda spark, job_dir, _: DestinationChanges(spark, job_dir),
    "airline_leaderboard": lambda spark, job_dir, tables: AirlineLeaderboard(
        spark, job_dir, tables["airlines"]
    ),
    "live_answers": lambda spark, job_dir, tables: LiveAnswers(
        spark, job_dir, tables["airlines"], tables.clean_airports
    ),
    "sliding_distance": lambda spark, job_dir, tables: SlidingDistance(
        spark, job_dir, tables.clean_airports
    ),
    "hourly_regional_counts": lambda spark, job_dir, tables: RegionalCounts(
        spark, job_dir, tables["airlines"], tables.clean_airports
    ),
}


def ingest_batch(job: StreamJob, landing_dir: Path, *rows: dict) -> None:
    landing_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table("flights", rows), landing_dir / file_name)
    job.catch_up(str(landing_dir))


def inject_failure_after_batch(job: StreamJob) -> StreamJob:
    original_apply = job.apply

    def apply_and_fail(batch_df, change_id):
        original_apply(batch_df, change_id)
        raise RuntimeError("stopped before the progress was saved")

    job.apply = apply_and_fail
    return job


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory) -> dict[str, StreamJob]:
    """Run every job on out-of-order batches, failing and replaying the second batch once."""
    rows = make_edge_case_tables()["flights"]
    random.Random(1).shuffle(rows)

    def run_job(name: str, base_dir: Path) -> StreamJob:
        create_job = partial(
            STREAM_JOB_FACTORIES[name],
            spark,
            f"{base_dir}/job",
            InputTables(spark, awkward_dir),
        )
        ingest_batch(create_job(), base_dir / "landing", *rows[0::3])
        with pytest.raises(StreamingQueryException, match="stopped before"):
            ingest_batch(
                inject_failure_after_batch(create_job()),
                base_dir / "landing",
                *rows[1::3],
            )
        ingest_batch(create_job(), base_dir / "landing", *rows[2::3])
        ingest_batch(create_job(), base_dir / "landing")
        return create_job()

    tasks = [
        partial(run_job, name, tmp_path_factory.mktemp(name))
        for name in STREAM_JOB_FACTORIES
    ]
    return dict(zip(STREAM_JOB_FACTORIES, run_concurrently(spark, tasks)))


@pytest.mark.parametrize("name", STREAM_JOB_FACTORIES)
def test_final_result_matches_batch_sql(finished, awkward_dir, name):
    assert_same_rows(finished[name].result(), run_reference_sql(name, awkward_dir))


@pytest.mark.parametrize("name", STREAM_JOB_FACTORIES)
def test_restart_without_new_files_writes_nothing(finished, name):
    job_dir = Path(finished[name].folder)
    files_before = list_data_files(job_dir)
    finished[name].catch_up(f"{job_dir.parent}/landing")
    assert list_data_files(job_dir) == files_before


def test_all_rows_past_allowed_lateness_are_quarantined(finished, awkward_dir):
    late_rows_sql = (
        "SELECT flight_id FROM feed WHERE landed_at > pulled_at + INTERVAL 2 HOURS"
    )
    late_df = finished["hourly_regional_counts"].overdue.read()
    assert rows_of(late_df, "flight_id") == sorted(
        query_duckdb(awkward_dir, late_rows_sql)
    )


def test_late_row_updates_its_snapshot_regardless_of_delay(spark, tmp_path):
    job = AirlineLeaderboard(spark, f"{tmp_path}/job", make_df(spark, "airlines", []))
    minutes_per_year = 525_600
    for flight_id in (1, 2):
        ingest_batch(
            job,
            tmp_path / "landing",
            make_flight(flight_id),
            make_flight(flight_id, minutes_per_year),
        )
    assert rows_of(job.result(), "pulled_at", "active_flights") == [
        (at_minute(0), 2),
        (at_minute(minutes_per_year), 2),
    ]


def test_running_stream_processes_one_new_file_per_micro_batch(spark, tmp_path):
    job = SnapshotIngest(spark, f"{tmp_path}/job")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = job.start(str(landing_dir), max_files=1, processingTime="200 milliseconds")
    try:
        for flight_id in (1, 2):
            pq.write_table(
                make_arrow_table("flights", [make_flight(flight_id)]),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(landing_dir / f"{flight_id}.parquet")
        # Wait twice: the first call may return after a poll that started before the files arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result(), "flight_id") == [(1,), (2,)]
    assert job.store.applied_changes() == ["batch-0", "batch-1"]


def test_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    job = SnapshotIngest(spark, f"{tmp_path}/job")
    job.store.add(make_df(spark, "flights", [make_flight(1)]), "batch-0")
    with pytest.raises(FileExistsError, match="no saved progress"):
        ingest_batch(job, tmp_path / "landing", make_flight(2))


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = AircraftSessions(spark, f"{tmp_path}/job")
    ingest_batch(
        job,
        tmp_path / "landing",
        make_flight(1, 1350),
        make_flight(2, 1530),
        make_flight(2, 1620 + MICROSECOND_IN_MINUTES),
    )
    assert job.result().count() == 3
    ingest_batch(job, tmp_path / "landing", make_flight(1, 1440))
    assert rows_of(job.result()) == [
        ("ABC123", at_minute(1350), at_minute(1530), 3, 2),
        (
            "ABC123",
            at_minute(1620 + MICROSECOND_IN_MINUTES),
            at_minute(1620 + MICROSECOND_IN_MINUTES),
            1,
            1,
        ),
    ]


def test_late_rows_update_and_retract_destination_change(spark, tmp_path):
    job = DestinationChanges(spark, f"{tmp_path}/job")
    ingest_batch(
        job,
        tmp_path / "landing",
        make_flight(1, 0),
        make_flight(1, 1500, route="AAA-CCC"),
    )
    ingest_batch(job, tmp_path / "landing", make_flight(1, 30, route="AAA-CCC"))
    assert rows_of(job.result()) == [(1, at_minute(30), at_minute(0), "BBB", "CCC")]
    ingest_batch(
        job,
        tmp_path / "landing",
        make_flight(1, 30, 9),
        make_flight(1, 1500, 9, route="AAA-N/A"),
    )
    assert job.result().isEmpty()


def test_jsonl_files_are_ingested_exactly_once(spark, tmp_path):
    job = LandedLineIngest(spark, f"{tmp_path}/out")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for flight_id in (1, 2):
        # The second line is intentionally truncated.
        (landing_dir / f"flights-{flight_id}.jsonl").write_text(
            f'{{"flight_id": {flight_id}}}\n{{"fli'
        )
        job.catch_up(str(landing_dir))
    assert rows_of(job.result(), "flight_id") == [(1,), (2,)]
    assert job.archive.quarantine.read().count() == 2
