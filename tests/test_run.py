"""Test the scheduled run end to end, from raw landing files to stored answers."""

import gzip
import logging
import shutil

import pytest
from pyspark.errors import AnalysisException

from airtally import run
from airtally.analytics.report import build_report
from airtally.maintenance import journal
from airtally.maintenance.rewriting import compact_small_files
from airtally.plans import markets, quality
from airtally.run import run_traffic
from airtally.sources.files import Location
from airtally.sources.snapshots import SnapshotStore
from tests.builders import (
    COUNTRIES,
    MALFORMED_LINES,
    at_minute,
    make_edge_case_tables,
    rows_of,
    write_tables,
)
from tests.comparison import assert_same_rows, list_data_files, run_reference_sql

# A synthetic JSON line from the flight feed.
FLIGHT_JSON_LINE = (
    b'{"airline_icao": "ONE", "origin_airport_iata": "A", "destination_airport_iata": "B",'
    b' "squawk": 7000}\n'
)
FIRST, SECOND = (int(at_minute(minute).timestamp()) for minute in (0, 30))


def test_run_on_raw_input_matches_reference_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    expected = run_reference_sql("published_answers", awkward_dir)
    assert_same_rows(
        build_report(run_traffic(spark, awkward_dir, str(tmp_path), "one")), expected
    )
    stored_files = list_data_files(tmp_path)
    assert_same_rows(
        build_report(run_traffic(spark, awkward_dir, str(tmp_path), "one")), expected
    )
    assert list_data_files(tmp_path) == stored_files
    assert spark.read.parquet(f"{tmp_path}/flights").count() == len(
        make_edge_case_tables()["flights"]
    )
    for feed in ("flights", "airports", "airlines"):
        assert spark.read.parquet(f"{tmp_path}/quarantine/{feed}").count() == len(
            MALFORMED_LINES
        )


def test_jobs_can_read_run_output_as_input_tables(spark, awkward_dir, tmp_path):
    for table in ("flight_lines", "list_lines", *COUNTRIES):
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path)
    run_traffic(spark, str(tmp_path), str(tmp_path))
    for job in (
        markets.continent_flows,
        markets.airline_daily_ranking,
        quality.unmatched_codes,
    ):
        assert_same_rows(
            job(spark, str(tmp_path)), run_reference_sql(job.__name__, awkward_dir)
        )
    changes_df = quality.airport_list_changes(spark, str(tmp_path))
    assert set(rows_of(changes_df, "pulled_at")) == {(at_minute(20),)}


@pytest.fixture
def schedule(spark, tmp_path):
    """Return a function that writes files to a shared landing directory and runs the pipeline."""
    tables_dir = write_tables(tmp_path / "tables", **COUNTRIES)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_files_and_run(run_id: str, files: dict[str, bytes]) -> dict:
        for name, content in files.items():
            (landing_dir / name).write_bytes(content)
        dir_kwargs = {"landed_dir": str(landing_dir), "csv_dir": f"{tmp_path}/out/csv"}
        return run_traffic(spark, tables_dir, f"{tmp_path}/out", run_id, **dir_kwargs)

    return write_files_and_run


def test_incremental_runs_ingest_each_file_once(spark, schedule, tmp_path):
    early_files = {f"airlines-{FIRST}.jsonl": b'{"Name": "One", "ICAO": "ONE"}'}
    schedule("early", early_files | {f"flights-{FIRST}.jsonl": FLIGHT_JSON_LINE})
    late_files = {
        f"flights-{SECOND}-[a].jsonl": FLIGHT_JSON_LINE,
        f"flights-{SECOND}-b.jsonl.gz": gzip.compress(FLIGHT_JSON_LINE * 2),
        f"flights-{SECOND}-c.jsonl.part": FLIGHT_JSON_LINE,
        f"flights-{FIRST}-cut.jsonl": FLIGHT_JSON_LINE[:9],
    }
    answers = schedule("late", late_files)
    assert rows_of(answers["top_airline"]) == [(at_minute(30), "One", "ONE", 3)]
    assert answers["longest_route"].isEmpty()

    paths_before = set(tmp_path.rglob("*"))
    assert rows_of(schedule("early", {})["top_airline"]) == [
        (at_minute(0), "One", "ONE", 1)
    ]
    assert schedule("idle", {})["top_airline"].isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before
    assert (
        spark.read.csv(f"{tmp_path}/out/csv/top_airline_name", header=True).count() == 2
    )


def test_next_run_recovers_failed_run_and_compaction_preserves_rows(
    spark, schedule, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(run, "six_answers", None)
        schedule("failing", {f"flights-{FIRST}-a.jsonl": FLIGHT_JSON_LINE})
    answers = schedule("next", {f"flights-{FIRST}-b.jsonl": FLIGHT_JSON_LINE})
    assert rows_of(answers["top_airline"], "active_flights") == [(2,)]
    assert rows_of(schedule("failing", {})["top_airline"], "active_flights") == [(1,)]

    store_dir = tmp_path / "out" / "flights"
    rows_before = spark.read.parquet(str(store_dir)).collect()
    assert (
        len(compact_small_files(SnapshotStore(spark, str(store_dir))))
        == len(list_data_files(store_dir))
        == 1
    )
    assert spark.read.parquet(str(store_dir)).collect() == rows_before
    assert [row.extra for row in rows_before] == [{"squawk": "7000"}] * 2


def test_journal_tracks_claimed_files_across_summaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "_ENTRIES_PER_SUMMARY", 3)
    run_journal = journal.RunJournal(Location(spark, str(tmp_path)))
    for run_index in range(8):
        landed_files = {"flights": [f"file-{i}" for i in range(run_index + 1)]}
        assert run_journal.claim(f"run-{run_index}", landed_files).files == {
            "flights": [f"file-{run_index}"]
        }
    assert run_journal.claim("idle", landed_files) is None
    assert run_journal.claim_of("run-2").files == {"flights": ["file-2"]}


def test_run_failure_is_logged_and_raised(spark, tmp_path, caplog):
    with caplog.at_level(logging.ERROR), pytest.raises(AnalysisException):
        run_traffic(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out", "doomed")
    assert "Run doomed failed" in caplog.text
