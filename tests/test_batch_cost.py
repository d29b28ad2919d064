"""Partition pruning tests: with a month of data stored, a batch reads only affected partitions."""

import re
from contextlib import contextmanager
from pathlib import Path

from airtally.maintenance.masters import FlightStates
from airtally.streaming.aggregates import AirlineLeaderboard
from airtally.streaming.timelines import AircraftSessions, DestinationChanges
from tests.builders import at_minute, make_flight, make_df, rows_of
from tests.comparison import list_data_files
from tests.test_streaming import ingest_batch

MINUTES_PER_DAY = 1440
NOW_MINUTE = 29 * MINUTES_PER_DAY + 720
# One flight per day at noon, with widely spaced IDs, plus flight 0, which stays parked all month.
MONTH_ROWS = [
    *(
        make_flight((day + 1) << 16, day * MINUTES_PER_DAY + 720, icao_24bit="00000D")
        for day in range(30)
    ),
    *(make_flight(0, minute) for minute in range(0, NOW_MINUTE, 60)),
]
BATCH_ROWS = [
    make_flight(0, NOW_MINUTE),
    make_flight(
        11 << 16, 10 * MINUTES_PER_DAY + 750, route="AAA-CCC", icao_24bit="00000D"
    ),
]
AFFECTED_PATH_PATTERN = (
    f"{at_minute(10 * MINUTES_PER_DAY):%F}|{at_minute(NOW_MINUTE):%F}|block=(0|11)/"
)


@contextmanager
def unrelated_files_ruined(*tables: Path):
    """Temporarily corrupt the files of unaffected dates and ID blocks so that reading them fails."""
    files = [table / file for table in tables for file in list_data_files(table)]
    original_contents = {
        file: file.read_bytes()
        for file in files
        if not re.search(AFFECTED_PATH_PATTERN, str(file))
    }
    assert len(original_contents) >= 28
    for file in original_contents:
        file.write_bytes(b"corrupted on purpose")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


def run_month_then_batch(job, tmp_path: Path):
    ingest_batch(job, tmp_path / "landing", *MONTH_ROWS)
    with unrelated_files_ruined(Path(job.folder)):
        ingest_batch(job, tmp_path / "landing", *BATCH_ROWS)
    assert not Path(job.folder, "progress", "state").exists()
    return job.result()


def test_flight_states_reads_only_affected_partitions(spark, tmp_path):
    states = FlightStates(spark, str(tmp_path))
    states.upsert(make_df(spark, "flights", MONTH_ROWS))
    with unrelated_files_ruined(tmp_path, tmp_path / "_index"):
        states.upsert(make_df(spark, "flights", BATCH_ROWS))
    last_seen = dict(rows_of(states.read(), "flight_id", "last_seen"))
    assert states.read().count() == 31
    assert (last_seen[0], last_seen[11 << 16]) == (
        at_minute(NOW_MINUTE),
        at_minute(10 * MINUTES_PER_DAY + 750),
    )


def test_destination_changes_reads_only_affected_partitions(spark, tmp_path):
    result = run_month_then_batch(
        DestinationChanges(spark, f"{tmp_path}/job"), tmp_path
    )
    assert rows_of(result, "flight_id", "new_destination") == [(11 << 16, "CCC")]


def test_aircraft_sessions_reads_only_affected_partitions(spark, tmp_path):
    result = run_month_then_batch(AircraftSessions(spark, f"{tmp_path}/job"), tmp_path)
    assert result.count() == 31
    assert rows_of(result.filter("snapshots > 1")) == [
        (
            "00000D",
            at_minute(10 * MINUTES_PER_DAY + 720),
            at_minute(10 * MINUTES_PER_DAY + 750),
            2,
            1,
        ),
        ("ABC123", at_minute(0), at_minute(NOW_MINUTE), NOW_MINUTE // 60 + 1, 1),
    ]


def test_airline_leaderboard_reads_only_affected_partitions(spark, tmp_path):
    job = AirlineLeaderboard(spark, f"{tmp_path}/job", make_df(spark, "airlines", []))
    counts = rows_of(run_month_then_batch(job, tmp_path), "active_flights")
    assert sum(count for [count] in counts) == len(MONTH_ROWS + BATCH_ROWS)
