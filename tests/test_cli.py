"""Tests for the CLI commands, run on the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from airtally import cli
from tests.builders import (
    make_arrow_table,
    at_minute,
    make_flight,
    rows_of,
    write_tables,
)


@pytest.fixture
def airtally(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        flights=[make_flight(1), make_flight(1), make_flight(2, 1500)],
        airlines=[("One", None, "ONE")],
        airline_pulls=[(at_minute(0), "One", None, "ONE")],
        airport_pulls=[(at_minute(0), "Aport", "AAA", "I1")],
    )


def test_list_prints_job_names(airtally, capsys):
    airtally("list")
    assert "top_airline " in capsys.readouterr().out


def test_run_prints_and_exports_results(airtally, awkward_dir, tmp_path, capsys):
    airtally(f"run --input {awkward_dir} --output {tmp_path}/out --csv {tmp_path}/csv")
    assert "avg_distance" in capsys.readouterr().out
    assert len(list((tmp_path / "csv").iterdir())) == 6


def test_job_writes_result_to_parquet(airtally, spark, tables, tmp_path):
    airtally(f"job top_airline --input {tables} --parquet {tmp_path}/result")
    saved_rows = rows_of(
        spark.read.parquet(f"{tmp_path}/result"), "name", "active_flights"
    )
    assert saved_rows == [("One", 1), ("One", 2)]


def test_load_compact_and_merge_update_store(airtally, spark, tables, tmp_path):
    def run_and_read_flight_ids(command: str) -> list[int]:
        airtally(f"{command} --store {tmp_path}/store")
        return sorted(
            row.flight_id for row in spark.read.parquet(f"{tmp_path}/store").collect()
        )

    assert run_and_read_flight_ids(f"load --input {tables} --before 2024-03-31") == [
        1,
        1,
    ]
    assert run_and_read_flight_ids("compact --since 2024-03-31") == [1, 1]
    assert run_and_read_flight_ids("compact") == [1]
    assert run_and_read_flight_ids(f"merge --input {tables}") == [1, 2]


def test_masters_writes_three_tables(airtally, spark, tables, tmp_path):
    airtally(f"masters --input {tables} --output {tmp_path}")
    table_names = ("flight_states", "airport_master", "airline_names")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in table_names
    ] == [2, 1, 1]


def test_stream_requires_lookup_tables_and_processes_backlog(
    airtally, spark, tables, tmp_path
):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("flights", [make_flight(1)]),
        tmp_path / "landing" / "first.parquet",
    )
    command = f"stream airline_leaderboard --landing {tmp_path}/landing --output {tmp_path}/out"
    with pytest.raises(SystemExit, match="needs --input"):
        airtally(command)
    airtally(f"{command} --input {tables}")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out/leaderboard"), "airline_name"
    ) == [("One",)]
