"""Tests for snapshot storage, scratch directories and CSV reports."""

import math
from contextlib import suppress
from itertools import count, cycle
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtally import scratch
from airtally.plans.answers import top_airline
from airtally.sources import lock
from airtally.sources.csv_answers import (
    publish_answers,
    read_answers,
    read_csv,
    write_csv,
)
from airtally.sources.deliveries import split_by_landing_date, split_by_arrival_period
from airtally.sources.files import Location
from airtally.sources.snapshots import (
    HOUR_PARTITION_COLUMNS,
    SnapshotStore,
    with_snapshot_time,
)
from tests.builders import (
    MICROSECOND_IN_MINUTES,
    EDGE_CASE_TEXTS,
    at_minute,
    make_edge_case_tables,
    make_flight,
    make_df,
    rows_of,
)
from tests.comparison import assert_same_rows, list_data_files


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def test_store_round_trips_appended_rows(spark, tmp_path):
    flights_df = make_df(spark, "flights", make_edge_case_tables()["flights"])
    store = SnapshotStore(spark, str(tmp_path))
    store.add(flights_df)
    assert_same_rows(store.read(), with_snapshot_time(flights_df))
    assert store.partitions()[0] == "situationdate=2024-03-30/heure=00"


def test_append_preserves_existing_files_and_is_idempotent_per_change_id(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    flights_df = make_df(spark, "flights", [make_flight(1)])
    store.add(flights_df)
    files_before = list_data_files(tmp_path)
    for change_id in (None, "named", "named"):
        store.add(flights_df, change_id)
    assert files_before < list_data_files(tmp_path)
    assert store.read().count() == 3
    with pytest.raises(ValueError, match="folder name"):
        store.add(flights_df, "../elsewhere")


def test_latest_snapshot_reads_only_latest_hour_partition(spark, tmp_path):
    rows = [
        make_flight(1, 0, delay=9000),
        make_flight(2, 600),
        make_flight(3, 610),
        make_flight(4, 610 - MICROSECOND_IN_MINUTES),
    ]
    store = SnapshotStore(spark, str(tmp_path))
    store.add(make_df(spark, "flights", rows))
    assert rows_of(store.latest(), "flight_id") == [(3,)]
    assert all("heure=10" in path for path in store.latest().inputFiles())


def test_partition_overwrite_is_atomic_and_idempotent_after_crash(
    spark, tmp_path, monkeypatch
):
    initial_df = make_df(
        spark, "flights", [make_flight(1, 0), make_flight(2, 60), make_flight(3, 1440)]
    )
    replacement_df = with_snapshot_time(
        make_df(
            spark,
            "flights",
            [make_flight(11, 0), make_flight(13, 1440), make_flight(14, 3000)],
        )
    )
    partitions = [
        "situationdate=2024-03-30/heure=00",
        "situationdate=2024-03-31/heure=00",
    ]
    ids_before = [(1,), (2,), (3,)]
    ids_after = [(2,), (11,), (13,), (14,)]
    original_move = Location.move_to

    def overwrite_with_injected_crash(store: SnapshotStore, crash_at_move: int) -> bool:
        move_counter = count()

        def move_or_crash(source: Location, target: Location) -> None:
            if next(move_counter) >= crash_at_move:
                raise SimulatedCrash
            original_move(source, target)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", move_or_crash)
            try:
                store.replace(partitions, replacement_df, "rewrite")
            except SimulatedCrash:
                return True
        return False

    for attempt in count():
        store = SnapshotStore(spark, f"{tmp_path}/{attempt}")
        store.add(initial_df)
        crashed = overwrite_with_injected_crash(store, attempt)
        assert rows_of(store.read(), "flight_id") in (ids_before, ids_after)
        store.replace(partitions, replacement_df, "rewrite")
        assert rows_of(store.read(), "flight_id") == ids_after
        if not crashed:
            break
    assert attempt > 4


def test_reads_during_overwrite_are_consistent_and_move_no_files(
    spark, tmp_path, monkeypatch
):
    store, reader = (SnapshotStore(spark, str(tmp_path)) for _ in range(2))
    store.add(
        make_df(
            spark,
            "flights",
            [make_flight(1, 0), make_flight(2, 60), make_flight(3, 1440)],
        )
    )
    replacement_df = make_df(
        spark,
        "flights",
        [make_flight(11, 0), make_flight(12, 60), make_flight(14, 3000)],
    )
    original_move = Location.move_to
    observed_states = []

    def read_and_move(source: Location, target: Location) -> None:
        paths_before = set(tmp_path.rglob("*"))
        flight_ids = [row[0] for row in rows_of(reader.read(), "flight_id")]
        observed_states.append(
            (
                flight_ids,
                reader.last_partitions(1)[0][14:24],
                reader.has_applied("rewrite"),
            )
        )
        assert set(tmp_path.rglob("*")) == paths_before
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", read_and_move)
    partitions = [
        "situationdate=2024-03-30/heure=00",
        "situationdate=2024-03-31/heure=00",
    ]
    store.replace(partitions, with_snapshot_time(replacement_df), "rewrite")
    assert (
        observed_states[0] == ([1, 2, 3], "2024-03-31", False)
        and len(observed_states) > 6
    )
    assert all(
        state == ([2, 11, 12, 14], "2024-04-01", True) for state in observed_states[1:]
    )


def test_lock_rejects_concurrent_writer_and_expires_when_stale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lock, "HEARTBEAT_SECONDS", 0.05)
    first_writer, second_writer = (
        SnapshotStore(spark, str(tmp_path)) for _ in range(2)
    )
    flights_df = make_df(spark, "flights", [make_flight(1)])
    with first_writer.writing(), pytest.raises(lock.ConcurrentWriteError):
        second_writer.add(flights_df)
    monkeypatch.setattr(lock, "LEASE_SECONDS", 0.2)
    (tmp_path / "_lock" / "writer").touch()
    second_writer.add(flights_df)
    assert first_writer.read().count() == 1


def test_externally_written_stores_require_only_snapshot_time_and_queried_columns(
    spark, tmp_path
):
    code_columns_ddl = "airline_icao string, origin_airport_iata string, destination_airport_iata string"
    tables = {
        "flights": spark.createDataFrame(
            [("ONE", "AAA", "BBB", 5)], f"{code_columns_ddl}, altitude long"
        ),
        "airlines": spark.createDataFrame([("One", "ONE")], "Name string, ICAO string"),
    }
    for name, df in tables.items():
        with_snapshot_time(df, F.lit(at_minute(0))).write.partitionBy(
            *HOUR_PARTITION_COLUMNS
        ).parquet(f"{tmp_path}/{name}")
    assert rows_of(top_airline(spark, str(tmp_path))) == [
        (at_minute(0), "One", "ONE", 1)
    ]


def test_splitting_into_batches_preserves_all_rows(spark):
    rows = [
        make_flight(1, 0, 0),
        make_flight(2, 0, 1440 - MICROSECOND_IN_MINUTES),
        make_flight(3, 0, 1440),
        make_flight(4, 0, 9000),
    ]
    flights_df = make_df(spark, "flights", rows)
    counts_by_date = {
        date: batch_df.count()
        for date, batch_df in split_by_landing_date(flights_df).items()
    }
    assert list(counts_by_date.items()) == [
        ("2024-03-30", 2),
        ("2024-03-31", 1),
        ("2024-04-05", 1),
    ]
    assert [
        batch_df.count() for batch_df in split_by_arrival_period(flights_df, 3).values()
    ] == [3, 0, 1]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [None, 0.1 + 0.2, 1e-300, math.pi]
    rows = [
        (at_minute(MICROSECOND_IN_MINUTES), text, numbers[i % 4], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    source_df = spark.createDataFrame(
        rows, "at timestamp, name string, value double, last string"
    )
    write_csv(source_df, str(tmp_path))
    assert rows_of(read_csv(spark, str(tmp_path), source_df.schema)) == rows_of(
        source_df
    )


def test_publish_overwrites_top_airline_and_appends_other_answers(spark, tmp_path):
    answer_df = spark.createDataFrame([("a",)], "name string")
    answers = {"top_airline": answer_df, "top_models": answer_df}
    for _ in range(2):
        publish_answers(spark, answers, str(tmp_path))
    published = read_answers(
        spark, dict.fromkeys(answers, answer_df.schema), str(tmp_path)
    )
    assert [df.count() for df in published.values()] == [1, 2]


@pytest.mark.parametrize(
    ("name", "kept"), [("top_airline", [2, 3]), ("top_models", [0, 1, 2, 3])]
)
def test_publish_is_idempotent_across_crashes(spark, tmp_path, monkeypatch, name, kept):
    first_answers, second_answers = (
        {name: spark.range(start, start + 2, 1, 2)} for start in (0, 2)
    )
    publish_answers(spark, first_answers, str(tmp_path), "first")
    original_move = Location.move_to
    move_succeeds = cycle([False, True])

    def move_or_crash(source: Location, target: Location) -> None:
        if source.exists() and not next(move_succeeds):
            raise SimulatedCrash
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_crash)
    for answers, publication_id in [(second_answers, "second")] * 10 + [
        (first_answers, "first")
    ]:
        with suppress(SimulatedCrash):
            publish_answers(spark, answers, str(tmp_path), publication_id)
    published_df = read_csv(spark, f"{tmp_path}/{name}", first_answers[name].schema)
    assert [row[0] for row in rows_of(published_df)] == kept


def test_staged_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    with scratch.staged(spark, spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert files and all(
            file.is_relative_to(checkpoint_dir) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "any"
        )
