"""Test the rewrite scope and idempotency of loads, merges, compaction and master tables."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from airtally.maintenance.loading import load_batches
from airtally.maintenance.masters import AirlineNameHistory, AirportMaster, FlightStates
from airtally.maintenance.retention import RetainedFlights
from airtally.maintenance.rewriting import compact, load_sightings, merge_flights
from airtally.maintenance.validation import ValidatedFlights
from airtally.operators.sightings import deduplicate_sightings
from airtally.plans.storage import merge_late_flights, retained_traffic
from airtally.schemas import FLIGHTS_SCHEMA
from airtally.sources.deliveries import split_by_landing_date, list_pull_times
from airtally.sources.snapshots import SnapshotStore
from airtally.sources.tables import InputTables
from tests.builders import at_minute, make_flight, make_df, rows_of, write_tables
from tests.comparison import assert_same_rows, list_data_files, run_reference_sql
from tests.disk import SHUFFLE_DIR_SETTINGS, disk_use
from tests.test_plans import setting

NOISE_BYTES = 512


def make_flights_df(spark, *rows):
    return make_df(spark, "flights", rows)


def test_load_skips_already_loaded_batches(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    batches = {
        "first": make_flights_df(spark, make_flight(1)),
        "second": make_flights_df(spark, make_flight(1)),
    }
    assert load_batches(store, {"first": batches["first"]}) == ["first"]
    assert load_batches(store, batches) == ["second"]
    stored_files = list_data_files(tmp_path)
    assert load_batches(store, batches) == []
    assert list_data_files(tmp_path) == stored_files
    assert store.read().count() == 2


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.add(
        make_flights_df(
            spark,
            make_flight(1),
            make_flight(2),
            make_flight(4, delay=500),
            make_flight(1, 60),
        )
    )
    unchanged_files = {
        path for path in list_data_files(tmp_path) if "heure=01" in path.parts
    }
    late_df = make_flights_df(
        spark,
        make_flight(1, delay=40, altitude=1),
        make_flight(1, delay=50, altitude=None),
        make_flight(2, delay=40),
        *[make_flight(3, delay=40)] * 2,
        make_flight(4, delay=40, altitude=1),
    )
    assert rows_of(merge_flights(store, late_df)) == [(at_minute(0), 1, 1, 2)]
    merged_rows = rows_of(store.read().filter("heure = '00'"), "flight_id", "altitude")
    assert merged_rows == [(1, None), (2, 30_000), (3, 30_000), (4, 30_000)]
    stored_files = list_data_files(tmp_path)
    assert unchanged_files < stored_files
    assert rows_of(merge_flights(store, late_df)) == [(at_minute(0), 0, 0, 4)]
    assert list_data_files(tmp_path) == stored_files


def test_load_and_merge_shuffle_stored_rows_once(spark, tmp_path):
    row_count, callsign_bytes = 50_000, 512
    hash_exprs = ", ".join(f"sha2(string(4 * id + {part}), 512)" for part in range(4))
    generated_df = spark.range(row_count).selectExpr(
        "id AS flight_id",
        "timestamp_seconds(id % 2 * 3600) AS pulled_at",
        "timestamp_seconds(id % 2 * 3600 + if(id < 500, 3600, 60)) AS landed_at",
        f"concat({hash_exprs}) AS callsign",
    )
    defaults_df = make_df(spark, "flights", [make_flight(0)]).drop(
        *generated_df.columns
    )
    generated_df.crossJoin(defaults_df).write.parquet(f"{tmp_path}/flights.parquet")
    with disk_use(spark, SHUFFLE_DIR_SETTINGS) as get_shuffle_bytes:
        merge_stats = rows_of(merge_late_flights(spark, str(tmp_path)))
        assert get_shuffle_bytes() < 1.5 * row_count * callsign_bytes
    assert [row[1:] for row in merge_stats] == [(24_750, 250, 0, 0, 25_000)] * 2


@pytest.mark.parametrize("step, passes", [(load_sightings, 2), (merge_flights, 1)])
def test_load_and_merge_limit_input_recomputation(spark, tmp_path, step, passes):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluation(row):
        evaluation_count.add(1)
        return row

    flights_df = make_flights_df(
        spark, *(make_flight(flight_id, 60 * flight_id) for flight_id in range(10))
    )
    store = SnapshotStore(spark, str(tmp_path))
    step(
        store,
        spark.createDataFrame(flights_df.rdd.map(count_evaluation), FLIGHTS_SCHEMA),
    )
    assert evaluation_count.value == 10 * passes
    assert_same_rows(store.read().select(*FLIGHTS_SCHEMA.names), flights_df)


@pytest.mark.parametrize("broadcasts", ["10m", "-1"], ids=["sifted", "all_compared"])
def test_merge_preserves_null_ids_and_unchanged_rows(spark, tmp_path, broadcasts):
    store = SnapshotStore(spark, str(tmp_path))
    load_sightings(store, make_flights_df(spark))
    unchanged_rows = [
        make_flight(None),
        make_flight(2, airline_icao=None),
        make_flight(3, 60, delay=99),
        make_flight(4, 60),
    ]
    load_sightings(
        store,
        make_flights_df(
            spark,
            *unchanged_rows,
            *unchanged_rows,
            make_flight(1, latitude=float("nan")),
        ),
    )
    unchanged_files = {
        path for path in list_data_files(tmp_path) if "heure=01" in path.parts
    }
    upserts = [
        make_flight(None, delay=40),
        make_flight(1, delay=40, latitude=float("nan")),
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcasts):
        assert rows_of(merge_flights(store, make_flights_df(spark))) == []
        stats_df = merge_flights(
            store,
            make_flights_df(
                spark, *upserts, *upserts, make_flight(3, 60, 40, altitude=1)
            ),
        )
    assert rows_of(stats_df) == [(at_minute(0), 1, 0, 1), (at_minute(60), 0, 0, 1)]
    assert_same_rows(
        store.read().select(*FLIGHTS_SCHEMA.names),
        make_flights_df(spark, *unchanged_rows, *upserts),
    )
    assert unchanged_files < list_data_files(tmp_path)


def test_upserted_row_replaces_all_stored_rows_with_same_key(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.add(
        make_flights_df(
            spark,
            *(make_flight(key, delay=delay) for key in (1, 2) for delay in (50, 70)),
        )
    )
    stats_df = merge_flights(
        store,
        make_flights_df(spark, make_flight(1, delay=60), make_flight(2, delay=40)),
    )
    assert rows_of(stats_df) == [(at_minute(0), 0, 0, 4)]
    stored_rows = rows_of(store.read(), "flight_id", "landed_at")
    assert stored_rows == [(1, at_minute(60)), (2, at_minute(50)), (2, at_minute(70))]


def test_repeated_merges_preserve_rows_and_bound_file_count(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for flight_id in range(6):
        merge_flights(store, make_flights_df(spark, make_flight(flight_id)))
        assert len(list_data_files(tmp_path)) <= 4
    assert rows_of(store.read(), "flight_id") == [
        (flight_id,) for flight_id in range(6)
    ]


def test_compaction_keeps_latest_records_in_one_file_and_is_idempotent(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    corrected_row = make_flight(1, delay=5, altitude=None)
    for row in (corrected_row, make_flight(1), make_flight(1), make_flight(1, 30)):
        store.add(make_flights_df(spark, row))
    assert rows_of(compact(store)) == [("2024-03-30", "00", 4, 1, 1)]
    expected_df = make_flights_df(spark, corrected_row, make_flight(1, 30))
    assert_same_rows(store.read().select(*expected_df.columns), expected_df)
    stored_files = list_data_files(tmp_path)
    assert len(stored_files) == 1
    assert rows_of(compact(store)) == [("2024-03-30", "00", 2, 0, 0)]
    assert list_data_files(tmp_path) == stored_files


def make_incompressible_flights_df(spark, row_count: int, flight_id: str, hour: str):
    """Build flights with synthetic callsigns of ``NOISE_BYTES`` that resist shuffle compression."""
    hash_exprs = ", ".join(f"sha2(string(4 * id + {part}), 512)" for part in range(4))
    generated_df = spark.range(row_count).selectExpr(
        f"{flight_id} AS flight_id",
        f"timestamp_seconds(({hour}) * 3600) AS pulled_at",
        "timestamp_seconds(86400 + id) AS landed_at",
        f"concat({hash_exprs}) AS callsign",
    )
    return generated_df.crossJoin(
        make_flights_df(spark, make_flight(0)).drop(*generated_df.columns)
    )


def test_compaction_shuffles_stored_rows_once(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.add(
        make_incompressible_flights_df(
            spark, 20_000, flight_id="id % 19000", hour="id % 2"
        )
    )
    with disk_use(spark, SHUFFLE_DIR_SETTINGS) as get_shuffle_bytes:
        assert [row[2:] for row in rows_of(compact(store))] == [(10_000, 0, 500)] * 2
        assert get_shuffle_bytes() < 1.5 * 20_000 * NOISE_BYTES
    assert store.read().count() == 19_000 and len(list_data_files(tmp_path)) == 2


def test_compaction_deduplicates_hot_key_before_shuffle(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.add(
        make_incompressible_flights_df(
            spark, 20_000, flight_id="least(id, 2000)", hour="int(id < 2000)"
        )
    )
    with disk_use(spark, SHUFFLE_DIR_SETTINGS) as get_shuffle_bytes:
        assert [row[2:] for row in rows_of(compact(store))] == [
            (18_000, 0, 17_999),
            (2_000, 0, 0),
        ]
        assert get_shuffle_bytes() < 0.2 * 20_000 * NOISE_BYTES
    assert store.read().count() == 2_001


def test_compaction_splits_only_large_partitions_into_even_files(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    flights_df = make_incompressible_flights_df(
        spark, 4_400, "id % 4000", hour="if(id % 4000 < 100, 1 + id % 4, 0)"
    )
    store.add(flights_df)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"):
        compact(store)
    assert_same_rows(
        store.read().select(*flights_df.columns), deduplicate_sightings(flights_df)
    )
    rows_per_file = rows_of(
        store.read().groupBy("heure", F.input_file_name()).count(), "heure", "count"
    )
    assert [hour for hour, _ in rows_per_file] == ["00"] * 5 + ["01", "02", "03", "04"]
    assert max(count for _, count in rows_per_file) < 1_000


def test_compaction_treats_null_ids_and_strings_as_values(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert rows_of(compact(store)) == []
    expected_rows = [
        make_flight(None, delay=5, airline_icao=None),
        make_flight(None, 30),
        make_flight(1, callsign=""),
    ]
    store.add(
        make_flights_df(spark, make_flight(None), *expected_rows, expected_rows[-1])
    )
    assert rows_of(compact(store)) == [("2024-03-30", "00", 5, 1, 1)]
    assert_same_rows(
        store.read().select(*FLIGHTS_SCHEMA.names),
        make_flights_df(spark, *expected_rows),
    )


@pytest.mark.parametrize(
    "rewrite",
    [
        compact,
        lambda store: merge_flights(
            store, make_flights_df(store.spark, make_flight(2))
        ),
    ],
    ids=["compact", "merge"],
)
def test_null_landed_at_raises_and_leaves_store_unchanged(spark, tmp_path, rewrite):
    store = SnapshotStore(spark, str(tmp_path))
    store.add(make_flights_df(spark, make_flight(1, landed_at=None)))
    stored_files = list_data_files(tmp_path)
    with pytest.raises(SparkRuntimeException, match="without landed_at"):
        rewrite(store)
    assert list_data_files(tmp_path) == stored_files


def test_retry_after_interrupted_expiry_counts_each_row_once(
    spark, tmp_path, monkeypatch
):
    retained = RetainedFlights(spark, f"{tmp_path}/store", f"{tmp_path}/summary")
    retained.store.add(
        make_flights_df(
            spark, make_flight(1, 5), make_flight(2, 1440), make_flight(3, 2880)
        )
    )
    unexpired_files = {
        file for file in list_data_files(tmp_path / "store") if "03-30" not in str(file)
    }
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(retained.summary, "replace", None)
        retained.expire()
    retained.store.add(make_flights_df(spark, make_flight(4, 0, delay=9000)))
    expired_dirs = retained.expire()
    assert rows_of(
        retained.daily_traffic(), "first_seen", "last_seen", "tier", "row_count"
    ) == [
        (at_minute(0), at_minute(5), "summary", 2),
        (at_minute(1440), at_minute(1440), "detail", 1),
        (at_minute(2880), at_minute(2880), "detail", 1),
    ]
    assert list_data_files(tmp_path / "store") == unexpired_files
    assert [directory.exists() for directory in expired_dirs] == [True, True]
    paths_before = set(tmp_path.rglob("*"))
    assert retained.expire() == [] and set(tmp_path.rglob("*")) == paths_before


def test_retention_job_deletes_expired_files_from_its_own_store(spark, tmp_path):
    traffic_df = retained_traffic(
        spark, write_tables(tmp_path, flights=[make_flight(1), make_flight(2, 2880)])
    )
    [unexpired_file] = [
        Path(file.removeprefix("file:"))
        for file in traffic_df.inputFiles()
        if "heure=" in file
    ]
    assert list(unexpired_file.parents[2].rglob("*.parquet")) == [unexpired_file]


def test_upsert_interrupted_after_recording_partition_move_creates_no_duplicates(
    spark, tmp_path, monkeypatch
):
    states = FlightStates(spark, str(tmp_path))
    states.upsert(make_flights_df(spark, make_flight(1, 0)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(states.table, "begin", None)
        states.upsert(make_flights_df(spark, make_flight(1, 9000)))
    for minute in (3000, 6000):
        states.upsert(make_flights_df(spark, make_flight(1, minute)))
    assert rows_of(states.read(), "first_seen", "last_seen") == [
        (at_minute(0), at_minute(6000))
    ]


def test_quarantined_rows_list_all_rejection_reasons(spark, tmp_path):
    validated = ValidatedFlights(spark, str(tmp_path))
    validated.add(
        make_flights_df(
            spark, make_flight(1), make_flight(2, route="N/A-BBB", airline_icao=None)
        )
    )
    assert_same_rows(validated.clean(), make_flights_df(spark, make_flight(1)))
    rejected_rows = rows_of(validated.quarantined(), "flight_id", "reasons")
    assert rejected_rows == [(2, ["bad_origin", "bad_airline"])]


@pytest.fixture
def awkward(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def test_flight_states_handle_replayed_and_out_of_order_batches(
    spark, awkward, awkward_dir, tmp_path
):
    states = FlightStates(spark, str(tmp_path))
    batches = list(split_by_landing_date(awkward["flights"]).values())
    for batch_df in [*reversed(batches), batches[1]]:
        states.upsert(batch_df)
    assert_same_rows(states.read(), run_reference_sql("flight_states", awkward_dir))


def test_airport_master_handles_replayed_and_out_of_order_pulls(
    spark, awkward, awkward_dir, tmp_path
):
    master = AirportMaster(spark, str(tmp_path))
    pull_times = list_pull_times(awkward["airport_pulls"])
    for pulled_at in [*reversed(pull_times), *pull_times]:
        master.upsert(awkward["airport_pulls"], pulled_at)
    assert_same_rows(master.read(), run_reference_sql("airport_master", awkward_dir))


def test_airline_name_history_extends_incrementally(
    spark, awkward, awkward_dir, tmp_path
):
    history = AirlineNameHistory(spark, str(tmp_path))
    pull_times = list_pull_times(awkward["airline_pulls"])
    for cutoff in [*pull_times, *pull_times]:
        history.extend(awkward["airline_pulls"], cutoff)
    assert_same_rows(
        history.read(), run_reference_sql("airline_name_history", awkward_dir)
    )
