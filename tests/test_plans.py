"""The shape of the physical plans: what is read, what is broadcast and what is shuffled."""

import re
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.sql import functions as F

from airtally.analytics.airlines import find_airline_pairs_by_route
from airtally.concurrency import run_concurrently
from airtally.operators.enrich import with_airline
from airtally.operators.lookup import BROADCAST_LIMIT_SETTING, fits_broadcast
from airtally.operators.sightings import deduplicate_sightings
from airtally.plans import answers, preparation
from airtally.scratch import materialize
from airtally.sources.landed import FLIGHT_FEED
from airtally.sources.tables import InputTables
from tests.builders import write_tables
from tests.comparison import assert_same_rows, get_physical_plan, run_reference_sql

QUESTIONS = [
    answers.top_airline,
    answers.regional_leader,
    answers.longest_route,
    answers.average_distance,
    answers.top_airline_name,
    answers.top_manufacturer,
    answers.top_models,
    answers.top_models_by_airline_country,
]
ENRICHMENTS = [
    preparation.flights_with_distance,
    preparation.flights_with_route_and_airline,
    preparation.route_progress,
]


@contextmanager
def setting(spark, name: str, value: str):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", QUESTIONS)
def test_questions_scan_few_columns_once_and_broadcast_their_lists(
    spark, small_dir, job
):
    plan = get_physical_plan(job(spark, small_dir))
    [scan] = [line for line in plan.splitlines() if "/flights.parquet" in line]
    assert "Not(EqualTo(airline_icao,N/A))" in scan
    assert re.search("ReadSchema: (.*)", scan)[1].count(":") <= 5
    assert "SortMergeJoin" not in plan and "partial_" in plan


@pytest.mark.parametrize("job", ENRICHMENTS)
def test_enrichment_shuffles_nothing(spark, small_dir, job):
    assert "Exchange hashpartitioning" not in get_physical_plan(job(spark, small_dir))


@pytest.mark.parametrize("columns", [["altitude"], ["callsign"]])
def test_copies_collapse_before_the_shuffle(spark, small_dir, columns):
    plan = get_physical_plan(
        deduplicate_sightings(InputTables(spark, small_dir)["flights"], columns)
    )
    _, before_the_shuffle = plan.split("Exchange")
    assert "partial" in before_the_shuffle.lower()


def test_parsing_uses_all_cores_in_methods_that_the_jvm_will_compile(
    spark, small_dir, capsys
):
    parsed = FLIGHT_FEED.parse(InputTables(spark, small_dir)["flight_lines"])
    parsed.collect()
    parsed.explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, sizes)) < 8000
    assert re.search(
        r"(?s)Generate .*Exchange hashpartitioning\(line_id", get_physical_plan(parsed)
    )


def test_results_are_the_same_without_broadcasts(spark, awkward_dir):
    def check(job):
        result = job(spark, awkward_dir)
        assert_same_rows(result, run_reference_sql(job.__name__, awkward_dir))
        assert "Broadcast" not in get_physical_plan(result)

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        run_concurrently(
            spark, [partial(check, job) for job in QUESTIONS + ENRICHMENTS]
        )


def test_a_list_that_compresses_well_is_judged_by_its_decoded_size(spark, tmp_path):
    folder = write_tables(tmp_path, airlines=[("long name " * 100, None, "ONE")] * 1000)
    assert (tmp_path / "airlines.parquet").stat().st_size < 10_000
    for limit, fits in [("100000", False), ("2000000", True)]:
        with setting(spark, BROADCAST_LIMIT_SETTING, limit):
            assert fits_broadcast(InputTables(spark, folder)["airlines"]) == fits


def test_a_huge_list_in_a_tiny_file_is_not_broadcast_under_the_default_limit(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path, airlines=[("long name " * 10_000, None, "ONE")] * 800
    )
    assert (tmp_path / "airlines.parquet").stat().st_size < 100_000
    tables = InputTables(spark, folder)
    plan = get_physical_plan(with_airline(tables["flights"], tables["airlines"]))
    assert "Broadcast" not in plan


def test_the_airlines_of_one_route_are_paired_by_several_tasks(spark):
    served = spark.range(2_000, numPartitions=1).selectExpr(
        "string(id) AS airline_icao", "'A' AS airport_a", "'B' AS airport_b"
    )
    pairs = find_airline_pairs_by_route(materialize(served), block_size=64)
    by_task = [
        row[1] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(by_task) == 2_000 * 1_999 // 2 and max(by_task) < sum(by_task) / 3
    assert re.search(r"Exchange hashpartitioning\([^)]*block", get_physical_plan(pairs))
