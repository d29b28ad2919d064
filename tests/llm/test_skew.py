"""Test salted joins against regular joins, and operator results with broadcast joins disabled."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from airtally.concurrency import run_concurrently
from airtally.llm import queries
from airtally.llm.jaccard import similarity_classes
from airtally.llm.skew import skew_aware_join
from airtally.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.builders import rows_of
from tests.llm.corpus import make_numbered_documents, generate_text
from tests.llm.test_url_filter import judge
from tests.test_plans import setting


@pytest.fixture
def without_broadcasts(spark):
    with setting(spark, BROADCAST_LIMIT_SETTING, "-1"):
        yield


def make_skewed_join_inputs(spark):
    """Return a skewed DataFrame (1/3 key 0, 1/3 null) and a lookup table with two rows per key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    lookup_df = spark.range(2_000).selectExpr(
        "nullif(id DIV 2, 7) AS key", "id AS value"
    )
    return spark.range(6_000).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, without_broadcasts, how):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    condition = (F.col("id") + F.col("value")) % 5 > 1
    expected_df = skewed_df.join(
        lookup_df.toDF("listed", "value"), [F.expr("key = listed"), condition], how
    )
    result_df = skew_aware_join(skewed_df, lookup_df, ["key"], how, [condition])
    assert rows_of(result_df) == rows_of(expected_df.drop("listed"))


def test_hot_and_null_keys_are_spread_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined_df = skew_aware_join(*make_skewed_join_inputs(session), ["key"], "left")
    key_partitions = rows_of(
        joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
    )
    for hot_key in (0, None):
        partition_ids = [
            partition_id for key, partition_id in key_partitions if key == hot_key
        ]
        assert (
            max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
        )


def test_left_join_handles_empty_inputs(spark, without_broadcasts):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    assert skew_aware_join(skewed_df.limit(0), lookup_df, ["key"], "left").isEmpty()
    assert (
        skew_aware_join(skewed_df, lookup_df.limit(0), ["key"], "left").count()
        == skewed_df.count()
    )


def test_operators_return_same_rows_without_broadcasts(spark, small_dir):
    rng = random.Random(0)
    shared_text = generate_text(rng, 120)
    texts = (
        [shared_text] * 20
        + [
            f"{shared_text} {generate_text(rng, num_words)}"
            for num_words in range(1, 60, 3)
        ]
        + [None]
    )
    # Synthetic URLs: the mirror is a hot key, and every second short link points to it.
    urls = [f"http://short.test/{n}" for n in range(10)] + [
        "http://mirror.test/",
        None,
    ] * 20
    links = [
        (url, "http://mirror.test/") for url in [*urls[:10:2], "http://bad.test/x"]
    ]
    corpus_df = make_numbered_documents(spark, texts)
    jobs = [
        partial(similarity_classes, corpus_df, count_links=False, block_shingles=2_000),
        partial(judge, spark, list(enumerate(urls)), links),
        partial(queries.quality_verdicts, spark, small_dir),
    ]

    def run_jobs() -> list[list[tuple]]:
        return [*map(rows_of, run_concurrently(spark, jobs))]

    expected = run_jobs()
    with setting(spark, BROADCAST_LIMIT_SETTING, "-1"):
        assert run_jobs() == expected
