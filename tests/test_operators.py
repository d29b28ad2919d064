"""Test lookup joins, window operations and quantiles against naive implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airtally.operators.lookup import join_lookup, count_by
from airtally.operators.quantiles import exact_quantiles
from airtally.operators.sequences import SlicedOrder, assign_range_slices
from tests.builders import rows_of
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_counts_match_with_and_without_pre_aggregation(spark, how):
    codes_df = spark.createDataFrame(
        [(code,) for code in [*"aaabbc", None]], "code string"
    )
    lookup_rows = [("a", "x"), ("a", "x"), ("a", None), ("b", "x"), (None, "y")]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, label string")
    expected_df = (
        codes_df.join(lookup_df, codes_df.code == lookup_df.key, how)
        .groupBy("label")
        .count()
    )
    for source_df in (codes_df, count_by(codes_df, "code")):
        joined_df = join_lookup(
            source_df, lookup_df, {"code": "key"}, {"label": "label"}, how
        )
        assert rows_of(count_by(joined_df, "label")) == rows_of(expected_df)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["rare", None]
    values = [None, *range(-5, 30)]
    steps = rng.sample(range(2000), 300)
    rows = [
        (rng.choice(keys), step, rng.choice(values), rng.randint(-3, 9))
        for step in steps
    ]
    return spark.createDataFrame(rows, "key string, step int, value int, amount long")


@pytest.mark.parametrize("slicing", ["fixed", "even"])
def test_sliced_windows_match_unsliced_windows(series, slicing):
    if slicing == "fixed":
        df = series
        order = SlicedOrder(["key"], ["step"], F.expr("step DIV 40"))
    else:
        df, order = assign_range_slices(series, ["key"], ["step"])
    df = order.with_previous(df, "value")
    df = order.with_running_max(order.with_running_sum(df, "amount"), "value")
    unsliced_window = Window.partitionBy("key").orderBy("step")
    expected_df = series.select(
        "key",
        "step",
        F.lag("value").over(unsliced_window).alias("previous_value"),
        F.max("value").over(unsliced_window).alias("value"),
        F.sum("amount").over(unsliced_window).alias("amount"),
    )
    assert_same_rows(df.select(*expected_df.columns), expected_df)


def test_weighted_quantiles_match_quantiles_of_expanded_values(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aab"), rng.randint(0, 40) / 4, rng.randint(1, 50))
        for _ in range(99)
    ]
    rows += [(None, 1.0, 1), ("a", None, 1000)]
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "middle": 0.5,
        "high": 0.937,
        "greatest": 1.0,
    }
    weighted_df = spark.createDataFrame(rows, "key string, value double, weight long")
    result_rows = rows_of(exact_quantiles(weighted_df, ["key"], "value", probabilities))
    assert [row[0] for row in result_rows] == [None, "a", "b"]
    for key, row_count, *quantiles in result_rows:
        values = [
            v
            for k, v, weight in rows
            if k == key and v is not None
            for _ in range(weight)
        ]
        assert row_count == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
