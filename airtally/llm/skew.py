"""Joins for skewed data, where one key (a source, host or duplicate group) may have most rows.

Adaptive query execution splits a skewed key only when enabled, only above a compressed-size
threshold, and not if the next step would reuse the partitioning. These joins detect skew from row
counts instead.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.frames import hash_bucket, spare_name
from airtally.operators.lookup import fits_broadcast
from airtally.scratch import materialize, staged
from airtally.session import shuffle_partitions


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Inner or left join on ``join_keys`` and extra ``conditions``, avoiding hot-key stragglers.

    ``right_df`` is broadcast if its measured size allows. Otherwise the keys of ``left_df`` are
    counted for a ``salted_join``. The result has the columns of ``left_df``, followed by the
    non-key columns of ``right_df``.
    """
    if fits_broadcast(right_df):
        return _join(left_df, F.broadcast(right_df), join_keys, how, conditions)
    with staged(left_df.sparkSession, left_df.groupBy(*join_keys).count()) as counts:
        return salted_join(left_df, right_df, join_keys, counts, how, conditions)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    counts: DataFrame,
    how: str = "inner",
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Run a salted shuffle join, given a materialized row ``count`` for each key of ``left_df``.

    A key with more than one task's share of the rows gets one salt per share, and its ``right_df``
    rows are replicated for each salt. The salt is derived from the row's content, so it is
    deterministic across task retries. Null keys never match, and are salted like any other key.
    """
    hash_col, num_salts_col, salt_col = map(spare_name, ("digest", "parts", "salt"))
    hot_keys_df = F.broadcast(
        _find_hot_keys(counts, join_keys).toDF(hash_col, num_salts_col)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        annotated_df = df.withColumn(hash_col, F.xxhash64(*join_keys)).join(
            hot_keys_df, hash_col, "left"
        )
        return annotated_df.withColumn(salt_col, salt_expr).drop(
            hash_col, num_salts_col
        )

    salted_df = add_salt(left_df, hash_bucket(F.struct("*"), num_salts))
    replicated_df = add_salt(right_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join(
        salted_df, replicated_df.hint("merge"), [*join_keys, salt_col], how, conditions
    ).drop(salt_col)


def _find_hot_keys(counts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash and salt count. There are fewer hot keys than shuffle tasks."""
    total_rows = counts.agg(F.sum("count")).first()[0] or 1
    rows_per_task = ceil(total_rows / shuffle_partitions(counts.sparkSession))
    num_salts = F.ceil(F.sum("count") / rows_per_task).cast("int").alias("parts")
    hot_key_groups = counts.filter(F.col("count") > rows_per_task).groupBy(
        F.xxhash64(*join_keys).alias("digest")
    )
    return materialize(hot_key_groups.agg(num_salts))


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    conditions: Sequence[Column],
) -> DataFrame:
    right_key_names = {key: spare_name("key") for key in join_keys}
    key_conditions = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in right_key_names.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_key_names),
        [*key_conditions, *conditions],
        how,
    )
    return joined_df.drop(*right_key_names.values())
