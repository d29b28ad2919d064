"""DataFrame helpers shared by several operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spare_name(purpose: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"{purpose}_{uuid4().hex[:12]}"


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Return a bucket index in [0, ``num_buckets``), evenly distributed over distinct keys."""
    return F.pmod(F.xxhash64(key), num_buckets).cast("int")


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` value (nulls last) for each non-null ``key``.

    Keys are usually already unique, in which case only the key column is shuffled, not full rows.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    rank_col = spare_name("rank")
    key_window = Window.partitionBy(key).orderBy(F.asc_nulls_last(order_by))
    ranked_df = df.withColumn(rank_col, F.row_number().over(key_window))
    return ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)
