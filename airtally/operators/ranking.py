"""Top-N rows per group.

Spark plans these as a ``WindowGroupLimit`` on both sides of the shuffle: each task emits at most
``n`` rows per group, so a skewed group is never shuffled to one task in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank`` column.

    ``order_by`` must break all ties. A plain column name sorts by code point, nulls first.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1).drop("rank")
