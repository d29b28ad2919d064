"""Exact quantiles of weighted rows, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.lookup import WEIGHT, count_by
from airtally.operators.sequences import assign_range_slices


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``row_count`` and one quantile column per entry in ``probabilities``.

    Nulls in ``value_column`` are ignored. The quantile for probability p is interpolated linearly
    at position p * (n - 1) of the sorted values. A cumulative count determines which positions
    each distinct value covers.
    """
    keyed_df = df.filter(F.isnotnull(value_column)).withColumn(
        "_group", F.struct(*keys)
    )
    histogram, order = assign_range_slices(
        count_by(keyed_df, "_group", value_column), ["_group"], [value_column]
    )
    cumulative_df = order.with_running_sum(
        histogram.withColumn("_through", F.col(WEIGHT)), "_through"
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_column)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("row_count") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        cumulative_df.join(count_by(histogram, "_group", name="row_count"), "_group")
        .groupBy("_group", "row_count")
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
        .select("_group.*", "row_count", *probabilities)
    )
