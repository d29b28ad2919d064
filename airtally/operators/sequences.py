"""Window computations that stay parallel on skewed keys.

A plain window sends all rows of a key to one task. Here each key's rows are split into ordered
slices that are processed independently. Only one or two rows per slice are shuffled together to
propagate values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_day
from airtally.scratch import materialize


@dataclass(frozen=True)
class SlicedOrder:
    """A window partitioned by ``keys``, sorted by ``order`` and evaluated in slices.

    ``order`` must be unique within a key. ``slice_of`` must be non-null and non-decreasing in
    ``order``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_of: Column

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` with the preceding row's value; null in a key's first row."""

        def lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {f"previous_{name}": F.lag(name).over(window) for name in columns}

        slice_window = self._in_slice
        boundary_flags = {
            "_opens": F.lag("_slice").over(slice_window).isNull(),
            "_closes": F.lead("_slice").over(slice_window).isNull(),
        }
        sliced_df = df.withColumn("_slice", self.slice_of).withColumns(
            lag_columns(slice_window) | boundary_flags
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        slice_starts = (
            sliced_df.filter("_opens OR _closes")
            .withColumns(lag_columns(key_window))
            .filter("_opens")
        )
        return (
            sliced_df.filter("NOT _opens")
            .unionByName(slice_starts)
            .drop("_slice", *boundary_flags)
        )

    def with_running_sum(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the non-null ``columns`` with their running sums, including the current row."""
        return self._scan(
            df,
            columns,
            F.sum,
            lambda slice_sum, offset: slice_sum + F.zeroifnull(offset),
        )

    def with_running_max(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace ``columns`` with their running non-null maxima, including the current row."""
        return self._scan(df, columns, F.max, F.greatest)

    def _scan(
        self,
        df: DataFrame,
        columns: Sequence[str],
        aggregate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        # Use a struct as the join key so that the join is null-safe.
        sliced_df = df.withColumn(
            "_place", F.struct(*self.keys, self.slice_of.alias("_slice"))
        )
        preceding_slices = (
            Window.partitionBy(*(f"_place.{key}" for key in self.keys))
            .orderBy("_place._slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix = F.struct(
            *(aggregate(name).over(preceding_slices).alias(name) for name in columns)
        )
        slice_prefixes = (
            sliced_df.groupBy("_place")
            .agg(*(aggregate(name).alias(name) for name in columns))
            .select("_place", prefix.alias("_before"))
        )
        running_window = (
            Window.partitionBy("_place")
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_values = {
            name: combine(
                aggregate(name).over(running_window), F.col(f"_before.{name}")
            )
            for name in columns
        }
        return (
            sliced_df.join(slice_prefixes, "_place")
            .withColumns(running_values)
            .drop("_place", "_before")
        )


def order_by_snapshot(*keys: str) -> SlicedOrder:
    """Order by ``pulled_at``, sliced by UTC day. A slice has at most one row per snapshot."""
    return SlicedOrder(keys, ["pulled_at"], epoch_day("pulled_at"))


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, SlicedOrder]:
    """Return ``df`` with a ``slice`` column and its ordering, for data not sliceable by date.

    The slices are Spark's range partitions, so they are evenly sized whatever the distribution.
    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    return materialize(partitioned_df), SlicedOrder(keys, order_by, F.col("slice"))
