"""Partition documents into shards, minimizing the largest shard. Uses only built-in functions.

Identical texts form an atomic group. Groups are ordered by text hash, which also shuffles the
corpus. A binary search finds the minimum capacity at which a greedy pass over that order fits all
groups into the shards, and the split points are chosen within that capacity.

The search never collects all groups. It runs on a histogram of total size per hash range. Only the
ranges that contain a split point are refined further, with one aggregation per iteration.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.frames import spare_name
from airtally.scratch import materialize, staged

ROW_OVERHEAD_BYTES = 16

_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class ShardPlan:
    """The minimum shard ``capacity`` in bytes and the first key of every shard except shard 0."""

    capacity: int
    first_keys: Sequence[int]

    def shard(self, key: Column) -> Column:
        """Return the shard index for a group key."""
        return _bisect_right(self.first_keys, key)


def assign_shards(documents_df: DataFrame, num_shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    Size is the text's UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``; null text is treated as empty.
    Identical texts, including duplicate rows, get adjacent slots in the same shard, ordered by id
    with nulls first. Slots are consecutive from 0. If there are fewer groups than shards, the
    trailing shards are empty. Other columns are ignored.
    """
    checksum = F.crc32(_text_or_empty().cast("binary")).alias("text_crc32")
    sized_df = materialize(
        documents_df.select("doc_id", _row_size_bytes(), checksum, _shard_key())
    )
    plan = plan_shards(sized_df, num_shards)
    assigned_df = _with_shard_row_numbers(
        sized_df.withColumn("shard", plan.shard(F.col("key"))), ["key", "doc_id"]
    )
    return assigned_df.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    documents_df: DataFrame, num_shards: int, output_path: str
) -> ShardPlan:
    """Write rows as Parquet to ``<output_path>/shard=<n>``, laid out as in ``assign_shards``.

    Each shard is written by multiple tasks; reading its files in name order yields the rows in slot
    order. The output path must not exist. An existing ``shard`` column is overwritten.
    """
    plan = plan_shards(documents_df.select(_shard_key(), _row_size_bytes()), num_shards)
    key_col = spare_name("key")
    sharded_df = documents_df.withColumn(key_col, _shard_key()).withColumn(
        "shard", plan.shard(F.col(key_col))
    )
    sorted_df = sharded_df.repartitionByRange(key_col, "doc_id").sortWithinPartitions(
        "shard", key_col, "doc_id"
    )
    sorted_df.drop(key_col).write.partitionBy("shard").parquet(output_path)
    return plan


def plan_shards(df: DataFrame, num_shards: int, fanout: int = 1_024) -> ShardPlan:
    """Compute the minimax contiguous partition of rows with a long ``key`` and positive ``size``.

    The search may place a split point anywhere inside an unrefined range, so its capacity is a
    lower bound. Once every split point falls on a group boundary, that capacity is also feasible
    and therefore optimal. Each iteration collects at most ``fanout`` totals for each of three
    ranges per shard.
    """
    if num_shards < 1 or fanout < 2:
        raise ValueError(
            "There must be at least one shard, and a fanout of at least two"
        )
    with staged(
        df.sparkSession, df.groupBy("key").agg(F.sum("size").alias("size"))
    ) as groups_df:
        key_ranges = [
            _KeyRange(*row)
            for row in groups_df.agg(*_key_range_aggregates()).dropna().collect()
        ]
        while True:
            histogram = _KeyRangeHistogram(key_ranges)
            capacity = histogram.least_capacity(num_shards)
            split_points, probe_points = histogram.even_cuts(num_shards, capacity)
            if not histogram.unsplit_at(split_points):
                return ShardPlan(capacity, histogram.keys_after(split_points))
            coarse_ranges = histogram.unsplit_at([*split_points, *probe_points])
            key_ranges = sorted(
                {*key_ranges, *_split_key_ranges(groups_df, coarse_ranges, fanout)}
                - {*coarse_ranges}
            )


class _KeyRange(NamedTuple):
    """Total size and count of the groups with keys from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    size: int
    groups: int


class _KeyRangeHistogram:
    """Byte sizes of consecutive key ranges. A split point (cut) is a cumulative byte offset."""

    def __init__(self, key_ranges: Sequence[_KeyRange]):
        self._spans = key_ranges
        self._edges = [0, *accumulate(key_range.size for key_range in key_ranges)]
        self._total = self._edges[-1]
        singletons = (
            (r.size, offset)
            for r, offset in zip(key_ranges, self._edges)
            if r.groups == 1
        )
        self._largest_first = sorted(singletons, reverse=True)

    def least_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self._greedy_cuts(num_shards, capacity)[-1] == self._total

        return bisect_left(range(self._total), True, key=is_feasible)

    def even_cuts(self, num_shards: int, capacity: int) -> tuple[list[int], list[int]]:
        """Return balanced split points for a feasible capacity, and the offsets they depend on.

        With an oversized group, filling every shard to capacity would leave the trailing shards
        empty. Instead, each shard takes an equal share of the remaining bytes, plus any excess that
        the later shards cannot hold.
        """
        lower_bounds = [self._total]
        for _ in range(num_shards - 1):
            lower_bounds.append(self._around(lower_bounds[-1] - capacity)[1])
        split_points = [0]
        for remaining in range(num_shards, 1, -1):
            start = split_points[-1]
            target = start + self._even_share(start, remaining)
            below, above = self._around(target)
            nearest = (
                below if start < below and target - below <= above - target else above
            )
            split_points.append(
                min(
                    max(nearest, lower_bounds[remaining - 1]),
                    self._around(start + capacity)[0],
                )
            )
        return split_points[1:], [
            *lower_bounds,
            *self._greedy_cuts(num_shards, capacity),
        ]

    def unsplit_at(self, split_points: Sequence[int]) -> list[_KeyRange]:
        """Return the key ranges that strictly contain a split point."""
        indices = (bisect_right(self._edges, point) - 1 for point in split_points)
        return sorted(
            {
                self._spans[i]
                for i, point in zip(indices, split_points)
                if self._edges[i] < point
            }
        )

    def keys_after(self, split_points: Sequence[int]) -> list[int]:
        interior_points = (point for point in split_points if point < self._total)
        return [
            self._spans[bisect_left(self._edges, point)].first
            for point in interior_points
        ]

    def _even_share(self, start: int, num_shards: int) -> int:
        """Return the bytes per shard after ``start``, giving each oversized group its own shard."""
        remaining_bytes = self._total - start
        for size in (size for size, offset in self._largest_first if offset >= start):
            if size * num_shards <= remaining_bytes:
                break
            remaining_bytes = remaining_bytes - size
            num_shards = num_shards - 1
        return max(remaining_bytes // num_shards, 1)

    def _greedy_cuts(self, num_shards: int, capacity: int) -> list[int]:
        split_points = [0]
        for _ in range(num_shards):
            split_points.append(self._around(split_points[-1] + capacity)[0])
        return split_points

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest allowed split points at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self._total)
        index = bisect_right(self._edges, offset) - 1
        if self._edges[index] < offset and self._spans[index].groups == 1:
            return self._edges[index], self._edges[index + 1]
        return offset, offset


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _row_size_bytes() -> Column:
    return (F.octet_length(_text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )


def _shard_key() -> Column:
    return F.xxhash64(_text_or_empty()).alias("key")


def _key_range_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), F.count("*")]


def _split_key_ranges(
    groups_df: DataFrame, key_ranges: Sequence[_KeyRange], fanout: int
) -> list[_KeyRange]:
    """Split each range by its keys' high bits, or into single groups if at most ``fanout``."""

    def compute_shift(key_range: _KeyRange) -> int:
        if key_range.groups <= fanout:
            return 0
        return next(
            n
            for n in range(64)
            if (key_range.last >> n) - (key_range.first >> n) < fanout
        )

    last_keys = _long_array_literal([r.last for r in key_ranges])
    shifts = _long_array_literal([*map(compute_shift, key_ranges)])
    subranges_df = (
        groups_df.withColumn(
            "span", _bisect_right([r.first for r in key_ranges], F.col("key")) - 1
        )
        .filter(F.col("key") <= F.get(last_keys, "span"))
        .withColumn("shift", F.get(shifts, "span").cast("int"))
        .groupBy("span", F.expr("shiftright(key, shift)"))
        .agg(*_key_range_aggregates())
    )
    return [_KeyRange(*row[2:]) for row in subranges_df.collect()]


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def _bisect_right(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the sorted values that are less than or equal to ``key``, using binary search."""
    values = _long_array_literal(sorted_values)
    strides = _long_array_literal(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(values, count + stride - 1) <= key, count + stride
        ).otherwise(count)

    return F.aggregate(strides.cast("array<int>"), F.lit(0), advance)


def _with_shard_row_numbers(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Number the rows within each ``shard``, which must be non-decreasing in ``sort_cols`` order.

    A window partitioned by shard would send each shard, and each large group, to a single task.
    Instead, each task numbers its own range partition, and only the row counts are accumulated.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered_df = materialize(
        sorted_df.withColumn("number", F.monotonically_increasing_id())
    )
    numbered_df = numbered_df.withColumn(
        "task", F.shiftright("number", _ROW_NUMBER_BITS)
    )
    running_total = F.sum("rows").over(Window.partitionBy("shard").orderBy("task"))
    # Ranges are contiguous, so this has fewer rows than the task and shard counts combined.
    offsets_df = (
        numbered_df.groupBy("shard", "task")
        .agg(F.count("*").alias("rows"), F.min("number").alias("first"))
        .select(
            "shard",
            "task",
            (running_total - F.col("rows") - F.col("first")).alias("shift"),
        )
    )
    joined_df = numbered_df.join(F.broadcast(offsets_df), ["shard", "task"])
    return joined_df.withColumn("slot", F.col("number") + F.col("shift"))
