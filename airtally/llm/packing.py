"""Pack document pieces into training sequences using hierarchical residual bin packing.

Best-fit decreasing wastes almost no space but is sequential, so items are hash-partitioned into
bounded groups and each task packs one group. Nearly full bins are final. Underfull bins from all
groups become the items of the next level, and this repeats until they fit in a single group.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.frames import spare_name
from airtally.llm.workers import ship_library
from airtally.scratch import materialize

# Stop once a level eliminates less than this fraction of its bins: the rest are unlikely to merge.
_MIN_SAVING_RATIO = 0.01


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    min_fill_ratio: float = 0.99,
    group_items: int = 50_000,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    No sequence exceeds ``capacity``, and pieces are never split. Each task packs about
    ``group_items`` items, and a bin is final once it reaches ``min_fill_ratio`` of the capacity.
    Only lengths are packed; the other columns are joined back, and existing ``sequence_id`` or
    ``offset`` columns are replaced. Duplicate rows are treated as separate pieces. Rows whose
    ``length`` is null or outside 1 to ``capacity`` get nulls.
    """
    ship_library(pieces.sparkSession)
    item_col = spare_name("item")
    # Materialize before use so the generated ids stay stable across task retries.
    with_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            item_col, F.monotonically_increasing_id()
        )
    )
    items = with_ids.select(F.col(item_col).alias("item"), F.col("length").cast("long"))
    items = items.filter(F.col("length").between(1, capacity))
    levels = _pack_levels(items, capacity, ceil(min_fill_ratio * capacity), group_items)

    placements = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        placements = level.join(
            placements.toDF("bin", "outer", "shift"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(outer, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return with_ids.join(
        placements.toDF(item_col, "sequence_id", "offset"), item_col, "left"
    ).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``ids``, ``doc_ids`` and ``offsets``.

    The ``ids`` are concatenated. Training needs the offsets to mask attention across documents.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("all")).select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.offset").alias("offsets"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, into the fullest bin that has room for it.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        free_size, bin_id = capacity, index
        if (best_fit := bisect_left(free_sizes, length)) < len(free_sizes):
            free_size = free_sizes[best_fit]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _pack_levels(
    items: DataFrame, capacity: int, min_fill: int, group_items: int
) -> list[DataFrame]:
    """Return a DataFrame per level of each ``item``'s ``bin``, ``offset`` and bin ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        fills = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {"item": ids, "bin": ids[bins], "offset": offsets, "fill": fills[bins]}
        )

    levels: list[DataFrame] = []
    count = items.count()
    while True:
        num_groups = max(ceil(count / group_items), 1)
        bucketed = items.withColumn(
            "group", F.pmod(F.xxhash64("item", F.lit(len(levels))), num_groups)
        )
        packed = bucketed.groupBy("group").applyInArrow(
            pack_group, "item long, bin long, offset long, fill long"
        )
        levels.append(materialize(packed))
        if num_groups == 1:
            return levels
        underfull = levels[-1].filter(
            (F.col("offset") == 0) & (F.col("fill") < min_fill)
        )
        items = underfull.selectExpr("bin AS item", "fill AS length")
        previous_count, count = count, items.count()
        if not 1 < count <= previous_count * (1 - _MIN_SAVING_RATIO):
            return levels
