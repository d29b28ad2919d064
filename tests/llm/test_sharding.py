"""Test shard plans against a dynamic programming reference, plus slot assignment and file output."""

import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtally.llm.sharding import assign_shards, plan_shards, write_shards
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def least_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous partitions of ``sizes``."""
    prefix_sums = min_capacities = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        min_capacities = np.maximum(
            min_capacities[:, None], prefix_sums - prefix_sums[:, None]
        ).min(axis=0)
    return min_capacities[-1]


@pytest.mark.parametrize(
    ("shards", "fanout", "giant"),
    [(1, 16, 1), (7, 16, 1), (7, 16, 90_000), (40, 1_024, 90_000)],
)
def test_capacity_is_minimal_and_no_shard_is_empty(spark, shards, fanout, giant):
    rng = random.Random(shards + giant)
    keys = sorted(
        {-(2**63), 2**63 - 1, *(rng.getrandbits(64) - 2**63 for _ in range(500))}
    )
    sizes = [int(rng.lognormvariate(5, 1)) + 1 for _ in keys]
    sizes[200] = giant
    groups_df = spark.createDataFrame(pa.table({"key": keys, "size": sizes}))
    plan = plan_shards(groups_df, shards, fanout)
    shard_sizes = np.bincount(
        [bisect_right(plan.first_keys, key) for key in keys], sizes
    )
    assert shard_sizes.max() == plan.capacity == least_capacity(sizes, shards)
    assert len(shard_sizes) == shards and shard_sizes.all()


@pytest.mark.parametrize("giant", [0, 8, 9])
def test_oversized_group_at_either_end_leaves_no_shard_empty(spark, giant):
    sizes = [1_000 if key == giant else 1 for key in range(10)]
    plan = plan_shards(
        spark.createDataFrame(pa.table({"key": range(10), "size": sizes})), 6
    )
    assert plan.capacity == 1_000
    assert {bisect_right(plan.first_keys, key) for key in range(10)} == set(range(6))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    texts = (
        [generate_text(rng, rng.randrange(30)) for _ in range(400)]
        + ["copy"] * 200
        + EDGE_CASE_TEXTS
    )
    return [*enumerate(texts), (0, texts[0]), (None, generate_text(rng, 300))]


def test_slots_are_contiguous_and_duplicate_texts_are_adjacent(spark, rows):
    corpus_df = with_conflicting_columns(
        documents(spark, rows), "size", "key", "shard", "slot"
    )
    assignments = assign_shards(corpus_df, 5).collect()
    text_by_id = dict(rows)
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    slots_by_shard = defaultdict(list)
    positions_by_content = defaultdict(list)
    for row in assignments:
        content = (text_by_id[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        slots_by_shard[row.shard].append(row.slot)
        positions_by_content[content].append((row.shard, row.slot))
    assert sorted(slots_by_shard) == [0, 1, 2, 3, 4]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for positions in positions_by_content.values():
        shard, first_slot = min(positions)
        assert sorted(positions) == [
            (shard, first_slot + offset) for offset in range(len(positions))
        ]


def test_writes_shard_rows_in_slot_order(spark, rows, tmp_path):
    corpus_df = documents(spark, rows)
    write_shards(corpus_df, 3, f"{tmp_path}/shards")
    files = sorted((tmp_path / "shards").rglob("*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assignments = rows_of(assign_shards(corpus_df, 3), "shard", "slot", "doc_id")
    assert written_ids == [doc_id for *_, doc_id in assignments]


def test_uses_first_shards_when_fewer_groups_than_shards(spark):
    corpus_df = make_numbered_documents(spark, ["a", "b" * 2_000_000, "a"])
    assert {row.shard for row in assign_shards(corpus_df, 40).collect()} == {0, 1}
    assert assign_shards(make_numbered_documents(spark, []), 40).isEmpty()
