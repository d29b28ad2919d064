"""Test collision-counting nearest neighbour search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm.neighbours import (
    CollisionIndex,
    SearchSettings,
    find_nearest_neighbours,
)
from tests.builders import rows_of
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(hits: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k of (query, rank, id, score) hits, also asserting scores and order."""
    recalls = []
    for query_id in {hit[0] for hit in hits}:
        ranks, ids, scores = zip(*sorted(hit[1:] for hit in hits if hit[0] == query_id))
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        assert ranks == tuple(range(1, k + 1))
        assert scores == pytest.approx(exact_scores[list(ids)], abs=1e-9)
        assert list(scores) == sorted(scores, reverse=True)
        recalls.append(
            len({*ids} & {*np.argsort(-exact_scores, kind="stable")[:k]}) / k
        )
    return np.mean(recalls)


@pytest.mark.parametrize("shape", ["sphere", "lengths", "crowds"])
def test_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6_000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "lengths":
        vectors *= rng.lognormal(0, 0.4, (6_000, 1))
        vectors[7] *= 1_000
    if shape == "crowds":
        vectors[:2_000] = vectors[0]
        vectors[2_000:4_000] = vectors[2_000] + 0.02 * vectors[2_000:4_000]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(6_000), "embedding": vectors.tolist()})
    )
    settings = SearchSettings(block_vectors=3_000, block_queries=50)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, settings
    )
    hits = rows_of(result_df)
    assert len(hits) == 1_200 and recall(hits, vectors, 10) >= 0.9


def test_candidates_are_a_small_fraction_of_the_block():
    vectors = np.random.default_rng(1).normal(size=(5_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidate_counts = (
        CollisionIndex(vectors, SearchSettings())
        .candidates(vectors[:100], 150)
        .sum(axis=1)
    )
    assert candidate_counts.min() >= 150 and candidate_counts.mean() < 500


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1e-200, 0.0]),
    ]
    rows += [
        (5, [9.0, 9.0, 9.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "score", "rank", "is_query"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 5"), 20
    )
    assert rows_of(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1e-200)]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, 3).isEmpty()
