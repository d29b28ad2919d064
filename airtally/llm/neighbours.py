"""Approximate maximum inner product search using collision-counting LSH.

Vectors are sorted along many one-dimensional random projections. In each sorted array, a window is
centred on the query's projection. Vectors that fall in enough windows become candidates and are
scored with the exact inner product. Windows widen until there are enough candidates, which avoids
rehashing at a larger radius (Huang et al., 2015).

Vectors and queries are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.
Each task indexes one vector block, probes it with one query block and emits only the top-k hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.frames import hash_bucket, deduplicate_by_key
from airtally.llm.workers import ship_library

# Measured in standard deviations of the projected offset of a vector at the search radius.
_WINDOW_HALF_WIDTH = 1.5
_COLLISION_PROBABILITY = erf(_WINDOW_HALF_WIDTH / sqrt(2))
_NUM_PAGES = 255
_PILOT_SAMPLE_SIZE = 256
_MIN_RADIUS = 1e-4
_QUERY_BATCH_SIZE = 32
# Vectors share an index only if their norms are within this ratio of each other.
_NORM_BAND_RATIO = 0.8

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the nearest neighbour search.

    More ``projections`` or candidates improve recall; the block sizes bound memory per task.
    In each block, windows widen by ``growth`` until a query has ``candidate_share`` of the vectors
    as candidates, and at least ``candidates_per_hit`` per requested neighbour.
    """

    projections: int = 192
    growth: float = 1.05
    candidate_share: float = 0.04
    candidates_per_hit: int = 8
    block_vectors: int = 8_192
    block_queries: int = 2_048
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id. The
    score is the exact inner product in double precision; ties go to the smaller id. Rows are
    dropped if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Only vectors of equal dimension are compared. Duplicate ids keep the vector that
    sorts first. Other columns are ignored, and an empty input returns no rows.
    """
    ship_library(vectors.sparkSession)
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    num_blocks = {
        "vector_block": max(ceil(vectors.count() / settings.block_vectors), 1),
        "query_block": max(ceil(queries.count() / settings.block_queries), 1),
    }

    def assign_tiles(rows: DataFrame, block_col: str, other_col: str) -> DataFrame:
        return rows.select(
            "*",
            F.size("embedding").alias("dimension"),
            F.lit(block_col == "query_block").alias("is_query"),
            hash_bucket("vec_id", num_blocks[block_col]).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_col] - 1))).alias(
                other_col
            ),
        )

    def search(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_tile(tile, k, settings), _HITS_SCHEMA)

    tiles = assign_tiles(vectors, *num_blocks).unionByName(
        assign_tiles(queries, *reversed(num_blocks))
    )
    hits = tiles.groupBy("dimension", *num_blocks).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class CollisionIndex:
    """An LSH index over the sorted projections of a block of vectors.

    An extra coordinate gives all vectors the same norm, so the nearest one has the largest inner
    product (Neyshabur and Srebro, 2015). Each sorted array is split into equal-sized pages, storing
    only each page's first value and each vector's page number. A window is a range of pages.
    """

    def __init__(self, vectors: np.ndarray, settings: SearchSettings):
        scaled = vectors / _compute_norms(vectors).max()
        padding = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        self._points = np.column_stack([scaled, padding]).astype(np.float32)
        self._directions = _directions(self._points.shape[1], settings)
        self._growth = settings.growth

        projected = self._directions @ self._points.T
        order = np.argsort(projected, axis=1)
        page_size = ceil(len(vectors) / _NUM_PAGES)
        self._page_starts = np.take_along_axis(projected, order[:, ::page_size], axis=1)
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(vectors)) // page_size, axis=1
        )

    def candidates(self, queries: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return a mask per query of at least ``min_candidates`` vectors with enough collisions."""
        unit = np.pad(
            queries / _compute_norms(queries)[:, None], ((0, 0), (0, 1))
        ).astype(np.float32)
        centres = self._directions @ unit.T
        radii = self._first_radii(unit, min_candidates)
        threshold = ceil(_COLLISION_PROBABILITY * len(self._directions))
        is_candidate = np.zeros((len(queries), len(self._points)), bool)
        active = np.arange(len(queries))
        growth = self._growth
        while len(active):
            first_pages, page_counts = self._windows(centres[:, active], radii[active])
            for start in range(0, len(active), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                collisions = self._collisions(
                    first_pages[:, batch], page_counts[:, batch]
                )
                is_candidate[active[batch]] = collisions >= threshold
            active = active[
                np.count_nonzero(is_candidate[active], axis=1) < min_candidates
            ]
            radii[active] *= growth
            # Grow faster each round, for queries in a dense cluster far from other neighbours.
            growth *= self._growth
        return is_candidate

    def _first_radii(self, unit_queries: np.ndarray, min_candidates: int) -> np.ndarray:
        """Estimate each query's initial search radius from its distances to a sample of vectors."""
        sample = self._points[:: ceil(len(self._points) / _PILOT_SAMPLE_SIZE)]
        cosines = np.quantile(
            unit_queries @ sample.T, 1 - min_candidates / len(self._points), axis=1
        )
        return np.sqrt(np.maximum(2 - 2 * cosines, _MIN_RADIUS**2))

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first page and page count, indexed by projection and query."""
        half_width = _WINDOW_HALF_WIDTH * radii
        pairs = list(zip(self._page_starts, centres))
        lows = np.array(
            [starts.searchsorted(centre - half_width) for starts, centre in pairs]
        )
        ends = np.array(
            [
                starts.searchsorted(centre + half_width, "right")
                for starts, centre in pairs
            ]
        )
        first_pages = np.maximum(lows - 1, 0)
        return first_pages.astype(np.uint8), (ends - first_pages).astype(np.uint8)

    def _collisions(
        self, first_pages: np.ndarray, page_counts: np.ndarray
    ) -> np.ndarray:
        """Count the windows that contain each vector, indexed by query and vector."""
        shape = first_pages.shape[1], len(self._points)
        total = np.zeros(shape, np.int32)
        page_offsets = np.empty(shape, np.uint8)
        windows = list(
            zip(self._pages, first_pages[:, :, None], page_counts[:, :, None])
        )
        # uint8 counters are fastest; flush them to the total before they can overflow.
        for start in range(0, len(windows), 255):
            subtotal = np.zeros(shape, np.uint8)
            for pages, first_page, page_count in windows[start : start + 255]:
                # Pages before the window wrap around to large unsigned values.
                np.subtract(pages, first_page, out=page_offsets)
                subtotal += (page_offsets < page_count).view(np.uint8)
            total += subtotal
        return total


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = rows.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_finite & is_nonzero
    )
    return deduplicate_by_key(valid, "vec_id", "embedding")


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, scaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _directions(dimension: int, settings: SearchSettings) -> np.ndarray:
    """Generate random projection directions in orthogonal sets.

    These give collision counts with lower variance than independent Gaussian directions.
    """
    rng = np.random.default_rng(settings.seed)
    set_size = min(dimension, settings.projections)
    samples = rng.normal(
        size=(ceil(settings.projections / set_size), dimension, set_size)
    )
    directions = np.concatenate([np.linalg.qr(sample).Q.T for sample in samples])
    return (directions[: settings.projections] * sqrt(dimension)).astype(np.float32)


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    values = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1)


def _find_candidates(
    vectors: np.ndarray, queries: np.ndarray, k: int, settings: SearchSettings
) -> np.ndarray:
    """Return a candidate mask per query, searching each band of similar norms separately.

    Low-norm vectors become hard to distinguish when indexed together with a high-norm vector.
    """
    log_norms = np.log(_compute_norms(vectors))
    bands = np.floor((log_norms - log_norms.max()) / np.log(_NORM_BAND_RATIO))
    is_candidate = np.ones((len(queries), len(vectors)), bool)
    for band in np.unique(bands):
        members = np.flatnonzero(bands == band)
        min_by_share = ceil(settings.candidate_share * len(members))
        min_candidates = max(settings.candidates_per_hit * k + 1, min_by_share)
        if min_candidates < len(members):
            index = CollisionIndex(vectors[members], settings)
            is_candidate[:, members] = index.candidates(queries, min_candidates)
    return is_candidate


def _search_tile(
    tile: pa.Table, k: int, settings: SearchSettings
) -> Iterator[pa.RecordBatch]:
    sides = tile.filter(pc.invert(tile["is_query"])), tile.filter(tile["is_query"])
    if not all(side.num_rows for side in sides):
        return
    (ids, vectors), (query_ids, queries) = map(_to_ids_and_matrix, sides)
    masks = _find_candidates(vectors, queries, k, settings)
    hits = []
    for query_id, query, mask in zip(query_ids, queries, masks):
        candidates = np.flatnonzero(mask & (ids != query_id))
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        hits.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    yield pa.record_batch(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )
