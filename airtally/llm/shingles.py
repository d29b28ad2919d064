"""Word shingle sets, and a cheap prefix filter for finding near-duplicate candidates.

Each shingle is identified by a 64-bit hash, and each set by a 128-bit fingerprint.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.llm.words import (
    GOLDEN_RATIO,
    find_run_starts,
    mix64,
    sorted_unique,
    hash_whitespace_tokens,
)
from airtally.llm.workers import configure_text_workers, iter_text_slices
from airtally.scratch import materialize, staged

FINGERPRINT_COLUMNS = ["set_key", "set_check"]

# Prefixes are extended by the set size divided by this value; required matches grow accordingly.
_PREFIX_EXTENSION = 10
_TEXT_BYTES_PER_BUCKET = 32 << 20
# Replaces the set keys of a shingle that a single task has already seen in multiple sets.
_MULTIPLE_SETS_SENTINEL = 0

_PACKED_DTYPES = {"grams": "<u4", "holders": "<i8", "counts": "<i8"}
_SUMMARY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "size", *FINGERPRINT_COLUMNS, "needed", "shared", "bucket"],
            pa.int64(),
        ),
        **dict.fromkeys(["grams", "holders"], pa.binary()),
    }
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if their ``width``-word shingle sets meet this Jaccard ``threshold``."""

    threshold: float = 0.8
    width: int = 5

    def __post_init__(self):
        if not 0 < self.ratio <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and the width be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10_000)


class PrefilterResult(NamedTuple):
    """Prefilter output. Both DataFrames include the set's fingerprint and ``size``.

    ``documents`` has one row per ``doc_id``. ``sets`` has one row per distinct non-empty set, with
    its minimum document id as ``id``, its document count as ``copies``, and the candidate flag
    ``may_link``.
    """

    documents: DataFrame
    sets: DataFrame


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``width`` is padded to a single shingle.
    """
    words = hash_whitespace_tokens(texts.fill_null(""))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    word_hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    ends = np.cumsum(words.counts + padding).tolist()
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = (
            shingles * GOLDEN_RATIO + word_hashes[offset : offset + len(shingles)]
        )
    shingles = mix64(shingles)
    spans = zip([0, *ends], ends)
    return [
        sorted_unique(shingles[start : max(end - width + 1, start)])
        for start, end in spans
    ]


def build_shingle_postings(texts_df: DataFrame, width: int) -> DataFrame:
    """Return one (``id``, ``gram``) row per distinct shingle in each document."""
    configure_text_workers(texts_df.sparkSession)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets in _iter_shingle_sets(batches, width):
            posting_ids = np.repeat(
                doc_ids, [len(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {"id": posting_ids, "gram": np.concatenate(shingle_sets).view(np.int64)}
            )

    return texts_df.mapInArrow(emit_postings, "id long, gram long")


def prefilter_candidates(
    texts_df: DataFrame, similarity: SimilaritySettings
) -> PrefilterResult:
    """Deduplicate shingle sets and rule out those that overlap too little with all others combined.

    When sorted by hash, two similar sets share many of their leading shingles. Only these prefixes
    are shuffled, packed into buckets, to count how many of each set's prefix shingles occur in
    another. A shingle is sent once per slice of texts, regardless of its frequency. Counts may be
    overestimated but never underestimated, so there are no false negatives. ``texts_df`` must have
    unique ids.
    """
    spark = texts_df.sparkSession
    configure_text_workers(spark)
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_buckets = ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingle_sets in _iter_shingle_sets(batches, similarity.width):
            yield from _iter_summary_batches(
                doc_ids, shingle_sets, similarity.ratio, num_buckets
            )

    def count_shared(bucket: pa.Table) -> pa.Table:
        return _count_shared(bucket, num_buckets)

    with staged(
        spark, texts_df.mapInArrow(summarize, from_arrow_schema(_SUMMARY_SCHEMA))
    ) as summaries_df:
        packed_df = summaries_df.where("bucket IS NOT NULL").select(
            "bucket", "grams", "holders"
        )
        documents_df = materialize(
            summaries_df.where("bucket IS NULL").drop(*packed_df.columns)
        )
        shared_counts_df = (
            packed_df.groupBy("bucket")
            .applyInArrow(count_shared, "bucket long, holders binary, counts binary")
            .groupBy("bucket")
            .applyInArrow(_sum_counts, "set_key long, shared long")
            .union(documents_df.select("set_key", "shared"))
            .groupBy("set_key")
            .agg(F.sum("shared").alias("shared"))
        )
        sets_df = materialize(
            documents_df.where("size > 0")
            .groupBy(*FINGERPRINT_COLUMNS, "size", "needed")
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
            .join(shared_counts_df, "set_key")
            .selectExpr(
                *FINGERPRINT_COLUMNS,
                "size",
                "id",
                "copies",
                "shared >= needed AS may_link",
            )
        )
    return PrefilterResult(
        documents_df.select("doc_id", *FINGERPRINT_COLUMNS, "size"), sets_df
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch["doc_id"][row_slice].to_numpy(), build_shingle_sets(
                batch["text"][row_slice], width
            )


def _build_summary_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _SUMMARY_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SUMMARY_SCHEMA)


def _iter_summary_batches(
    doc_ids: np.ndarray,
    shingle_sets: list[np.ndarray],
    threshold: Fraction,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one row per document, then a batch with one row per prefix bucket.

    Matching sets share at least ``min_overlap`` shingles, so the j-th shared shingle is among the
    first ``size - min_overlap + j`` of each set. A matching set also has at least ``min_overlap``
    shingles, which gives its minimum prefix extension and hence the required number of prefix
    matches (``needed``).
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(
        sizes - min_overlaps + sizes // _PREFIX_EXTENSION + 1, sizes
    )
    digests = b"".join(
        blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
    )
    set_keys, set_checks = np.frombuffer(digests, "<i8").reshape(-1, 2).T

    shingles = np.concatenate(
        [shingles[:length] for shingles, length in zip(shingle_sets, prefix_lengths)]
    )
    order = np.argsort(shingles)
    shingles, doc_indices = (
        shingles[order],
        np.repeat(np.arange(len(shingle_sets)), prefix_lengths)[order],
    )
    is_shared = _is_shared(shingles, set_keys[doc_indices])
    yield _build_summary_batch(
        doc_id=doc_ids,
        size=sizes,
        set_key=set_keys,
        set_check=set_checks,
        needed=min_overlaps // _PREFIX_EXTENSION + 1,
        shared=np.bincount(doc_indices[is_shared], minlength=len(shingle_sets)),
    )

    run_starts = find_run_starts(shingles)
    shingles, posting_keys = (
        shingles[run_starts],
        np.where(is_shared, _MULTIPLE_SETS_SENTINEL, set_keys[doc_indices])[run_starts],
    )
    # The high 32 bits of a hash select its bucket, so only the low 32 bits need to be shuffled.
    yield _build_summary_batch(
        **_pack_buckets(
            (shingles >> 32) % num_buckets, holders=posting_keys, grams=shingles
        )
    )


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack each column into one binary value per bucket, sorted by set key for compression."""
    order = np.lexsort((columns["holders"], bucket_ids))
    bucket_starts = find_run_starts(bucket_ids[order])
    packed = {"bucket": pa.array(bucket_ids[order[bucket_starts]], pa.int64())}
    for name, values in columns.items():
        chunks = np.split(values[order].astype(_PACKED_DTYPES[name]), bucket_starts)[1:]
        packed[name] = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return packed


def _unpack_column(bucket: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(bucket[name].to_pylist()), _PACKED_DTYPES[name])


def _is_shared(sorted_shingles: np.ndarray, set_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose shingle also occurs in a different set."""
    run_starts = find_run_starts(sorted_shingles)
    has_multiple_sets = np.minimum.reduceat(
        set_keys, run_starts
    ) != np.maximum.reduceat(set_keys, run_starts)
    return np.repeat(has_multiple_sets, np.diff(run_starts, append=len(set_keys)))


def _count_shared(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Count each set's shared shingles in this bucket, and re-bucket the counts by set key."""
    shingles = _unpack_column(bucket, "grams")
    order = np.argsort(shingles)
    posting_keys = _unpack_column(bucket, "holders")[order]
    set_keys, counts = np.unique(
        posting_keys[_is_shared(shingles[order], posting_keys)], return_counts=True
    )
    return pa.table(
        _pack_buckets(set_keys % num_buckets, holders=set_keys, counts=counts)
    )


def _sum_counts(bucket: pa.Table) -> pa.Table:
    set_keys, key_indices = np.unique(
        _unpack_column(bucket, "holders"), return_inverse=True
    )
    totals = np.bincount(key_indices, _unpack_column(bucket, "counts")).astype(np.int64)
    return pa.table({"set_key": set_keys, "shared": totals})
