"""Run NumPy code on executors, processing text in slices to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import airtally
from airtally.scratch import persistent_folder

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, including on executors added later."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(airtally.__file__).parent
    # If the library was imported from an archive, spark-submit has already distributed it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = persistent_folder(spark) / f"airtally-{uuid4().hex}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.path)
    _shipped_contexts.add(spark.sparkContext)


def configure_text_workers(spark: SparkSession) -> None:
    """Ship the library and limit Arrow batches to about one text slice.

    Batches default to up to 64 MB, and each task holds several off-heap copies. Spark reads the
    limit at execution time, so it is left set on the session. A caller's own value is preserved.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def release_memory() -> None:
    """Release unused Arrow and system allocator memory, which a reused worker would retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_utf8(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``target_bytes`` plus one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF; nulls are passed as ``""``.

    Only the text column is serialized to Python. All other columns stay in the JVM.
    """
    configure_text_workers(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice].fill_null(""))
                for text_slice in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)(sanitize_utf8(column))
