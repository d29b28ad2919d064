"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor and gives the optimizer true sizes to plan
with. Each process works in a subfolder of its own and removes nothing but that.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PROCESS_FOLDER = f"airtally-{uuid4().hex}"


@cache
def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="airtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"{(checkpoint_dir or _temporary_folder()).rstrip('/')}/{_PROCESS_FOLDER}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_scratch_root(spark)}/{label}-{uuid4().hex}"


def persistent_folder(spark: SparkSession) -> Location:
    """Return this process's directory for files executors may need after ``release_scratch``."""
    return Location(spark, f"{_scratch_root(spark)}-lasting")


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Valid until ``release_scratch`` is called."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, scratch_folder(spark, "rows"))


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a temporary directory in shared storage and delete it on exit."""
    temp_dir = Location(spark, scratch_folder(spark, label))
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running jobs don't accumulate files."""
    with passing_folder(spark, "staged") as temp_dir:
        yield _write_and_read(spark, rows, temp_dir.path)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's intermediate tables, invalidating any DataFrames that read them."""
    Location(spark, _scratch_root(spark)).remove()
