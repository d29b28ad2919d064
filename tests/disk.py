"""Measure a job's disk usage from the local Spark session's directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

SHUFFLE_DIR_SETTINGS = ("spark.local.dir",)
SHUFFLE_AND_SCRATCH_DIR_SETTINGS = (*SHUFFLE_DIR_SETTINGS, "spark.checkpoint.dir")


@contextmanager
def disk_use(
    spark: SparkSession, settings=SHUFFLE_AND_SCRATCH_DIR_SETTINGS
) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the total bytes of files created since entering the context."""

    def get_file_sizes() -> dict[str, int]:
        sizes = {}
        for setting in settings:
            for dirpath, _, filenames in os.walk(spark.conf.get(setting)):
                for path in (os.path.join(dirpath, name) for name in filenames):
                    with suppress(FileNotFoundError):
                        sizes[path] = os.path.getsize(path)
        return sizes

    initial_sizes = get_file_sizes()
    yield lambda: sum(
        size for path, size in get_file_sizes().items() if path not in initial_sizes
    )
