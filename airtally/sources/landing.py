"""Landing zones for raw feed files. Files are tracked by name, so they must be immutable."""

from collections.abc import Sequence
from fnmatch import fnmatchcase
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from airtally.schemas import TABLE_SCHEMAS
from airtally.sources.files import Location
from airtally.sources.landed import Feed, read_landed_files, with_line_ids
from airtally.sources.tables import InputTables


class LandingZone(Protocol):
    """An append-only set of files for each feed."""

    def files(self, feed: Feed) -> list[str]:
        """List the files containing the feed's lines."""

    def lines(self, feed: Feed, files: Sequence[str]) -> DataFrame:
        """Read the feed's lines from ``files`` without opening any other file."""


class JsonLandingZone:
    """A directory of JSON Lines files, named as described in ``read_landed_files``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)

    def files(self, feed: Feed) -> list[str]:
        if not self._folder.exists():
            raise FileNotFoundError(self._folder.path)
        names = self._folder.names()
        return [
            name
            for name in names
            if any(fnmatchcase(name, p) for p in feed.file_patterns)
        ]

    def lines(self, feed: Feed, files: Sequence[str]) -> DataFrame:
        paths = [_escape_glob((self._folder / name).path) for name in files]
        return with_line_ids(read_landed_files(self._spark.read, paths, feed))


class ParquetLandingZone:
    """The Parquet files of the ``flight_lines`` and ``list_lines`` tables, tracked by full path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tables = InputTables(spark, path)

    def files(self, feed: Feed) -> list[str]:
        return sorted(map(unquote, self._tables[feed.table].inputFiles()))

    def lines(self, feed: Feed, files: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(TABLE_SCHEMAS[feed.table])
        return feed.own_lines(reader.parquet(*map(_escape_glob, files)))


def _escape_glob(path: str) -> str:
    """Escape wildcards, because Spark readers treat paths as glob patterns."""
    return path.translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})
