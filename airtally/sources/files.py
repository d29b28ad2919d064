"""Helpers for directories and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from copy import copy
from functools import lru_cache
from itertools import accumulate
from typing import Any, TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Beyond this many files, fetching each file's size costs more time than it saves.
_MAX_FILES_TO_STAT = 200


@lru_cache(maxsize=1)
def _path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path


class Location:
    """A path on a Hadoop file system, joined with ``/`` like a ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str):
        context = spark.sparkContext
        self._parse = _path_class(context)
        self._system = self._parse(str(path)).getFileSystem(
            context._jsc.hadoopConfiguration()
        )
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _handle(self):
        return self._parse(self.path)

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._handle).getLen()

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this directory."""
        summary = self._system.getContentSummary(self._handle)
        return summary.getFileCount(), summary.getLength()

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path doesn't exist."""
        return self._unless_absent(
            lambda jpath: self._system.getFileStatus(jpath).getModificationTime()
        )

    def read_text(self) -> str | None:
        """Return the file contents, or None if the file doesn't exist."""

        def read(jpath) -> str:
            with closing(self._system.open(jpath)) as stream:
                return bytes(stream.readAllBytes()).decode()

        return self._unless_absent(read)

    def _unless_absent(self, func: Callable[[Any], Result]) -> Result | None:
        """Apply ``func`` to this path, or return None if the path doesn't exist.

        Another job may move the file between the existence check and the call.
        """
        jpath = self._handle
        try:
            return func(jpath) if self._system.exists(jpath) else None
        except Py4JJavaError:
            if self._system.exists(jpath):
                raise
            return None

    def create_if_absent(self) -> bool:
        """Create an empty file if none exists, and return whether this call created it."""
        return self._system.createNewFile(self._handle)

    def touch(self) -> None:
        """Rewrite this empty file. Unlike setting its mtime, this also works on object stores."""
        self._system.create(self._handle, True).close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        with closing(self._system.create(self._handle, False)) as stream:
            stream.write(content)

    def move_to(self, target: Location) -> None:
        """Move this file or directory, merging directories. A retry resumes an interrupted move."""
        source, destination = self._handle, target._handle
        if not self._system.exists(source):
            return
        if not self._system.exists(destination):
            self._system.mkdirs(destination.getParent())
            if not self._system.rename(source, destination):
                raise OSError(f"Could not move {self.path} to {target.path}")
        elif self._system.getFileStatus(source).isDirectory():
            for name in self.names():
                (self / name).move_to(target / name)
        else:
            raise FileExistsError(target.path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths created by the current process."""
        self._system.delete(self._handle, True)


def input_files_fit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` reads a small number of files totaling at most ``max_bytes``."""
    # Unlike ``df.inputFiles()``, this avoids copying a long file list out of the JVM.
    files = df._jdf.inputFiles()
    sizes = (Location(df.sparkSession, unquote(file)).size() for file in files)
    return 0 < len(files) <= _MAX_FILES_TO_STAT and all(
        total <= max_bytes for total in accumulate(sizes)
    )
