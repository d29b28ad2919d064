"""Partitioned Parquet tables with exactly-once appends and crash-safe partition overwrites.

With Spark's save modes, a retried append duplicates rows and an interrupted partition overwrite
loses them. To avoid both, each *change* is fully staged under ``_changes``, committed to
``_pending.json``, and then moved into place. Replaced files are archived with their change.

A writer holds the table's exclusive lock and first completes any interrupted move. Readers take no
lock and modify nothing: once a change is committed, they read its files whether or not those have
been moved yet. Between changes, any other reader can read the directory as plain Parquet.
"""

import json
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple, TypeVar
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from airtally.sources.files import Location
from airtally.sources.lock import sole_writer

Result = TypeVar("Result")


class _CommitPlan(NamedTuple):
    """A change id, the id of the attempt that staged it, and the directories it replaces."""

    change: str
    attempt: str
    retired: list[str]


class _Layer(NamedTuple):
    """A base directory of partitions, excluding those in or under the ``hidden`` directories."""

    base: Location
    hidden: Sequence[str] = ()


class PartitionedTable:
    """A table with Hive-style partitions identified by path: 'situationdate=2024-04-02/heure=07'.

    Partition values must be non-null and path-safe, such as dates, hours and flags.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self._changes = self.root / "_changes"
        self._pending = self.root / "_pending.json"
        self._is_writing = False

    def partitions(self) -> list[str]:
        """Return the stored partitions in sorted order."""
        return self.last_partitions(None)

    def last_partitions(self, count: int | None) -> list[str]:
        """Return the last ``count`` partitions in sorted order, without listing earlier ones."""

        def list_partitions(layers: list[_Layer]) -> set[str]:
            return {
                name
                for layer in layers
                for name in islice(self._last_first(layer), count)
            }

        return sorted(sorted(self._look(list_partitions), reverse=True)[:count])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partitions that ``df`` maps to. Their count is bounded by the date range."""
        return sorted(
            "/".join(
                f"{column}={value}" for column, value in zip(self.partition_by, values)
            )
            for values in df.select(*self.partition_by).distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others.

        The explicit schema preserves partition values, so hour '07' doesn't become 7. If a writer
        moves the files before the DataFrame is evaluated, the action fails rather than miss rows.
        """
        requested = None if partitions is None else set(partitions)

        def read_layer(layer: _Layer) -> DataFrame:
            folders = self._folders(layer, requested)
            reader = self.spark.read.schema(self.schema)
            if folders:
                reader = reader.option("basePath", layer.base.path)
            df = reader.parquet(*((layer.base / folder).path for folder in folders))
            return df.selectExpr(*self.schema.names)

        return self._look(
            lambda layers: reduce(DataFrame.union, map(read_layer, layers))
        )

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change is committed and visible to readers."""
        # Check the pending file first so that a change that completes concurrently isn't missed.
        pending = _read_commit_plan(self._pending)
        return (
            bool(pending and pending.change == change_id)
            or self._record(change_id).exists()
        )

    def applied_changes(self) -> list[str]:
        """Return the ids of all changes visible to readers."""
        return [
            change_id
            for change_id in self._changes.names()
            if self.has_applied(change_id)
        ]

    def retired_by(self, change_id: str) -> Location:
        """Return the directory containing the partitions replaced by a completed change."""
        return self._attempt(_read_commit_plan(self._record(change_id))) / "old"

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the reentrant write lock. Use it around any reads that a change is derived from."""
        if self._is_writing:
            yield
            return
        with sole_writer(self.root):
            self._is_writing = True
            try:
                self.finish()
                yield
            finally:
                self._is_writing = False

    def balance(self, df: DataFrame) -> DataFrame:
        """Rebalance for writing: one task per small partition, several per large partition."""
        return df.selectExpr(*self.schema.names).hint("rebalance", *self.partition_by)

    def append(
        self, df: DataFrame, change_id: str | None = None, arranged: bool = False
    ) -> None:
        """Append rows. The write is idempotent if a ``change_id`` is given.

        Set ``arranged`` to skip the shuffle when each task already holds only a few partitions.
        """
        with self.writing():
            if change_id is None:
                self._writer(df, arranged).parquet(self.root.path)
            else:
                self.replace([], df, change_id, arranged)

    def replace(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        change_id: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Archive ``partitions`` and append ``df``, which may be derived from them."""
        change_id = change_id or uuid4().hex
        with self.writing():
            if not self.has_applied(change_id):
                self.begin(self.stage(df, change_id, partitions, arranged))
            self.finish()

    def stage(
        self,
        df: DataFrame,
        change_id: str,
        replaced_partitions: Iterable[str] = (),
        arranged: bool = False,
    ) -> Location:
        """Step 1: stage a change without modifying the table, and return its plan file."""
        folders = self._folders(_Layer(self.root), set(replaced_partitions))
        plan = _CommitPlan(validate_folder_name(change_id), uuid4().hex, folders)
        attempt_dir = self._attempt(plan)
        self._writer(df, arranged).parquet((attempt_dir / "new").path)
        (attempt_dir / "plan.json").write_text(json.dumps(plan._asdict()))
        return attempt_dir / "plan.json"

    def begin(self, plan_path: Location) -> None:
        """Step 2: commit the change by marking it pending. From here on it survives a crash."""
        with self.writing():
            self.finish()
            plan_path.move_to(self._pending)

    def publish(self) -> str | None:
        """Step 3: move the pending change's files into place and return its id. Idempotent."""
        with self.writing():
            if not (plan := _read_commit_plan(self._pending)):
                return None
            attempt_dir = self._attempt(plan)
            if plan.retired and not (attempt_dir / "retired").exists():
                for folder in plan.retired:
                    (self.root / folder).move_to(attempt_dir / "old" / folder)
                (attempt_dir / "retired").write_text("")
            for folder in _list_partition_folders(
                attempt_dir / "new", self.partition_by[0]
            ):
                (attempt_dir / "new" / folder).move_to(self.root / folder)
            return plan.change

    def finish(self) -> None:
        """Step 4: complete the pending change, if any, and mark it as done."""
        with self.writing():
            if change_id := self.publish():
                self._pending.move_to(self._record(change_id))

    def _attempt(self, plan: _CommitPlan) -> Location:
        return self._changes / plan.change / plan.attempt

    def _record(self, change_id: str) -> Location:
        return self._changes / change_id / "done.json"

    def _look(self, list_func: Callable[[list[_Layer]], Result]) -> Result:
        """Apply ``list_func`` to the current layers, retrying on a concurrent write.

        Staged files are listed before the table's own, so a file being moved is never missed.
        """

        def get_commit_state() -> tuple[int | None, _CommitPlan | None, bool]:
            mtime = self.root.modified_at()
            plan = _read_commit_plan(self._pending)
            return (
                mtime,
                plan,
                bool(plan) and (self._attempt(plan) / "retired").exists(),
            )

        while True:
            initial_state = _, plan, is_archived = get_commit_state()
            layers = [_Layer(self._attempt(plan) / "new")] if plan else []
            layers.append(
                _Layer(self.root, plan.retired if plan and not is_archived else ())
            )
            try:
                result = list_func(layers)
            except (AnalysisException, Py4JJavaError):
                if get_commit_state() == initial_state:
                    raise
            else:
                if self._is_writing or get_commit_state() == initial_state:
                    return result

    def _last_first(
        self, layer: _Layer, folder: str = "", depth: int = 0
    ) -> Iterator[str]:
        if folder in layer.hidden:
            return
        if depth == len(self.partition_by):
            yield folder
            return
        for name in reversed(
            _list_partition_folders(layer.base / folder, self.partition_by[depth])
        ):
            yield from self._last_first(layer, posixpath.join(folder, name), depth + 1)

    def _folders(self, layer: _Layer, partitions: set[str] | None) -> list[str]:
        """Resolve ``partitions`` to directories, using a parent if all its children are selected.

        Spark launches a separate listing job when a read has more than a few dozen paths.
        """
        if layer.hidden:
            visible = set(self._last_first(layer))
            partitions = visible if partitions is None else partitions & visible
        if partitions is None:
            return _list_partition_folders(layer.base, self.partition_by[0])
        folders = []
        for parent, requested in groupby(sorted(partitions), key=posixpath.dirname):
            existing = {
                posixpath.join(parent, name) for name in (layer.base / parent).names()
            }
            matched = existing.intersection(requested)
            folders += (
                [parent]
                if parent and matched and matched == existing
                else sorted(matched)
            )
        return folders

    def _writer(self, df: DataFrame, arranged: bool) -> DataFrameWriter:
        df = df.selectExpr(*self.schema.names) if arranged else self.balance(df)
        return df.write.mode("append").partitionBy(*self.partition_by)


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a valid, non-hidden directory name, or raise ``ValueError``."""
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(f"Not usable as a folder name: {name!r}")
    return name


def _read_commit_plan(path: Location) -> _CommitPlan | None:
    text = path.read_text()
    return None if text is None else _CommitPlan(**json.loads(text))


def _list_partition_folders(parent: Location, column: str) -> list[str]:
    return [name for name in parent.names() if name.startswith(f"{column}=")]
