"""Publish answers as CSV with headers, one directory per question, and read them losslessly."""

import fnmatch
from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.concurrency import run_concurrently
from airtally.sources.files import Location
from airtally.sources.partitioned import validate_folder_name

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Each publication overwrites the top airline answer and appends to all the others.
_OVERWRITTEN_ANSWER = "top_airline"


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as CSV, encoding null as an empty field and the empty string as ``""``."""
    df.write.options(**_CSV_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Empty fields are always read as null. A unique nullValue stops "" from becoming null too.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex)
    return reader.schema(schema).csv(path, mode="FAILFAST")


def publish_answers(
    spark: SparkSession,
    answers: Mapping[str, DataFrame],
    output_dir: str,
    publication_id: str | None = None,
) -> None:
    """Write each answer to its own subdirectory, overwriting ``top_airline`` and appending others.

    Idempotent for a given ``publication_id``, wherever an earlier attempt failed. Each answer is
    staged and then moved into place, because Spark's overwrite mode deletes before it writes.
    """
    publication_id = validate_folder_name(publication_id or uuid4().hex)

    def publish_answer(name: str) -> None:
        target_dir = Location(spark, output_dir) / name
        staged_dir = target_dir / "_publications" / publication_id
        if not staged_dir.exists():
            attempt_dir = target_dir / "_publications" / f"_{uuid4().hex}"
            write_csv(answers[name], (attempt_dir / "new").path)
            attempt_dir.move_to(staged_dir)
        if name == _OVERWRITTEN_ANSWER and not (staged_dir / "retired").exists():
            _move_files(target_dir, staged_dir / "old")
            (staged_dir / "retired").write_text("")
        _move_files(staged_dir / "new", target_dir)

    run_concurrently(spark, (partial(publish_answer, name) for name in answers))


def _move_files(source: Location, target: Location) -> None:
    for file_name in fnmatch.filter(source.names(), "*.csv"):
        (source / file_name).move_to(target / file_name)


def read_answers(
    spark: SparkSession, schemas: Mapping[str, StructType], path: str
) -> dict[str, DataFrame]:
    """Return the published answers, keyed by name."""
    return {
        name: read_csv(spark, f"{path}/{name}", schema)
        for name, schema in schemas.items()
    }
