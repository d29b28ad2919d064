"""Shared support for streaming jobs: the file source, checkpointing and replay of stored flights."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from airtally.concurrency import run_concurrently
from airtally.schemas import FLIGHTS_SCHEMA
from airtally.scratch import passing_folder
from airtally.sources.deliveries import split_by_arrival_period
from airtally.sources.files import Location

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """Base class for jobs that update the tables in ``folder`` from incoming files.

    The default source is Parquet files of flights. Rows can arrive days late and there is no
    watermark, so Spark's state store would grow without bound. Jobs therefore keep their state in
    date-partitioned tables, and each batch reads only the partitions it affects.

    Writes carry a change ID derived from the batch ID, which makes retries after a failure
    idempotent. The checkpoint is stored alongside the tables and must be kept with them.
    """

    # Flight columns the job needs. Batches are decoded in full, so the rest are pruned on read.
    columns: Sequence[str] = tuple(FLIGHTS_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def source(self, reader: DataStreamReader, landing_path: str) -> DataFrame:
        """Return the streaming DataFrame of incoming rows."""
        return reader.schema(FLIGHTS_SCHEMA).parquet(landing_path).select(*self.columns)

    def prepare(self, flights: DataFrame) -> DataFrame:
        """Transform the stream before it reaches ``foreachBatch``."""
        return flights

    @abstractmethod
    def apply(self, rows: DataFrame, change_id: str) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(
        self, landing_path: str, max_files: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the query with an optional trigger, e.g. ``processingTime="1 minute"``."""
        entries = Location(self.spark, self.folder).names()
        if entries and "progress" not in entries:
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise FileExistsError(
                f"{self.folder} is not empty, but holds no saved progress"
            )
        reader = self.spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        writer = (
            self.prepare(self.source(reader, landing_path))
            .writeStream.option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(lambda rows, batch_id: self.apply(rows, f"batch-{batch_id}"))
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, landing_path: str, max_files: int | None = None) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start(landing_path, max_files, availableNow=True).awaitTermination()


def replay(
    job: StreamJob,
    rows: DataFrame,
    arrival: str = "landed_at",
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay stored rows through a new job in ``arrival`` column order and return its result.

    ``waves`` sets the number of batches. The job stops after each batch and restarts from its
    checkpoint for the next.
    """
    batches = split_by_arrival_period(rows, waves, arrival)
    with passing_folder(job.spark, "replay") as temp_dir:
        writes = (
            partial(batch_df.select(*job.columns).write.parquet, (temp_dir / name).path)
            for name, batch_df in batches.items()
        )
        run_concurrently(job.spark, writes)
        for name in batches:
            (temp_dir / name).move_to(temp_dir / "landing" / name)
            job.catch_up((temp_dir / "landing" / "*").path)
    return job.result()
