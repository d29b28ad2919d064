"""Scheduled batch job: ingest new files from the three feeds and compute the six answers."""

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.analytics.report import ANSWER_SCHEMAS, six_answers
from airtally.concurrency import run_concurrently
from airtally.maintenance.journal import RunClaim, RunJournal
from airtally.maintenance.loading import FeedArchive
from airtally.operators.cleaning import clean_airports
from airtally.schemas import TEXT, schema
from airtally.scratch import materialize
from airtally.sources.csv_answers import publish_answers
from airtally.sources.files import Location
from airtally.sources.landed import FEEDS
from airtally.sources.landing import ParquetLandingZone, JsonLandingZone, LandingZone
from airtally.sources.lock import sole_writer
from airtally.sources.partitioned import PartitionedTable
from airtally.sources.tables import InputTables

log = logging.getLogger(__name__)


def run_traffic(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str | None = None,
    landed_dir: str | None = None,
    csv_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Run the pipeline and return the six answers for the flight snapshots with new rows.

    ``input_dir`` contains the country tables and the raw line tables ``flight_lines`` and
    ``list_lines``. If ``landed_dir`` is set, lines are read from its JSON Lines files instead.
    See ``TrafficRunner`` for details.
    """
    landing = (
        JsonLandingZone(spark, landed_dir)
        if landed_dir
        else ParquetLandingZone(spark, input_dir)
    )
    runner = TrafficRunner(spark, landing, input_dir, output_dir, csv_dir)
    return runner.run(run_id or uuid4().hex)


class TrafficRunner:
    """Execute incremental runs, one at a time, against a landing zone and an output directory.

    ``output_dir`` holds one store per feed, ``quarantine``, ``answers`` partitioned by run, and the
    ``_runs`` journal. If ``csv_dir`` is set, each run's answers are published there exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: LandingZone,
        countries_dir: str,
        output_dir: str,
        csv_dir: str | None = None,
    ):
        self._spark = spark
        self._landing = landing
        self._tables = InputTables(spark, countries_dir)
        self._csv_dir = csv_dir
        self._journal_folder = Location(spark, output_dir) / "_runs"
        self._journal = RunJournal(self._journal_folder)
        self._archives = [FeedArchive(spark, output_dir, feed) for feed in FEEDS]
        self._answers = {
            name: PartitionedTable(
                spark,
                f"{output_dir}/answers/{name}",
                schema(answer_schema, run_id=TEXT),
                ["run_id"],
            )
            for name, answer_schema in ANSWER_SCHEMAS.items()
        }

    def run(self, run_id: str) -> dict[str, DataFrame]:
        """Ingest unprocessed files and compute the answers for the snapshots they add rows to.

        Answers cover all stored rows of those snapshots and use the latest airport and airline
        lists. With no new files, nothing is written and the answers are empty. Rerunning a
        ``run_id`` performs only the remaining steps, and a failed run is completed before the next
        one starts. Exceptions are logged and re-raised.
        """
        try:
            with sole_writer(self._journal_folder):
                if unfinished_claim := self._journal.unfinished():
                    self._complete(unfinished_claim)
                if claim := self.claim(run_id):
                    self._complete(claim)
                else:
                    log.info("Run %s found no new files", run_id)
            return self.answers(run_id)
        except Exception:
            log.exception("Run %s failed", run_id)
            raise

    def answers(self, run_id: str) -> dict[str, DataFrame]:
        """Return a run's stored answers, keyed by name."""
        partitions = [f"run_id={run_id}"]
        return {
            name: table.read(partitions).drop("run_id")
            for name, table in self._answers.items()
        }

    def claim(self, run_id: str) -> RunClaim | None:
        """Step 1: claim unprocessed files for the run, or return its existing claim."""
        return self._journal.claim_of(run_id) or self._journal.claim(
            run_id, {feed.name: self._landing.files(feed) for feed in FEEDS}
        )

    def load(self, claim: RunClaim) -> DataFrame:
        """Step 2: ingest the claimed files and return the ``pulled_at`` of their parsed flights."""
        flight_archive, *list_archives = self._archives

        def read_lines(archive: FeedArchive) -> DataFrame:
            return self._landing.lines(archive.feed, claim.files[archive.feed.name])

        def load_flights() -> DataFrame:
            with flight_archive.parsed(read_lines(flight_archive)) as parsed_df:
                snapshots = (
                    parsed_df.filter("fault IS NULL").select("pulled_at").distinct()
                )
                tasks = partial(materialize, snapshots), partial(
                    flight_archive.keep, parsed_df, claim.run_id
                )
                return run_concurrently(self._spark, tasks)[0]

        list_tasks = [
            partial(archive.ingest, read_lines(archive), claim.run_id)
            for archive in list_archives
        ]
        return run_concurrently(self._spark, [load_flights, *list_tasks])[0]

    def _complete(self, claim: RunClaim) -> None:
        if not self._journal.has_finished(claim):
            snapshots = self.load(claim)
            log.info("Run %s stored its feeds", claim.run_id)
            self._answer(snapshots, claim.run_id)
            log.info("Run %s answered all six questions", claim.run_id)
        if self._csv_dir:
            publish_answers(
                self._spark, self.answers(claim.run_id), self._csv_dir, claim.run_id
            )
        self._journal.finish(claim)

    def _answer(self, snapshots: DataFrame, run_id: str) -> None:
        flight_store, airport_store, airline_store = (
            archive.store for archive in self._archives
        )
        answers = six_answers(
            flight_store.snapshots_of(snapshots),
            airline_store.latest(),
            clean_airports(airport_store.latest(), self._tables.countries),
        )
        write_tasks = (
            partial(
                self._answers[name].append,
                df.withColumn("run_id", F.lit(run_id)),
                run_id,
            )
            for name, df in answers.items()
        )
        run_concurrently(self._spark, write_tasks)
