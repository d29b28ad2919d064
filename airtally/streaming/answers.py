"""Streaming alternative to the scheduled report that updates its six answers incrementally."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics.report import (
    REPORT_SCHEMA,
    compute_answers,
    build_report,
    snapshot_traffic,
)
from airtally.functions.clock import utc_date
from airtally.schemas import (
    AIRLINE,
    DESTINATION,
    FLIGHTS_SCHEMA,
    LONG,
    ORIGIN,
    TEXT,
    schema,
)
from airtally.scratch import materialize, staged
from airtally.sources.partitioned import PartitionedTable
from airtally.streaming.job import StreamJob


class LiveAnswers(StreamJob):
    """Maintain a report of the six answers for every snapshot, with no lateness limit.

    Each batch appends its counts to the ``traffic`` table and recomputes the affected snapshots.
    """

    columns = ("pulled_at", ORIGIN, DESTINATION, AIRLINE, "aircraft_code")

    def __init__(
        self, spark: SparkSession, folder: str, airlines: DataFrame, airports: DataFrame
    ):
        super().__init__(spark, folder)
        self._airlines = airlines
        self._airports = materialize(airports)
        key_types = {name: FLIGHTS_SCHEMA[name].dataType for name in self.columns}
        traffic_schema = schema(**key_types, weight=LONG, date=TEXT)
        report_schema = schema(REPORT_SCHEMA, date=TEXT)
        self.traffic = PartitionedTable(
            spark, f"{folder}/traffic", traffic_schema, ["date"]
        )
        self.report = PartitionedTable(
            spark, f"{folder}/report", report_schema, ["date"]
        )

    def apply(self, rows: DataFrame, change_id: str) -> None:
        self.traffic.append(_with_date(snapshot_traffic(rows)), change_id)
        with staged(self.spark, rows.select("pulled_at").distinct()) as snapshots:
            partitions = self.report.partitions_of(_with_date(snapshots))
            traffic = self.traffic.read(partitions).join(snapshots, "pulled_at", "semi")
            updated_df = build_report(
                compute_answers(traffic, self._airlines, self._airports)
            )
            unchanged_df = self.report.read(partitions).join(
                snapshots, "pulled_at", "anti"
            )
            self.report.replace(
                partitions, unchanged_df.unionByName(_with_date(updated_df)), change_id
            )

    def result(self) -> DataFrame:
        return self.report.read().drop("date")


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date("pulled_at"))
