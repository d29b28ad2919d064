"""Build a SparkSession tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregated counts compress well, so even 1 MB is enough work for several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative and streaming jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("airtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. AQE never coalesces an explicitly requested count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def advised_task_bytes(spark: SparkSession) -> int:
    """Return the session's AQE advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def required_shuffle_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return ``shuffle_partitions``, increased if needed to stay within ``rows_per_task``."""
    return max(shuffle_partitions(spark), ceil(row_count / rows_per_task))
