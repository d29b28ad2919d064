"""Data quality metrics for raw landing files, before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import format_epoch_day, epoch_day
from airtally.functions.json_lines import extract_object_keys
from airtally.operators.lookup import count_by, weighted_count_if
from airtally.scratch import materialize
from airtally.sources.landed import LINE_ERROR_TYPES, Feed, line_error, filter_parsable


def landing_audit(lines: DataFrame) -> DataFrame:
    """Count each file's lines by parse outcome, to identify files worth fetching again."""
    error_type = F.col("fault")
    return (
        count_by(
            lines.withColumn("fault", line_error()), "file_name", "pulled_at", "fault"
        )
        .groupBy("file_name", "pulled_at")
        .agg(
            weighted_count_if(error_type.isNull()).alias("readable"),
            *(
                weighted_count_if(error_type == name).alias(name)
                for name in LINE_ERROR_TYPES
            ),
        )
    )


def key_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compute the ``share`` of each date's parsable lines that contain each JSON key.

    This reveals schema drift: a key that is not ``declared`` but suddenly common is a new column,
    and a declared key whose share falls has been dropped or renamed.
    """
    # Every line is also counted under the null key, which gives the date's total in the same pass.
    keys = F.explode(
        F.array_append(extract_object_keys("payload"), F.lit(None).cast("string"))
    )
    line_keys = filter_parsable(lines).select(
        epoch_day("pulled_at").alias("day"), keys.alias("key")
    )
    counts = materialize(count_by(line_keys, "day", "key", name="lines"))
    totals = counts.filter("key IS NULL").selectExpr("day", "lines AS total")
    return (
        counts.filter("key IS NOT NULL")
        .join(totals, "day")
        .select(
            format_epoch_day("day").alias("situationdate"),
            "key",
            F.col("key").isin(feed.keys).alias("declared"),
            "lines",
            F.expr("lines / total AS share"),
        )
    )
