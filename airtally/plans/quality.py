"""Data quality checks on the raw files, the flight feed and the reference tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.analytics import feed_quality, landing_quality, list_quality
from airtally.maintenance.validation import ValidatedFlights
from airtally.scratch import scratch_folder
from airtally.sources.landed import FEEDS, Feed
from airtally.sources.tables import InputTables


def _check_all_feeds(check: Callable[[Feed], DataFrame]) -> DataFrame:
    results = (
        check(feed).select(F.lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )
    return reduce(DataFrame.union, results)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed, blank, malformed and unrecognized lines in each raw file."""
    tables = InputTables(spark, data_dir)
    return _check_all_feeds(
        lambda feed: landing_quality.landing_audit(tables.lines(feed))
    )


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the declared and undeclared keys in each day's raw lines."""
    tables = InputTables(spark, data_dir)
    return _check_all_feeds(
        lambda feed: landing_quality.key_drift(tables.lines(feed), feed)
    )


def flight_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flights into a clean table and a quarantine table, and summarize both."""
    validated = ValidatedFlights(spark, scratch_folder(spark, "validated"))
    validated.add(InputTables(spark, data_dir)["flights"])
    return validated.account()


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours with missing, truncated or late snapshots."""
    return feed_quality.snapshot_completeness(InputTables(spark, data_dir)["flights"])


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of each date's rows."""
    return feed_quality.delivery_delays(InputTables(spark, data_dir)["flights"])


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights that start, continue, disappear and reappear between snapshots."""
    return feed_quality.snapshot_turnover(InputTables(spark, data_dir)["flights"])


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's string columns per day: nulls, null placeholders and distinct values."""
    return feed_quality.flight_column_profile(InputTables(spark, data_dir)["flights"])


def country_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each country spelling in the airport table resolves to a continent."""
    tables = InputTables(spark, data_dir)
    return list_quality.country_resolution(tables["airports"], tables.countries)


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes in clean flights that the reference tables can't resolve."""
    tables = InputTables(spark, data_dir)
    return list_quality.unmatched_codes(
        tables["flights"], tables["airlines"], tables["airports"], tables.countries
    )


def repeated_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the reference tables and how much they inflate flight counts."""
    tables = InputTables(spark, data_dir)
    return list_quality.repeated_lookup_keys(
        tables["flights"], tables["airlines"], tables.clean_airports
    )


def airport_coordinate_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airports with invalid coordinates and the traffic affected."""
    tables = InputTables(spark, data_dir)
    return list_quality.airport_coordinate_faults(tables["airports"], tables["flights"])


def airport_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes between consecutive pulls of the airport table."""
    return list_quality.airport_list_changes(
        InputTables(spark, data_dir)["airport_pulls"]
    )
