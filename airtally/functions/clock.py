"""UTC date and time arithmetic on timestamp columns.

All values are computed from the Unix epoch, so results don't depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

LATE_AFTER_MINUTES = 30


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def epoch_day(timestamp: Column | str) -> Column:
    """Return whole UTC days since the Unix epoch, a cheaper grouping key than a date string."""
    return F.floor(F.unix_seconds(timestamp) / 86400).cast("int")


def format_epoch_day(day: Column | str) -> Column:
    """Format an epoch day as 'yyyy-MM-dd'."""
    return F.date_from_unix_date(day).cast("string")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date as 'yyyy-MM-dd'."""
    return format_epoch_day(epoch_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day as '00' to '23'."""
    return F.lpad(F.pmod(epoch_hour(timestamp), F.lit(24)).cast("string"), 2, "0")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional minutes from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MINUTE_MICROS


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal that supports predicate pushdown to Parquet scans."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def is_late(minutes: int = LATE_AFTER_MINUTES) -> Column:
    """Check whether a row landed more than ``minutes`` after its snapshot was taken."""
    return minutes_between("pulled_at", "landed_at") > minutes
