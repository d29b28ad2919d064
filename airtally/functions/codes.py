"""Validation of the feed's code columns. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's sentinel for a missing value.
MISSING = "N/A"


def is_known(*columns: str) -> Column:
    """Check that none of the columns is null or the ``MISSING`` sentinel. Never returns null."""
    conditions = (
        f"`{column}` IS NOT NULL AND `{column}` != '{MISSING}'" for column in columns
    )
    return F.expr(" AND ".join(conditions))


def known_or_null(column: str) -> Column:
    """Replace the ``MISSING`` sentinel with null."""
    return F.nullif(F.col(column), F.lit(MISSING))


def is_aircraft_address(column: str = "icao_24bit") -> Column:
    """Check whether the column is exactly six upper-case hexadecimal digits."""
    return F.col(column).rlike(r"\A[0-9A-F]{6}\z")
