"""Split a table into batches by arrival time.

Each batch is a range filter that is pushed down to the Parquet scan, so a table sorted by arrival
time is read roughly once across all batches.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import (
    DAY_MICROS,
    format_epoch_day,
    epoch_day,
    timestamp_literal,
)


def _filter_landed_between(
    df: DataFrame, start: int, end: int, arrival_col: str = "landed_at"
) -> DataFrame:
    return df.filter(
        (F.col(arrival_col) >= timestamp_literal(start))
        & (F.col(arrival_col) < timestamp_literal(end))
    )


def split_by_landing_date(flights: DataFrame) -> dict[str, DataFrame]:
    """Split flights into one batch per UTC date of ``landed_at``, oldest first."""
    days = flights.select(epoch_day("landed_at").alias("day")).distinct()
    return {
        date: _filter_landed_between(flights, day * DAY_MICROS, (day + 1) * DAY_MICROS)
        for day, date in sorted(days.select("day", format_epoch_day("day")).collect())
    }


def split_by_arrival_period(
    df: DataFrame, waves: int, arrival_col: str = "landed_at"
) -> dict[str, DataFrame]:
    """Split ``df`` into up to ``waves`` equal-length intervals of ``arrival_col``, oldest first."""
    arrival_micros = F.unix_micros(arrival_col)
    min_micros, max_micros = df.select(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return {}
    bounds = sorted(
        {
            min_micros + (max_micros + 1 - min_micros) * i // waves
            for i in range(waves + 1)
        }
    )
    return {
        f"wave-{index}": _filter_landed_between(df, start, end, arrival_col)
        for index, (start, end) in enumerate(pairwise(bounds))
    }


def list_pull_times(pulls: DataFrame) -> list[int]:
    """Return the distinct ``pulled_at`` values in epoch microseconds, oldest first."""
    return sorted(
        row[0] for row in pulls.select(F.unix_micros("pulled_at")).distinct().collect()
    )
