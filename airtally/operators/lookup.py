"""Weighted counting, and joins to lookup tables that may have duplicate keys.

A *weighted* DataFrame has a ``weight`` column: each row represents that many identical rows. Lookup
joins keep it exact and small: duplicate lookup rows multiply the weight instead of adding rows.
"""

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHT = "weight"

BROADCAST_LIMIT_SETTING = "spark.airtally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_FIELD_OVERHEAD_BYTES = 16

_broadcast_decisions: WeakKeyDictionary[DataFrame, bool] = WeakKeyDictionary()


def count_by(df: DataFrame, *keys: Column | str, name: str = WEIGHT) -> DataFrame:
    """Count rows per combination of ``keys``, summing the weights if ``df`` is already weighted."""
    count_expr = f"sum({WEIGHT})" if WEIGHT in df.columns else "count(*)"
    return df.groupBy(*keys).agg(F.expr(f"{count_expr} AS {name}"))


def count_for_lookup(
    lookup_tables: Sequence[DataFrame], df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return weighted rows of ``keys``, ready to be joined to ``lookup_tables`` and aggregated.

    If every table can be broadcast, nothing is shuffled yet and each row gets weight 1. If a larger
    table requires a shuffle, the rows are pre-aggregated to reduce skew from hot keys.
    """
    if WEIGHT in df.columns:
        return df
    if all(map(fits_broadcast, lookup_tables)):
        return df.select(*keys, F.expr(f"1L AS {WEIGHT}"))
    return count_by(df, *keys)


def weighted_count_if(condition: Column) -> Column:
    """Return the total weight of the rows that meet ``condition``, or 0 if none do."""
    return F.sum(F.when(condition, F.col(WEIGHT)).otherwise(0))


def weighted_mean(name: str) -> Column:
    """Return the weighted mean of a column's non-null values, or null if there are none."""
    return F.expr(
        f"try_divide(sum({name} * {WEIGHT}), sum(if({name} IS NULL, 0, {WEIGHT})))"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum decoded size of a broadcast lookup table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the table is within the limit; cached per table.

    The optimizer multiplies the sizes of joined tables, so it can estimate a small table with a few
    joined columns at terabytes. File size is also unreliable, since duplicate rows can compress
    a thousandfold. The decoded size is measured instead.
    """
    if table not in _broadcast_decisions:
        conf = table.sparkSession.conf
        limit = broadcast_limit(table.sparkSession)
        is_broadcast_enabled = not conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        _broadcast_decisions[table] = (
            is_broadcast_enabled and _estimate_decoded_bytes(table) <= limit
        )
    return _broadcast_decisions[table]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table fits, and a sort-merge join otherwise."""
    return table.hint(_choose_join_strategy(table))


def _choose_join_strategy(table: DataFrame) -> str:
    """Return a join hint. Without one, Spark would broadcast a large table whose files are small."""
    return "broadcast" if fits_broadcast(table) else "merge"


def _estimate_decoded_bytes(table: DataFrame) -> int:
    fields = ", ".join(f"cast(`{name}` AS string)" for name in table.columns)
    overhead = _FIELD_OVERHEAD_BYTES * len(table.columns)
    size = table.selectExpr(f"sum(octet_length(concat_ws('', {fields})) + {overhead})")
    return size.first()[0] or 0


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, Column | str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to the lookup ``table`` and add ``columns``.

    ``on`` maps join keys in ``df`` to those in ``table``; ``columns`` maps new names to values.
    Duplicate keys in the table multiply rows, or weights if ``df`` is weighted. A small table is
    broadcast; a larger one is shuffled, and adaptive query execution splits skewed partitions.
    """
    projection = {**on, **columns}
    is_weighted = WEIGHT in df.columns
    lookup = table.select(*projection.values()).toDF(*projection)
    if is_weighted:
        # Aggregate a broadcastable table in a single partition to avoid a shuffle.
        lookup = count_by(
            lookup.coalesce(1) if fits_broadcast(table) else lookup,
            *projection,
            name="copies",
        )
    joined = df.join(lookup.hint(_choose_join_strategy(table)), list(on), how)
    if not is_weighted:
        return joined
    return joined.withColumn(WEIGHT, F.expr(f"{WEIGHT} * coalesce(copies, 1)")).drop(
        "copies"
    )
