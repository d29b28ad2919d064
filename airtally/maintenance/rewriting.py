"""Rewrite hourly partitions of the flight store to upsert late-arriving rows or compact files."""

from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.functions.clock import epoch_hour
from airtally.operators.hours import TASK_COLUMN, repartition_by_hour
from airtally.operators.lookup import WEIGHT, count_by
from airtally.operators.sieve import build_bloom_filter, split_by_bloom_filter
from airtally.operators.sightings import SIGHTING_KEY, deduplicate_sightings
from airtally.schemas import AIRCRAFT_REPORT_SCHEMA, FLIGHTS_SCHEMA
from airtally.scratch import materialize, staged
from airtally.session import advised_task_bytes
from airtally.sources.partitioned import PartitionedTable
from airtally.sources.snapshots import (
    HOUR_PARTITION_COLUMNS,
    SnapshotStore,
    with_snapshot_time,
)

SMALL_FILE_BYTES = 8 * 1024 * 1024

_ROWS_PER_TASK = 500_000
# Approximate size of one flight row, which consists of numbers and short codes.
_ROW_BYTES = 100
# A merge adds files to a partition, and compacts it once it has more small files than this.
_MAX_SMALL_FILES = 3
_MERGE_OUTCOMES = ("inserted", "updated", "unchanged")
_HOUR_PARTITION_EXPR = "concat('situationdate=', situationdate, '/heure=', heure)"


def load_sightings(store: SnapshotStore, flights: DataFrame) -> None:
    """Populate a store for ``merge_flights`` with the last delivered row per flight and snapshot.

    A single shuffle by time co-locates both a sighting's duplicates and each hour's rows.
    """
    rows_per_hour = dict(flights.groupBy(epoch_hour("pulled_at")).count().collect())
    rows_per_core = ceil(
        sum(rows_per_hour.values()) / store.spark.sparkContext.defaultParallelism
    )
    repartitioned = repartition_by_hour(
        flights, rows_per_hour, min(rows_per_core, _ROWS_PER_TASK)
    )
    store.add(deduplicate_sightings(repartitioned, within=[TASK_COLUMN]), arranged=True)


def merge_flights(store: SnapshotStore, flights: DataFrame) -> DataFrame:
    """Upsert rows into a store keyed by flight and snapshot, keeping the latest ``landed_at``.

    Only partitions with new or replaced rows are rewritten, so a repeated merge rewrites nothing.
    Returns the number of ``inserted``, ``updated`` and ``unchanged`` keys per snapshot; a row that
    differs only in ``landed_at`` counts as unchanged.
    """
    key_columns = [
        F.col(name).cast(store.schema[name].dataType) for name in SIGHTING_KEY
    ]
    with (
        store.writing(),
        # Stage the input: several steps reuse it, and it may be a small subset of a large table.
        staged(store.spark, flights.select(*FLIGHTS_SCHEMA.names)) as incoming,
        staged(
            store.spark, build_bloom_filter(incoming.select(*key_columns), SIGHTING_KEY)
        ) as bloom_filter,
    ):
        return _upsert_flights(store, incoming, bloom_filter)


def compact(store: SnapshotStore, hours: list[str] | None = None) -> DataFrame:
    """Deduplicate by flight and snapshot, keeping the latest ``landed_at``, and compact files.

    Scans ``hours`` (default: all) and rewrites the partitions with duplicates or small files.
    Returns the ``rows_before``, ``exact_repeats`` and ``superseded`` row counts for each hour.
    """
    with store.writing():
        return _compact(store, hours)


def compact_small_files(
    table: PartitionedTable, partitions: list[str] | None = None
) -> list[str]:
    """Compact small files in ``partitions`` (default: all) and return the rewritten partitions.

    Preserves all rows and stored columns, including those not in the declared schema. It therefore
    works on any table, including the stores of a scheduled run, which ``compact`` rejects.
    """
    with table.writing():
        candidates = table.partitions() if partitions is None else partitions
        fragmented = [
            partition for partition in candidates if _is_fragmented(table, partition)
        ]
        if fragmented:
            paths = ((table.root / partition).path for partition in fragmented)
            file_schema = table.spark.read.parquet(*paths, mergeSchema=True).schema
            full_schema = StructType(
                [*file_schema, *(table.schema[name] for name in table.partition_by)]
            )
            full_table = PartitionedTable(
                table.spark, table.root.path, full_schema, table.partition_by
            )
            table.begin(
                full_table.stage(full_table.read(fragmented), uuid4().hex, fragmented)
            )
            table.finish()
    return fragmented


def _upsert_flights(
    store: SnapshotStore, flights: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    hours = store.partitions_of(
        with_snapshot_time(flights.select("pulled_at").distinct())
    )
    candidates, _ = split_by_bloom_filter(
        _read_delivered_rows(store, hours), SIGHTING_KEY, bloom_filter
    )
    with staged(
        store.spark, _compare_with_stored(deduplicate_sightings(flights), candidates)
    ) as compared:
        changed_hours = store.partitions_of(with_snapshot_time(compared.filter("wins")))
        if changed_hours:
            merged = _build_merged_partitions(
                store, changed_hours, compared, bloom_filter
            )
            store.replace(changed_hours, merged, arranged=True)
        counts = (
            F.count_if(F.col("effect") == outcome).alias(outcome)
            for outcome in _MERGE_OUTCOMES
        )
        return materialize(
            compared.filter("effect IS NOT NULL").groupBy("pulled_at").agg(*counts)
        )


def _compare_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer join on the key, returning each pair's later row and its merge ``effect``.

    Unmatched stored rows are kept to avoid scanning the store for them again.
    """
    join_keys = list(SIGHTING_KEY)
    content = F.struct(*AIRCRAFT_REPORT_SCHEMA.names)
    new_df = incoming.select(
        *join_keys, F.col("landed_at").alias("new_at"), content.alias("new")
    )
    old_df = stored.select(
        *join_keys, F.col("landed_at").alias("old_at"), content.alias("old")
    )
    # An uncompacted store may have duplicate keys. A row newer than any duplicate replaces all.
    old_df = old_df.withColumn(
        "oldest_at", F.min("old_at").over(Window.partitionBy(join_keys))
    )
    is_newer = F.expr("new IS NOT NULL AND coalesce(new_at > old_at, true)")
    joined = new_df.join(old_df, join_keys, "full").withColumn("wins", is_newer)
    return joined.selectExpr(
        *join_keys,
        "if(wins, new_at, old_at) AS landed_at",
        "if(wins, new, old) AS content",
        "wins",
        "wins OR coalesce(new_at <= oldest_at, true) AS is_kept",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN wins AND new IS DISTINCT FROM old THEN 'updated'
                WHEN new IS NOT NULL THEN 'unchanged' END AS effect""",
    )


def _build_merged_partitions(
    store: SnapshotStore, hours: list[str], compared: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Build the merged contents of ``hours``, copying most stored rows without a shuffle."""
    retained = with_snapshot_time(compared.filter("is_kept").select("*", "content.*"))
    merged_rows = retained.filter(
        F.col("wins") | F.expr(_HOUR_PARTITION_EXPR).isin(hours)
    ).select(*store.schema.names)
    hours = [hour for hour in hours if (store.root / hour).exists()]
    fragmented = {
        hour for hour in hours if _is_fragmented(store, hour, _MAX_SMALL_FILES)
    }
    _, fragmented_rows = split_by_bloom_filter(
        _read_delivered_rows(store, sorted(fragmented)), SIGHTING_KEY, bloom_filter
    )
    _, passthrough_rows = split_by_bloom_filter(
        _read_delivered_rows(store, sorted(set(hours) - fragmented)),
        SIGHTING_KEY,
        bloom_filter,
    )
    return passthrough_rows.unionByName(
        store.balance(merged_rows.unionByName(fragmented_rows))
    )


def _compact(store: SnapshotStore, hours: list[str] | None) -> DataFrame:
    version_counts = count_by(
        _read_delivered_rows(store, hours), *SIGHTING_KEY, "landed_at"
    )
    sighting_counts = version_counts.groupBy(*SIGHTING_KEY).agg(
        F.sum(WEIGHT).alias("copies"), F.count("*").alias("versions")
    )
    duplicate_stats = materialize(
        with_snapshot_time(sighting_counts)
        .groupBy(*HOUR_PARTITION_COLUMNS, epoch_hour("pulled_at").alias("hour"))
        .agg(
            F.expr("sum(copies) AS rows_before"),
            F.expr("sum(copies - versions) AS exact_repeats"),
            F.expr("sum(versions - 1) AS superseded"),
            F.expr("count(*) AS kept"),
            F.expr("max(copies) AS most_copies"),
        )
    )
    hours_with_duplicates = set(
        store.partitions_of(duplicate_stats.filter("exact_repeats + superseded > 0"))
    )
    hours_to_compact = [
        hour
        for hour in store.partitions_of(duplicate_stats)
        if hour in hours_with_duplicates or _is_fragmented(store, hour)
    ]
    if hours_to_compact:
        store.replace(
            hours_to_compact,
            _build_compacted_partitions(store, hours_to_compact, duplicate_stats),
            arranged=True,
        )
    return duplicate_stats.select(
        *HOUR_PARTITION_COLUMNS, "rows_before", "exact_repeats", "superseded"
    )


def _build_compacted_partitions(
    store: SnapshotStore, hours: list[str], duplicate_stats: DataFrame
) -> DataFrame:
    """Deduplicate ``hours`` using the same shuffle that repartitions them for the write.

    Hours that are mostly duplicates, or where one sighting's duplicates would skew a task, are
    deduplicated before that shuffle.
    """
    rows_per_task = _rows_per_task(store)
    stats_by_hour = {
        "/".join(f"{name}={row[name]}" for name in HOUR_PARTITION_COLUMNS): row
        for row in duplicate_stats.collect()
    }
    rows_per_hour, pre_dedup_hours = {}, set()
    for hour in hours:
        stats = stats_by_hour[hour]
        if stats.rows_before > 2 * stats.kept or stats.most_copies > rows_per_task / 10:
            pre_dedup_hours.add(hour)
        rows_per_hour[stats.hour] = (
            stats.kept if hour in pre_dedup_hours else stats.rows_before
        )
    df = store.read(set(hours) - pre_dedup_hours)
    if pre_dedup_hours:
        df = df.unionByName(deduplicate_sightings(store.read(pre_dedup_hours)))
    return deduplicate_sightings(
        with_snapshot_time(repartition_by_hour(df, rows_per_hour, rows_per_task)),
        within=(*HOUR_PARTITION_COLUMNS, TASK_COLUMN),
    )


def _rows_per_task(store: SnapshotStore) -> int:
    return min(_ROWS_PER_TASK, ceil(advised_task_bytes(store.spark) / _ROW_BYTES))


def _read_delivered_rows(store: SnapshotStore, hours: list[str] | None) -> DataFrame:
    """Read ``hours``, failing at execution time if ``landed_at`` is null.

    This rejects stores of parsed lines, which have no ``landed_at`` to order row versions by.
    """
    null_error = F.raise_error(
        "Rows without landed_at can't be merged into or compacted"
    )
    return store.read(hours).withColumn(
        "landed_at", F.coalesce("landed_at", null_error)
    )


def _is_fragmented(
    table: PartitionedTable, partition: str, max_small_files: int = 1
) -> bool:
    file_count, total_bytes = (table.root / partition).usage()
    return file_count > max_small_files and total_bytes < file_count * SMALL_FILE_BYTES
