"""Repartition flight rows by snapshot hour, keeping all rows of a sighting in one partition.

A rebalance by hour splits large hours arbitrarily, so grouping by sighting would need another shuffle.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import epoch_hour
from airtally.operators.sightings import SIGHTING_KEY

TASK_COLUMN = "write_task"


def repartition_by_hour(
    flights: DataFrame, row_counts: Mapping[int, int], rows_per_task: int
) -> DataFrame:
    """Shuffle the rows and add ``TASK_COLUMN``. ``row_counts`` maps epoch hours to row counts.

    An hour exceeding ``rows_per_task`` is split evenly by sighting key. A smaller one is not split
    and may share a task with adjacent hours. Hours not in ``row_counts`` go to the first task.
    """
    spark = flights.sparkSession
    # Packing whole hours gives uneven tasks, so aim for two tasks per core to balance the load.
    target_task_rows = min(
        rows_per_task,
        sum(row_counts.values()) / (2 * spark.sparkContext.defaultParallelism),
    )
    layout_rows = []
    num_tasks = 0
    remaining_capacity = 0
    for hour in sorted(row_counts.keys() - {None}):
        num_splits = ceil(row_counts[hour] / rows_per_task)
        if row_counts[hour] > remaining_capacity:
            num_tasks = num_tasks + num_splits
            remaining_capacity = target_task_rows
        remaining_capacity -= row_counts[hour]
        layout_rows.append(f"({hour}L, {num_tasks - num_splits}, {num_splits})")
    if not layout_rows:
        return flights.withColumn(TASK_COLUMN, F.lit(0))
    # Safe to broadcast: this table has one small row per hour, regardless of flight volume.
    layout = spark.sql(
        f"VALUES {', '.join(layout_rows)} AS layout(task_hour, first_task, parts)"
    )
    joined = flights.join(
        F.broadcast(layout), epoch_hour("pulled_at") == layout.task_hour, "left"
    )
    task_id = layout.first_task + F.pmod(F.hash(*SIGHTING_KEY), layout.parts)
    assigned = joined.select(
        *flights.columns, F.coalesce(task_id, F.lit(0)).alias(TASK_COLUMN)
    )
    return assigned.repartitionById(num_tasks, TASK_COLUMN)
