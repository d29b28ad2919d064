"""An index for looking up flight attributes by id, without knowing the flight's date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.schemas import LONG, schema
from airtally.sources.partitioned import PartitionedTable

_BLOCK_BITS = 16
_NUM_PARTITIONS = 256


class FlightIndex(PartitionedTable):
    """An append-only table keyed by ``flight_id`` and partitioned by blocks of consecutive ids.

    A batch reads only the partitions containing its ids. With sequential ids these are few, even
    if a late-arriving row has a much older id. Blocks map to a fixed number of partitions, so with
    scattered ids a large batch scans all of this narrow table, but the results remain correct.
    """

    def __init__(self, spark: SparkSession, path: str, value_schema: StructType):
        super().__init__(
            spark,
            path,
            schema(schema(flight_id=LONG), value_schema, block=LONG),
            ["block"],
        )

    def around(self, flights: DataFrame) -> DataFrame:
        """Return all index entries in the partitions that these flights map to."""
        return self.read(self.partitions_of(_with_block(flights))).drop("block")

    def add(self, entries: DataFrame, change_id: str | None = None) -> None:
        """Append entries to the index."""
        self.replace([], _with_block(entries), change_id)


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "block", F.pmod(F.shiftright("flight_id", _BLOCK_BITS), _NUM_PARTITIONS)
    )
