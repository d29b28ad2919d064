"""Read the input tables of a data directory.

Each table is stored as ``<name>.parquet``. If that path is missing, the flight, airport and airline
tables fall back to the snapshot stores that a scheduled run writes to the same directory.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airtally import schemas
from airtally.operators.cleaning import CountryLookups, clean_airports
from airtally.sources.files import Location
from airtally.sources.landed import Feed
from airtally.sources.snapshots import SnapshotStore

# Maps each table that holds a full snapshot history to its feed.
_HISTORY_TABLE_FEEDS = {
    "flights": "flights",
    "airport_pulls": "airports",
    "airline_pulls": "airlines",
}
_CURRENT_LISTS = ("airports", "airlines")


class InputTables:
    """Lazy table reader with explicit schemas: ``InputTables(spark, data_dir)["flights"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = Location(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        table_path = self._folder / f"{name}.parquet"
        store_path = self._folder / _HISTORY_TABLE_FEEDS.get(name, name)
        if (
            name in (*_HISTORY_TABLE_FEEDS, *_CURRENT_LISTS)
            and not table_path.exists()
            and store_path.exists()
        ):
            return self._from_store(name, store_path)
        return self._spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            table_path.path
        )

    def _from_store(self, name: str, store_path: Location) -> DataFrame:
        """Read a table from its snapshot store.

        Raw lines have no arrival time, so a null ``landed_at`` defaults to the snapshot time and
        the row counts as on time.
        """
        table_schema = schemas.TABLE_SCHEMAS[name]
        store = SnapshotStore(self._spark, store_path.path, table_schema)
        df = store.latest() if name in _CURRENT_LISTS else store.read()
        time_exprs = {
            "pulled_at": "current_datetime",
            "landed_at": "nvl(landed_at, current_datetime)",
        }
        return df.selectExpr(
            *(f"{time_exprs.get(c, c)} AS {c}" for c in table_schema.names)
        )

    def lines(self, feed: Feed) -> DataFrame:
        """Return the raw lines of a feed."""
        return feed.own_lines(self[feed.table])

    def pulled_feeds(self) -> dict[str, DataFrame]:
        """Return the full snapshot history of each feed, keyed by feed name."""
        return {feed: self[table] for table, feed in _HISTORY_TABLE_FEEDS.items()}

    @cached_property
    def countries(self) -> CountryLookups:
        """The three lookup tables that map a country name to its continent."""
        return CountryLookups(
            self["country_overrides"], self["country_codes"], self["code_continents"]
        )

    @cached_property
    def clean_airports(self) -> DataFrame:
        """The current airport list, cleaned and enriched with continents."""
        return clean_airports(self["airports"], self.countries)
