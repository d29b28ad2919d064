"""Parse the raw JSON lines of the three feeds into typed rows.

A ``lines`` DataFrame has ``line_id``, ``file_name``, ``pulled_at`` and the ``payload`` text. A line
that is exactly one JSON object yields one row regardless of content; any other line is malformed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, MapType, StructType

from airtally.functions import json_lines
from airtally.schemas import (
    AIRCRAFT_REPORT_SCHEMA,
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    LONG,
    TEXT,
    schema,
)
from airtally.sources.files import input_files_fit

LINE_ERROR_TYPES = ("blank", "broken_object", "not_an_object")

# Valid timestamp range in epoch seconds, from the start of year 1 to the end of year 9999.
_EARLIEST = -62_135_596_800
_LATEST = 253_402_300_799
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Feed:
    """Schema and parsing rules for one feed.

    ``fallback_keys`` maps a column to the JSON key to use when its own key is missing or null. If
    ``keeps_extra`` is set, keys not declared in ``columns`` are kept in the ``extra`` map column.
    """

    name: str
    columns: StructType
    fallback_keys: Mapping[str, str] = field(default_factory=dict)
    keeps_extra: bool = False

    @property
    def keys(self) -> list[str]:
        """The JSON keys that map to a column, including fallback keys."""
        return [*self.columns.names, *self.fallback_keys.values()]

    @property
    def table(self) -> str:
        """The name of the input table containing this feed's lines."""
        return "flight_lines" if self.name == "flights" else "list_lines"

    @property
    def file_patterns(self) -> list[str]:
        """Glob patterns matching this feed's raw files."""
        return [
            f"{self.name}-[0-9]*.{extension}" for extension in ("jsonl", "jsonl.gz")
        ]

    @property
    def row_schema(self) -> StructType:
        """The output schema of ``parse``."""
        extra = {"extra": MapType(TEXT, TEXT)} if self.keeps_extra else {}
        return schema(schema(line_id=LONG, pulled_at=TIMESTAMP), self.columns, **extra)

    def own_lines(self, df: DataFrame) -> DataFrame:
        """Filter the input table to this feed's lines."""
        return df.filter(F.col("feed") == self.name) if "feed" in df.columns else df

    def parse(self, lines: DataFrame) -> DataFrame:
        """Return one uncleaned row per valid line. Input timestamps are integer epoch seconds."""
        return self._with_values(self._found(lines).filter("found IS NOT NULL"))

    def sort_out(self, lines: DataFrame) -> DataFrame:
        """Parse and validate in a single pass, returning one row per line.

        Valid lines populate the columns of ``parse``. Malformed lines populate ``fault``,
        ``file_name`` and ``payload`` instead.
        """
        error_details = {name: F.col(name) for name in ("file_name", "payload")}
        error_details["fault"] = _classify_line_error()
        error_cols = (
            F.when(F.isnull("found"), col).alias(name)
            for name, col in error_details.items()
        )
        return self._with_values(self._found(lines), *error_cols)

    @property
    def _kinds(self) -> dict[str, DataType]:
        dtypes = {column.name: column.dataType for column in self.columns}
        return dtypes | {key: dtypes[name] for name, key in self.fallback_keys.items()}

    def _found(self, lines: DataFrame) -> DataFrame:
        json_types = {key: _json_type_name(dtype) for key, dtype in self._kinds.items()}
        # Filters on a generator's output are not pushed down, which avoids parsing the JSON twice.
        parsed = F.explode(
            F.array(json_lines.extract_object_values("payload", json_types))
        )
        return _repartition_if_small(lines).withColumn("found", parsed)

    def _with_values(self, parsed_df: DataFrame, *additional_cols: Column) -> DataFrame:
        dtypes = self._kinds
        fields = {key: f"found.`{index}`" for index, key in enumerate(dtypes)}
        values = {
            key: F.expr(_null_if_non_finite(fields[key], dtype))
            for key, dtype in dtypes.items()
        }
        for name, key in self.fallback_keys.items():
            values[name] = F.coalesce(values[name], values.pop(key))
        if self.keeps_extra:
            non_null_count = F.expr(
                " + ".join(f"int({name} IS NOT NULL)" for name in fields.values())
            )
            has_no_extra_keys = (
                json_lines.member_count_upper_bound("payload") == non_null_count
            )
            extra = json_lines.extract_extra_members("payload", self.keys)
            values["extra"] = F.when(has_no_extra_keys, F.create_map()).when(
                F.isnotnull("found"), extra
            )
        value_cols = (value.alias(name) for name, value in values.items())
        return parsed_df.select("line_id", "pulled_at", *value_cols, *additional_cols)


def _repartition_if_small(lines: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores. Larger inputs aren't shuffled.

    A few compressed files can hold a lot of text yet produce only a few tasks.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    is_small = input_files_fit(lines, parallelism * _MIN_SPLIT_BYTES)
    return lines.repartition(parallelism, "line_id") if is_small else lines


def _json_type_name(dtype: DataType) -> str:
    return (LONG if dtype == TIMESTAMP else dtype).simpleString()


def _null_if_non_finite(expr: str, dtype: DataType) -> str:
    if dtype == TIMESTAMP:
        return f"timestamp_seconds(if({expr} BETWEEN {_EARLIEST} AND {_LATEST}, {expr}, NULL))"
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)" if dtype == DOUBLE else expr


FLIGHT_FEED = Feed(
    "flights", schema(schema(flight_id=LONG), AIRCRAFT_REPORT_SCHEMA), keeps_extra=True
)
AIRPORT_FEED = Feed("airports", AIRPORTS_SCHEMA)
AIRLINE_FEED = Feed(
    "airlines", AIRLINES_SCHEMA, {"name": "Name", "code": "Code", "icao": "ICAO"}
)
FEEDS = (FLIGHT_FEED, AIRPORT_FEED, AIRLINE_FEED)


def filter_parsable(lines: DataFrame) -> DataFrame:
    """Return the lines whose payload is exactly one JSON object."""
    return lines.filter(json_lines.is_json_object("payload"))


def line_error() -> Column:
    """Return one of ``LINE_ERROR_TYPES``, or null if valid. Most broken objects are truncated."""
    return F.when(~json_lines.is_json_object("payload"), _classify_line_error())


def _classify_line_error() -> Column:
    payload = F.col("payload")
    return (
        F.when(payload.rlike(r"\A\s*+\z"), "blank")
        .when(payload.rlike(r"\A\s*+[^{]"), "not_an_object")
        .otherwise("broken_object")
    )


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], feed: Feed
) -> DataFrame:
    """Read lines, without ``line_id``, from files named ``<feed>-<pull epoch seconds>*.jsonl``.

    The files may be gzip-compressed. Files with any other name are ignored, so uploads can use a
    temporary name.
    """
    text_df = reader.option(
        "pathGlobFilter", f"{{{','.join(feed.file_patterns)}}}"
    ).text(paths)
    file_name = F.col("_metadata.file_name")
    epoch_seconds = F.regexp_extract(file_name, "-([0-9]+)", 1).cast("long")
    return text_df.select(
        file_name,
        F.timestamp_seconds(epoch_seconds).alias("pulled_at"),
        F.col("value").alias("payload"),
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that is unique within one read of the files."""
    return lines.withColumn("line_id", F.monotonically_increasing_id())
