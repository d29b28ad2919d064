"""Builders for small test tables. All names, codes and data errors are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airtally.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 30, tzinfo=UTC)
MICROSECOND_IN_MINUTES = 1 / 60_000_000

COUNTRIES = {
    "country_codes": [
        ("Norland", "NO"),
        ("Nordia", "NA"),
        ("Sudland", "SU"),
        ("Twice", "NO"),
    ],
    "country_overrides": [("Sud Land", "SU"), ("sud land", "NO"), ("Twice", "XX")],
    "code_continents": [
        ("NO", "North"),
        ("NA", "North"),
        ("SU", "South"),
        ("EM", "Empty"),
    ],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "N/A",
    " padded ",
    'a "quoted", name',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    "\\N",
    '""',
    "Zebra",
    "apple",
    "￮",
    "\U0001f6eb",
]
# Synthetic, deliberately malformed input lines.
MALFORMED_LINES = [
    "",
    " \t",
    '{"flight_id": 1, "name": "cut',
    '{"flight_id": 1} and more',
    '{"flight_id": 1}{"flight_id": 2}',
    '{"flight_id": 1},{"flight_id": 2}',
    '{"flight_id": 1}]}',
    '[{"flight_id": 1}]',
    "{'flight_id': 1}",
    "{flight_id: 1}",
    '{"altitude": 007}',
    "null",
    "17",
    '"text"',
    "<html>502</html>",
]


def at_minute(minutes: float) -> datetime:
    """Return ``START`` plus ``minutes``. Use ``MICROSECOND_IN_MINUTES`` to add one microsecond."""
    return START + timedelta(minutes=minutes)


def make_flight(
    flight_id: int,
    minute: float = 0,
    delay: float = 1,
    route: str = "AAA-BBB",
    **columns,
):
    """Build a valid airborne flight row, pulled at ``minute`` and received ``delay`` minutes later."""
    origin, destination = route.split("-")
    return {
        "flight_id": flight_id,
        "pulled_at": at_minute(minute),
        "landed_at": at_minute(minute + delay),
        "reported_at": at_minute(minute),
        "airline_icao": "ONE",
        "origin_airport_iata": origin,
        "destination_airport_iata": destination,
        "aircraft_code": "M1",
        "icao_24bit": "ABC123",
        "latitude": 0.0,
        "longitude": 0.0,
        "altitude": 30_000,
        "heading": 90,
        "ground_speed": 450,
        "vertical_speed": 0,
        "on_ground": 0,
    } | columns


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples, using an input table's schema."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are left empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate tables with nulls, duplicates, ties, skewed keys and boundary values."""
    rng = random.Random(seed)
    airports = _make_edge_case_airports(rng)
    airlines = _make_edge_case_airlines(rng)
    flights = _make_edge_case_flights(rng)
    return COUNTRIES | {
        "flights": flights,
        "flight_lines": _make_flight_lines(flights),
        "list_lines": _make_list_lines(airports, airlines),
        "airports": airports,
        "airlines": airlines,
        "airport_pulls": _make_pulls(
            rng, airports, (None, "N/A", "N/A", None, None, None, None)
        ),
        "airline_pulls": _make_pulls(rng, airlines, ("Nobody", None, "N/A")),
        "aircraft_types": [
            (code, manufacturer, None)
            for code, manufacturer in zip(
                ["M1", "M1", "M2", "M2", "M3", "N/A", None],
                ["Alpha", "Alpha", "alpha", "Beta", None, "Gamma", "Delta"],
            )
        ],
        "airline_homes": [("ONE", "Norland")] * 2
        + [("TWO", "Sudland"), ("TWO", None), ("", "")],
    }


def _make_flight_lines(flights: list[dict]) -> list[tuple]:
    """Serialize the flights as raw JSON lines, followed by the malformed lines."""

    def to_json(row: dict) -> str:
        values = row | {
            "reported_at": row["reported_at"] and int(row["reported_at"].timestamp())
        }
        del values["pulled_at"], values["landed_at"]
        return json.dumps(values).replace("NaN", '"N/A"').replace("Infinity", "1e999")

    raw_lines = [(row["pulled_at"], to_json(row)) for row in flights]
    raw_lines += [(at_minute(0), line) for line in MALFORMED_LINES]
    return [
        (line_id, f"flights-{line_id % 2}.jsonl", *line)
        for line_id, line in enumerate(raw_lines)
    ]


def _make_list_lines(airports: list[tuple], airlines: list[tuple]) -> list[tuple]:
    """Serialize two snapshots of each list as raw JSON lines. Only the later one is complete."""
    feeds = {
        "airports": (TABLE_SCHEMAS["airports"].names, airports),
        "airlines": (["Name", "code", "ICAO"], airlines),
    }
    raw_lines = []
    for feed, (keys, rows) in feeds.items():
        payloads = [json.dumps(dict(zip(keys, row))) for row in rows]
        for minute, lines in ((0, payloads[:4]), (20, payloads + MALFORMED_LINES)):
            raw_lines += [
                (feed, f"{feed}-{minute}.jsonl", at_minute(minute), line)
                for line in lines
            ]
    return [(line_id, *line) for line_id, line in enumerate(raw_lines)]


def _make_edge_case_airports(rng: random.Random) -> list[tuple]:
    airports = [
        ("AAA", "I1", "10.0", "20.0", "Norland"),
        ("AAA", "I2", " 10.5 ", "+20.5", "Nordia"),
        ("BBB", "I3", "-10.0", "-160.0", "Sudland"),
        ("CCC", "", "89.99", "179.99", "sud land"),
        ("DDD", "n/a", "0", "-180", "Sud Land"),
        ("DDD", "N/A", "0", "179.5", "Sudland"),
        ("EEE", "I4", "NaN", "3,5", "Norland"),
        ("FFF", "I5", "120.5", "400", "Norland"),
        ("GGG", None, "1", "1", "Norland"),
        ("HHH", "I6", "1.", "1e0", "Twice"),
        ("III", "I7", "", "Infinity", None),
        ("JJJ", "I8", "1e999", "5d", "Norland"),
        ("", "I9", "-1", "-1", "Nordia"),
        ("N/A", "I10", " N/A ", "2", "Norland"),
        (None, "I11", None, "2", "Norland"),
    ]
    rows = [
        (rng.choice(EDGE_CASE_TEXTS), *airport, rng.choice([None, "12"]))
        for airport in airports
    ]
    return rows + rng.sample(rows, 5)


def _make_edge_case_airlines(rng: random.Random) -> list[tuple]:
    codes = ["ONE", "ONE", "TWO", "TRI", "FOR", "", "n/a", "N/A", None]
    rows = [
        (rng.choice(EDGE_CASE_TEXTS), rng.choice([None, "", "X1"]), code)
        for code in codes
    ]
    return rows + rng.sample(rows, 3) + [(rows[2][0], None, "one")]


def _make_pulls(
    rng: random.Random, rows: list[tuple], invalid_row: tuple
) -> list[tuple]:
    pulls = [(at_minute(rng.choice([700, 5000])), *invalid_row)]
    for minute in (30, 120, 1440, 1500, 4320):
        for row in rng.sample(rows, len(rows) - 3):
            name = rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.2 else row[0]
            pulls.append((at_minute(minute), name, *row[1:]))
    return pulls


def _make_edge_case_flights(rng: random.Random) -> list[dict]:
    snapshot_minutes = [
        0,
        30,
        45,
        75,
        165,
        255 + MICROSECOND_IN_MINUTES,
        1440 - MICROSECOND_IN_MINUTES,
        1440,
        1470,
        4320,
        4330,
        4350,
    ]
    delays = [
        0,
        1,
        1,
        1,
        30,
        30 + MICROSECOND_IN_MINUTES,
        120,
        120 + MICROSECOND_IN_MINUTES,
        3000,
        -5,
    ]
    airports = (
        ["AAA"] * 6
        + [letter * 3 for letter in "BBBCCDDEFGHIJZ"]
        + ["", "aaa", "N/A", None]
    )
    column_values = {
        "airline_icao": ["ONE"] * 5
        + ["TWO", "TWO", "TRI", "FOR", "NEW", "one", "", "N/A", None],
        "origin_airport_iata": airports,
        "destination_airport_iata": airports,
        "aircraft_code": ["M1", "M1", "M2", "M3", "M4", "", "N/A", None],
        "icao_24bit": ["ABC123"] * 3
        + ["00000A", "00000B", "abc123", "ABC123\n", "N/A", None],
        "registration": [None],
        "callsign": EDGE_CASE_TEXTS,
        "altitude": [0, 1000, 20_000, 35_000, None, 2**31 - 1, -(2**31)],
        "heading": [0, 90, 359, -720, None],
        "ground_speed": [0, 250, 480, -1, None],
        "vertical_speed": [0, 0, 1500, -1500, None, -(2**31)],
        "on_ground": [0, 0, 0, 1, 1, 2, None],
    }
    rows_by_key = {}
    for flight_id in [2**63 - 1] * 12 + list(range(-3, 90)):
        row = {name: rng.choice(values) for name, values in column_values.items()}
        start_index = rng.randrange(len(snapshot_minutes))
        for minute in rng.choices(
            snapshot_minutes[start_index : start_index + 4], k=rng.randint(1, 7)
        ):
            if rng.random() < 0.7:
                changed_column = rng.choice(list(column_values))
                row |= {changed_column: rng.choice(column_values[changed_column])}
                row["latitude"], row["longitude"] = _make_edge_case_position(rng)
                row["reported_at"] = rng.choice(
                    [at_minute(minute), at_minute(minute), at_minute(0), None]
                )
            delay = rng.choice(delays)
            rows_by_key[flight_id, minute, delay] = make_flight(
                flight_id, minute, delay, **row
            )
    unique_rows = list(rows_by_key.values())
    rows_with_duplicates = (
        unique_rows + rng.choices(unique_rows, k=40) + [unique_rows[-1]] * 30
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _make_edge_case_position(rng: random.Random) -> tuple[float | None, float | None]:
    return rng.choice(
        [
            (0.0, 0.0),
            (-0.0, 0.0),
            (rng.uniform(-1, 1), rng.uniform(-1, 1)),
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
            (rng.uniform(89.5, 90), rng.uniform(-180, 180)),
            (90.0, rng.choice([-45.0, 10.0])),
            (0.1, rng.choice([-180.0, 180.0, 179.9, -179.9])),
            rng.choice([(math.nan, 1.0), (None, 1.0), (91.0, 0.0), (0.0, math.inf)]),
        ]
    )
