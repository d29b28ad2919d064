"""Explicit schemas for all inputs, which avoid the extra pass needed for schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


AIRCRAFT_REPORT_SCHEMA = schema(
    reported_at=TIMESTAMP,
    airline_icao=TEXT,
    origin_airport_iata=TEXT,
    destination_airport_iata=TEXT,
    aircraft_code=TEXT,
    icao_24bit=TEXT,
    registration=TEXT,
    callsign=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    heading=INT,
    ground_speed=INT,
    vertical_speed=INT,
    on_ground=INT,
)
FLIGHTS_SCHEMA = schema(
    schema(flight_id=LONG, pulled_at=TIMESTAMP, landed_at=TIMESTAMP),
    AIRCRAFT_REPORT_SCHEMA,
)
AIRPORTS_SCHEMA = schema(
    name=TEXT,
    iata=TEXT,
    icao=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    country=TEXT,
    altitude=TEXT,
)
AIRLINES_SCHEMA = schema(name=TEXT, code=TEXT, icao=TEXT)

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "airport_pulls": schema(schema(pulled_at=TIMESTAMP), AIRPORTS_SCHEMA),
    "airline_pulls": schema(schema(pulled_at=TIMESTAMP), AIRLINES_SCHEMA),
    "flight_lines": schema(
        line_id=LONG, file_name=TEXT, pulled_at=TIMESTAMP, payload=TEXT
    ),
    "list_lines": schema(
        line_id=LONG, feed=TEXT, file_name=TEXT, pulled_at=TIMESTAMP, payload=TEXT
    ),
    "country_codes": schema(country=TEXT, code=TEXT),
    "country_overrides": schema(country=TEXT, code=TEXT),
    "code_continents": schema(code=TEXT, continent=TEXT),
    "aircraft_types": schema(aircraft_code=TEXT, manufacturer=TEXT, model_name=TEXT),
    "airline_homes": schema(icao=TEXT, country=TEXT),
}

ORIGIN = "origin_airport_iata"
DESTINATION = "destination_airport_iata"
AIRLINE = "airline_icao"
