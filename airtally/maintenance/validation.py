"""Split flights into a clean table and a quarantine table with per-row rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airtally.functions.clock import utc_date
from airtally.functions.codes import is_known
from airtally.operators.cleaning import FLIGHT_CODES
from airtally.schemas import FLIGHTS_SCHEMA, TEXT, schema
from airtally.sources.partitioned import PartitionedTable


class ValidatedFlights:
    """Valid and rejected flights, in the ``verdict=clean`` and ``verdict=quarantine`` partitions.

    A single write produces both, so the input is scanned once and the two stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        table_schema = schema(
            FLIGHTS_SCHEMA, reasons=ArrayType(TEXT), verdict=TEXT, situationdate=TEXT
        )
        self.table = PartitionedTable(
            spark, path, table_schema, ["verdict", "situationdate"]
        )

    def add(self, flights: DataFrame, change: str | None = None) -> None:
        """Validate rows and append them without modifying their values."""
        rejection_reasons = (
            F.when(is_known(code_column), "").otherwise(f"bad_{role}")
            for role, code_column in FLIGHT_CODES.items()
        )
        validated = flights.withColumn(
            "reasons", F.array_remove(F.array(*rejection_reasons), "")
        ).withColumns(
            {
                "verdict": F.expr("if(size(reasons) = 0, 'clean', 'quarantine')"),
                "situationdate": utc_date("pulled_at"),
            }
        )
        self.table.append(validated, change)

    def clean(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.table.read(["verdict=clean"]).select(*FLIGHTS_SCHEMA.names)

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation, each with all its rejection ``reasons``."""
        return self.table.read(["verdict=quarantine"]).select(
            *FLIGHTS_SCHEMA.names, "reasons"
        )

    def account(self) -> DataFrame:
        """Count stored rows per snapshot by verdict and reason; a row may have several reasons."""
        code_columns = ", ".join(FLIGHT_CODES.values())
        metric_conditions = {
            "total_rows": "true",
            "kept_rows": "verdict = 'clean'",
            "rejected_rows": "verdict = 'quarantine'",
            **{
                f"bad_{role}": f"array_contains(reasons, 'bad_{role}')"
                for role in FLIGHT_CODES
            },
            "kept_with_empty_code": f"verdict = 'clean' AND '' IN ({code_columns})",
        }
        return (
            self.table.read()
            .groupBy("pulled_at")
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in metric_conditions.items()
                )
            )
        )
