"""Jobs that answer the traffic questions per snapshot and return the counts behind the rankings."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import questions, report
from airtally.sources.tables import InputTables


def top_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most flights in progress."""
    tables = InputTables(spark, data_dir)
    return questions.top_airline(tables["flights"], tables["airlines"])


def regional_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most regional (same-continent) flights for each continent."""
    tables = InputTables(spark, data_dir)
    return questions.regional_leader(
        tables["flights"], tables["airlines"], tables.clean_airports
    )


def longest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight in progress with the longest route."""
    tables = InputTables(spark, data_dir)
    return questions.longest_route(tables["flights"], tables.clean_airports)


def average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean route length per continent of origin."""
    tables = InputTables(spark, data_dir)
    return questions.average_distance(tables["flights"], tables.clean_airports)


def top_airline_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline name with the most flights, summed over all codes that share it."""
    tables = InputTables(spark, data_dir)
    return questions.top_airline_name(tables["flights"], tables["airlines"])


def top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft manufacturer with the most flights."""
    tables = InputTables(spark, data_dir)
    return questions.top_manufacturer(tables["flights"], tables["aircraft_types"])


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used models per country of origin, sorted for display."""
    tables = InputTables(spark, data_dir)
    ranked = questions.top_models(
        tables["flights"], tables["airlines"], tables.clean_airports
    )
    return ranked.orderBy("pulled_at", "country", "rank")


def top_models_by_airline_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used models per airline home country."""
    tables = InputTables(spark, data_dir)
    return questions.top_models_by_airline_country(
        tables["flights"], tables["airline_homes"]
    )


def airborne_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the six answers, excluding duplicate rows, duplicate codes and grounded aircraft."""
    tables = InputTables(spark, data_dir)
    answers = report.airborne_answers(
        tables["flights"], tables["airlines"], tables.clean_airports
    )
    return report.build_report(answers)


def airline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in progress per airline code."""
    return questions.airline_counts(InputTables(spark, data_dir)["flights"])


def regional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regional flights per continent and airline name."""
    tables = InputTables(spark, data_dir)
    return questions.regional_counts(
        tables["flights"], tables["airlines"], tables.clean_airports
    )


def airline_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in progress per airline name."""
    tables = InputTables(spark, data_dir)
    return questions.airline_name_counts(tables["flights"], tables["airlines"])


def model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in progress per country of origin and model."""
    tables = InputTables(spark, data_dir)
    return questions.model_counts(
        tables["flights"], tables["airlines"], tables.clean_airports
    )
