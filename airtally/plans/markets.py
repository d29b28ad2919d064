"""Jobs that compare airlines, routes, airports and aircraft across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import airlines, estimates, traffic
from airtally.scratch import scratch_folder
from airtally.sources.partitioned import PartitionedTable
from airtally.sources.tables import InputTables


def airline_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines for each day."""
    tables = InputTables(spark, data_dir)
    return airlines.airline_daily_ranking(tables["flights"], tables["airlines"])


def airline_leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each airline remained the busiest."""
    return airlines.airline_leader_streaks(InputTables(spark, data_dir)["flights"])


def airline_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's flights in progress with its trailing 24-hour window."""
    return airlines.airline_trailing_activity(InputTables(spark, data_dir)["flights"])


def airline_route_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's traffic into domestic, regional and intercontinental."""
    tables = InputTables(spark, data_dir)
    return airlines.airline_route_mix(tables["flights"], tables.clean_airports)


def airline_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airlines that compete on the same routes."""
    return airlines.airline_route_overlap(InputTables(spark, data_dir)["flights"])


def continent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between every pair of continents."""
    tables = InputTables(spark, data_dir)
    return traffic.continent_flows(tables["flights"], tables.clean_airports)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outbound traffic by airport, with subtotals and a grand total."""
    tables = InputTables(spark, data_dir)
    return traffic.traffic_rollup(tables["flights"], tables.clean_airports)


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance of every route flown."""
    tables = InputTables(spark, data_dir)
    return traffic.route_lengths(tables["flights"], tables.clean_airports)


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty busiest airport pairs per day."""
    return traffic.busiest_routes(InputTables(spark, data_dir)["flights"])


def airport_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per airport and day."""
    return traffic.airport_daily_movements(InputTables(spark, data_dir)["flights"])


def manufacturer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's market share per continent of origin."""
    tables = InputTables(spark, data_dir)
    return traffic.manufacturer_share(
        tables["flights"], tables["aircraft_types"], tables.clean_airports
    )


def model_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact route length percentiles per aircraft model."""
    tables = InputTables(spark, data_dir)
    return traffic.model_distance_percentiles(tables["flights"], tables.clean_airports)


def fleet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per airline and date, then estimate daily and overall fleet sizes."""
    sketches = estimates.fleet_sketches(InputTables(spark, data_dir)["flights"])
    folder = scratch_folder(spark, "fleets")
    sketch_table = PartitionedTable(spark, folder, sketches.schema, ["situationdate"])
    sketch_table.append(sketches)
    return estimates.fleet_sizes(sketch_table.read())


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate route length quantiles per continent of origin."""
    tables = InputTables(spark, data_dir)
    return estimates.distance_quantiles(tables["flights"], tables.clean_airports)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: routes that carry a significant share of all traffic."""
    return estimates.frequent_routes(InputTables(spark, data_dir)["flights"])
