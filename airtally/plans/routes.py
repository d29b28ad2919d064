"""Graph analytics jobs on the route network."""

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import network
from airtally.sources.tables import InputTables


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return network.airport_pagerank(InputTables(spark, data_dir)["flights"])


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's network."""
    return network.airline_network_components(InputTables(spark, data_dir)["flights"])


def fewest_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs from each airline's hub to its other airports."""
    return network.fewest_legs_from_hub(InputTables(spark, data_dir)["flights"])


def shortest_distance_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from the best connected airport to every other."""
    tables = InputTables(spark, data_dir)
    return network.shortest_distance_from_hub(tables["flights"], tables.clean_airports)


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each airport from the busiest one."""
    return network.earliest_arrival_from_hub(InputTables(spark, data_dir)["flights"])


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports whose flights mostly stay within the group."""
    return network.airport_communities(InputTables(spark, data_dir)["flights"])
