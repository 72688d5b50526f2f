"""Graph analytics jobs over the stop network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import graph
from routeloom.sources.parquet import read_parquet_feed


def station_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stop's root station, flagging cycles and dangling parent references."""
    return graph.station_roots(read_parquet_feed(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stop graph's connected components. Small components indicate isolated routes."""
    return graph.network_components(read_parquet_feed(spark, data_dir))


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's PageRank. A stop ranks high when much of the network leads to it."""
    return graph.stop_importance(read_parquet_feed(spark, data_dir))


def rides_from_hub(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Compute the minimum number of rides to each stop from ``origin`` (default: busiest stop)."""
    return graph.rides_from_hub(read_parquet_feed(spark, data_dir), origin)


def travel_time_from_hub(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Compute the shortest travel time in seconds from ``origin`` to each stop, excluding waits.

    ``origin`` defaults to the busiest stop.
    """
    return graph.travel_time_from_hub(read_parquet_feed(spark, data_dir), origin)
