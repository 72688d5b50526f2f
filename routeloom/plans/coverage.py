"""Jobs that report service coverage and gaps by route, stop and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import coverage
from routeloom.plans.inputs import read_network
from routeloom.sources.parquet import read_parquet_feed


def weekend_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbers and names of routes with weekend service."""
    return coverage.weekend_routes(read_network(spark, data_dir))


def routes_without_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route rows with no weekend trips, including those with no trips at all."""
    return coverage.routes_without_weekend(read_network(spark, data_dir))


def route_service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's service days, with weekend service derived in two ways.

    One uses the loaded flag and the other uses the calendar's day columns. A mismatch indicates a
    Saturday service that is not in the calendar's second row.
    """
    return coverage.route_service_days(read_parquet_feed(spark, data_dir))


def unserved_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops that no trip serves, as candidates for removal or for a new route."""
    return coverage.unserved_stops(read_network(spark, data_dir))


def routes_with_unscheduled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with a trip whose service id is null, leaving its service days unknown."""
    return coverage.routes_with_unscheduled_trips(read_network(spark, data_dir))


def routes_without_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route rows whose fare id is null or missing from the fare table."""
    return coverage.routes_without_fare(read_network(spark, data_dir))


def inactive_route_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``linha`` rows with no trips. Unlike the status counts, this includes duplicates."""
    return coverage.inactive_route_count(read_network(spark, data_dir))


def route_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct route ids with and without trips."""
    return coverage.route_status_counts(read_network(spark, data_dir))


def stop_status_counts(
    spark: SparkSession,
    data_dir: str,
    labels: tuple[str, str] = coverage.STOP_STATUS_LABELS,
) -> DataFrame:
    """Count distinct served and unserved stop ids, using ``labels`` as the two status names."""
    return coverage.stop_status_counts(read_network(spark, data_dir), labels)
