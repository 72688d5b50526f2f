"""Data quality checks for a feed's keys, values and spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import calls, integrity, spelling
from routeloom.plans.inputs import read_network
from routeloom.sources.parquet import read_parquet_feed


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate keys that would violate a table's primary key constraint."""
    return integrity.check_primary_keys(read_network(spark, data_dir))


def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate agency names. Per-agency reports merge rows that share a name."""
    return integrity.check_unique_names(read_network(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys. Inner joins silently drop these rows."""
    return integrity.check_foreign_keys(read_network(spark, data_dir))


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each feed column that do not fit its declared database type."""
    return integrity.check_value_limits(read_parquet_feed(spark, data_dir))


def route_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the causes of each route's join fan-out in ``linha`` and its effect on trip counts."""
    return integrity.route_fanout_report(read_parquet_feed(spark, data_dir))


def check_trip_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with invalid stop sequences, with a count for each type of violation.

    A trip is flagged if it has fewer than two stop times, invalid or duplicate rows, a repeat visit
    to a stop (which the visit table drops), or a departure earlier than the previous one.
    """
    return calls.check_trip_sequences(read_parquet_feed(spark, data_dir))


def stop_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of stop names, with the most common spelling as the replacement."""
    return spelling.stop_name_variants(read_parquet_feed(spark, data_dir))
