"""Input readers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.model import Network
from routeloom.operators.normalize import build_network, build_shared_network
from routeloom.sources.parquet import read_parquet_feed, read_table


def read_network(spark: SparkSession, data_dir: str) -> Network:
    """Return the eight network tables as lazy views, so a job computes only what it uses."""
    return build_network(read_parquet_feed(spark, data_dir))


def read_shared_network(spark: SparkSession, data_dir: str) -> Network:
    """Return the eight network tables for a job that reuses them across many queries."""
    return build_shared_network(read_parquet_feed(spark, data_dir))


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "searches")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_archives")
