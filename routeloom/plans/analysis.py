"""Route, stop and schedule analytics computed directly from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import calls, nearby, overlap, profiles, schedule, supply
from routeloom.sources.parquet import read_parquet_feed


def route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per route, with deduplicated counts."""
    return profiles.route_profile(read_parquet_feed(spark, data_dir))


def agency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's distinct routes, trips and stops, and the stops that only it serves."""
    return profiles.agency_scorecard(read_parquet_feed(spark, data_dir))


def approx_stop_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip and route counts per stop, to within about 1%."""
    return profiles.approx_stop_traffic(read_parquet_feed(spark, data_dir))


def approx_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trip duration per agency."""
    return profiles.approx_trip_durations(read_parquet_feed(spark, data_dir))


def trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each route's stop patterns as ``>``-delimited stop ids and flag the most common."""
    return calls.trip_patterns(read_parquet_feed(spark, data_dir))


def stop_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between consecutive stops, with trip counts and travel times."""
    return calls.stop_links(read_parquet_feed(spark, data_dir))


def variant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stops that each SP or SV variant shares with, adds to or skips on its base route."""
    return overlap.variant_overlap(read_parquet_feed(spark, data_dir))


def route_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's transfer stops and the other routes that serve them."""
    return overlap.route_transfer_counts(read_parquet_feed(spark, data_dir))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate routes: pairs whose stop sets have Jaccard similarity >= 0.7."""
    return overlap.similar_routes(read_parquet_feed(spark, data_dir))


def route_service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's continuous service intervals and the gaps between them."""
    return schedule.route_service_spans(read_parquet_feed(spark, data_dir))


def stop_departures_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Monday departures per stop and hour, including every run of frequency-based trips."""
    return schedule.stop_departures_by_hour(read_parquet_feed(spark, data_dir))


def daily_service_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scheduled routes, trips, runs and vehicle kilometres per agency and date."""
    return supply.daily_service_supply(read_parquet_feed(spark, data_dir))


def fill_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing departure times from the surrounding timed stops of each trip."""
    return calls.fill_stop_times(read_parquet_feed(spark, data_dir))


def nearest_served_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest served stop within 500 m of each unserved stop."""
    return nearby.nearest_served_stop(read_parquet_feed(spark, data_dir))
