"""Rider-facing lookup queries, computed in batch for all route numbers and stop names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import lookups
from routeloom.plans.inputs import read_network


def route_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop sequence for each route number and direction.

    All trips for a route number are merged, so a sequence position can have multiple stops. Use
    ``trip_patterns`` to keep the patterns separate.
    """
    return lookups.route_itinerary(read_network(spark, data_dir))


def first_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each itinerary, for compact listings."""
    return lookups.first_stops(read_network(spark, data_dir))


def route_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available directions and headsigns for each route number.

    If multiple routes share a number, the route with the smallest ID is used.
    """
    return lookups.route_destinations(read_network(spark, data_dir))


def default_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route number's default itinerary, shown until a direction is selected."""
    return lookups.default_itinerary(read_network(spark, data_dir))


def routes_at_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes serving each stop name, with their destinations."""
    return lookups.routes_at_stop(read_network(spark, data_dir))


def route_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service windows per route number, ranked by direction, start time and end time."""
    return lookups.route_timetable(read_network(spark, data_dir))


def first_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 100 trip rows per route, direction and service."""
    return lookups.first_trips(read_network(spark, data_dir))


def experimental_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return experimental routes (prefix LECD, ignoring case and accents)."""
    return lookups.experimental_routes(read_network(spark, data_dir))


def partial_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial routes (prefix SP), which cover a section of another route."""
    return lookups.partial_routes(read_network(spark, data_dir))


def variant_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variant routes (prefix SV), which follow a different path from the base route."""
    return lookups.variant_routes(read_network(spark, data_dir))


def route_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares by route number, one row per matching pair of route and fare rows."""
    return lookups.route_fare(read_network(spark, data_dir))


def routes_at_price(
    spark: SparkSession, data_dir: str, price: Decimal | float | str = "15.00"
) -> DataFrame:
    """Return routes that charge ``price``, one row per matching pair of route and fare rows."""
    return lookups.routes_at_price(read_network(spark, data_dir), price)
