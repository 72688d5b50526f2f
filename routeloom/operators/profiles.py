"""Summary metrics per route, agency and stop. Counts exclude the duplicates the load produces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.model import Feed
from routeloom.operators.calls import (
    get_route_trip_pairs,
    get_stops_for_trips,
    trip_summaries,
)
from routeloom.operators.coverage import weekend_route_ids
from routeloom.operators.normalize import build_network
from routeloom.scale.skew import broadcast_if_small, salted_join

# 2**14 registers give a standard error under 1%. Sketches stay small at low cardinality.
HLL_LG_CONFIG_K = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def route_profile(feed: Feed) -> DataFrame:
    """Return each route's trip, window and stop counts, price range and weekend service flag."""
    trips = get_route_trip_pairs(feed)
    windows = feed.frequencies.select("trip_id", "start_time", "end_time").distinct()
    schedule_counts = (
        salted_join(trips, windows.groupBy("trip_id").count(), "trip_id", "left")
        .groupBy("route_id")
        .agg(F.count("*").alias("trip_count"), F.sum("count").alias("window_count"))
    )
    price_ranges = (
        salted_join(
            feed.fare_rules, feed.fare_attributes.select("fare_id", "price"), "fare_id"
        )
        .groupBy("route_id")
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )
    weekend_routes = weekend_route_ids(build_network(feed)).select(
        F.col("id_linha").alias("route_id"), F.lit(True).alias("runs_weekends")
    )
    routes = feed.routes.select("route_id").where(filled("route_id")).distinct()
    stop_counts = _count_by(get_stops_for_trips(feed, trips), "route_id", "stop_count")
    profile = _join_metrics(
        "route_id", routes, schedule_counts, stop_counts, price_ranges, weekend_routes
    )
    return profile.fillna(
        {"trip_count": 0, "window_count": 0, "stop_count": 0, "runs_weekends": False}
    )


def agency_scorecard(feed: Feed) -> DataFrame:
    """Count each agency's routes, trips and stops, and the stops no other known agency serves."""
    agencies = (
        feed.agency.where(filled("agency_id"))
        .groupBy("agency_id")
        .agg(F.min("agency_name").alias("agency_name"))
    )
    routes = salted_join(
        _get_agency_routes(feed),
        feed.agency.select("agency_id"),
        "agency_id",
        "left_semi",
    )
    route_trips = _join_trips_to_routes(feed, routes)
    trips = route_trips.drop("route_id").distinct()
    stops = get_stops_for_trips(feed, trips)
    exclusive_stops = (
        stops.groupBy("stop_id")
        .agg(F.min("agency_id").alias("agency_id"), F.count("*").alias("agencies"))
        .where(F.col("agencies") == 1)
    )
    dfs_by_metric = {
        "route_count": routes,
        "active_routes": route_trips.drop("trip_id").distinct(),
        "trip_count": trips,
        "stop_count": stops,
        "exclusive_stops": exclusive_stops,
    }
    counts = (
        _count_by(df, "agency_id", metric) for metric, df in dfs_by_metric.items()
    )
    return _join_metrics("agency_id", agencies, *counts).fillna(0)


def approx_stop_traffic(feed: Feed) -> DataFrame:
    """Estimate the number of distinct trips and routes per stop.

    Each task shuffles one HyperLogLog sketch per stop, so busy terminals do not cause skew.
    """
    visits = feed.stop_times.select("trip_id", "stop_id").where(
        filled("trip_id", "stop_id")
    )
    visits_with_routes = salted_join(
        visits, broadcast_if_small(get_route_trip_pairs(feed)), "trip_id", "left"
    )
    return visits_with_routes.groupBy("stop_id").agg(
        _estimate_distinct("trip_id").alias("trip_estimate"),
        _estimate_distinct("route_id").alias("route_estimate"),
    )


def approx_trip_durations(feed: Feed) -> DataFrame:
    """Per agency, count the trips with a known duration and estimate its p50, p90 and p99."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    trips = (
        _join_trips_to_routes(feed, _get_agency_routes(feed))
        .drop("route_id")
        .distinct()
    )
    durations = (
        trip_summaries(feed).select("trip_id", "duration").where(filled("duration"))
    )
    estimates = F.percentile_approx(
        "duration", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        trips.join(durations, "trip_id")
        .groupBy("agency_id")
        .agg(
            F.count("*").alias("trip_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _estimate_distinct(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which are valid ids here.
    hashed = F.when(filled(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_CONFIG_K))


def _get_agency_routes(feed: Feed) -> DataFrame:
    key_columns = ["agency_id", "route_id"]
    return feed.routes.select(*key_columns).where(filled(*key_columns)).distinct()


def _join_trips_to_routes(feed: Feed, routes: DataFrame) -> DataFrame:
    trips = feed.trips.select("route_id", "trip_id").where(filled("trip_id"))
    return salted_join(trips, routes, "route_id")


def _count_by(df: DataFrame, key: str, count_column: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_column))


def _join_metrics(join_key: str, df: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left join ``metric_dfs`` to ``df``. Each must have at most one row per join key."""
    for metric_df in metric_dfs:
        df = df.join(metric_df, join_key, "left")
    return df
