"""Scheduled service metrics per agency and date."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled, integer_divide
from routeloom.model import Feed
from routeloom.operators.schedule import get_valid_run_windows
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import materialize

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_METRIC_COLUMNS = ("route_count", "trip_count", "run_count", "vehicle_km")


def expand_service_dates(feed: Feed) -> DataFrame:
    """Explode the calendar into one row per ``service_id`` and active ``service_date``."""
    start_date = _parse_date("start_date")
    end_date = _parse_date("end_date")
    return (
        feed.calendar.where(filled("service_id") & (start_date <= end_date))
        .withColumn("service_date", F.explode(F.sequence(start_date, end_date)))
        .where(F.get(F.array(*WEEKDAYS), F.weekday("service_date")) == 1)
        .select("service_id", "service_date")
        .distinct()
    )


def daily_service_supply(feed: Feed) -> DataFrame:
    """Aggregate distinct routes and trips, runs and vehicle kilometres per agency and date.

    Routes and trips with the same set of services run on the same dates. They are pre-aggregated
    by service set, which is bounded by the calendar, so only the totals are expanded into dates.
    """
    dates = materialize(expand_service_dates(feed))
    services = feed.calendar.select("service_id").distinct()
    routes = (
        feed.routes.select("route_id", "agency_id")
        .where(filled("agency_id"))
        .distinct()
    )
    trips = feed.trips.select("trip_id", "route_id", "service_id").where(
        filled("trip_id")
    )
    scheduled_trips = salted_join(trips, services, "service_id", "left_semi")
    scheduled_trips = materialize(
        salted_join(scheduled_trips, routes, "route_id", measured_on=trips)
    )

    def collect_services(key: str) -> DataFrame:
        service_set = F.sort_array(F.collect_set("service_id")).alias("services")
        return scheduled_trips.groupBy("agency_id", key).agg(service_set)

    route_metrics = collect_services("route_id").withColumn("route_count", F.lit(1))
    trip_metrics = salted_join(
        collect_services("trip_id"),
        _get_trip_runs_and_distance(feed),
        "trip_id",
        "left",
        measured_on=scheduled_trips,
    ).fillna({"run_count": 1})
    trip_metrics = trip_metrics.withColumns(
        {
            "trip_count": F.lit(1),
            "vehicle_km": F.col("run_count") * F.col("metres") / 1000,
        }
    )
    sum_exprs = [
        F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in _METRIC_COLUMNS
    ]
    service_set_totals = materialize(
        route_metrics.unionByName(trip_metrics, allowMissingColumns=True)
        .groupBy("agency_id", "services")
        .agg(*sum_exprs)
        .withColumn("service_id", F.explode("services"))
    )
    # Deduplicate so a service set counts once per date, even if several of its services are active.
    daily_totals = (
        salted_join(service_set_totals, dates, "service_id")
        .drop("service_id")
        .distinct()
    )
    return daily_totals.groupBy("agency_id", "service_date").agg(*sum_exprs)


def _get_trip_runs_and_distance(feed: Feed) -> DataFrame:
    """Return each trip's frequency-based run count and distance, each null if it has no data."""
    headway = F.col("headway_secs")
    distance = F.col("shape_dist_traveled")
    runs = integer_divide(F.col("duration_seconds") + headway - 1, headway).alias(
        "runs"
    )
    distances = feed.stop_times.select("trip_id", distance).where(
        F.abs(distance) < math.inf
    )
    return (
        distances.unionByName(
            get_valid_run_windows(feed).select("trip_id", runs),
            allowMissingColumns=True,
        )
        .groupBy("trip_id")
        .agg(
            F.sum("runs").alias("run_count"),
            (F.max(distance) - F.min(distance)).alias("metres"),
        )
    )


def _parse_date(column: str) -> Column:
    """Parse a ``YYYYMMDD`` string column as a date, returning null for invalid values."""
    parts = (
        F.substring(column, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    )
    is_valid_format = F.col(column).rlike(r"\A(?!0000)[0-9]{8}\z")
    return F.when(is_valid_format, F.concat_ws("-", *parts).try_cast("date"))
