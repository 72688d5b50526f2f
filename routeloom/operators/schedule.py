"""What the operating windows in ``frequencies`` amount to over a service day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import filled, integer_divide
from routeloom.functions.times import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_service_seconds,
)
from routeloom.model import Feed
from routeloom.operators.calls import get_trip_calls
from routeloom.scale.skew import is_balanced, salted_join


def window_seconds(feed: Feed) -> DataFrame:
    """``frequencies`` with start, end and duration in seconds, null where a time is not valid."""
    return feed.frequencies.withColumns(
        {
            "start_seconds": parse_service_seconds("start_time"),
            "end_seconds": parse_service_seconds("end_time"),
        }
    ).withColumn("duration_seconds", F.col("end_seconds") - F.col("start_seconds"))


def route_service_spans(feed: Feed) -> DataFrame:
    """Per route, direction and service: its windows merged into unbroken spans, and the gaps."""
    group = ["route_id", "direction_id", "service_id"]
    trips = feed.trips.where(filled(*group)).select("trip_id", *group).distinct()
    windows = _get_positive_duration_windows(feed).select(
        "trip_id", "start_seconds", "end_seconds"
    )
    # With one row per start second, a group is no longer than the service day, however busy it is.
    starts = (
        salted_join(windows, trips, "trip_id")
        .groupBy(*group, "start_seconds")
        .agg(
            F.max("end_seconds").alias("end"),
            F.count_distinct("end_seconds").alias("windows"),
        )
    )
    in_order = Window.partitionBy(*group).orderBy("start_seconds")
    covered_until = F.max("end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("start_seconds") - F.col("covered_until")
    return (
        starts.withColumn("covered_until", covered_until)
        .withColumn("gap", F.when(gap > 0, gap))
        .withColumn("span", F.count("gap").over(in_order))
        .groupBy(*group, "span")
        .agg(
            F.min("start_seconds").alias("start_seconds"),
            F.max("end").alias("end_seconds"),
            F.sum("windows").alias("window_count"),
            F.max("gap").alias("gap_seconds"),
        )
        .drop("span")
    )


def stop_departures_by_hour(feed: Feed, day: str = "monday") -> DataFrame:
    """Departures per stop and clock hour, over all runs of the trips that operate on ``day``.

    A window starts a run every headway. The runs are not listed: those of a call that fall within
    an hour are counted by division.
    """
    calls = get_trip_calls(feed).where(filled("departure")).drop("stop_sequence")
    series = _build_run_series(feed, calls, day)
    if is_balanced(feed.frequencies, "trip_id"):
        repeated = calls.join(series, "trip_id")
    else:
        repeated = salted_join(series, calls, "trip_id", measured_on=feed.frequencies)
    first = F.col("departure") + F.col("shift")
    last = first + F.col("duration") - 1
    hours = F.sequence(
        integer_divide(first, SECONDS_PER_HOUR), integer_divide(last, SECONDS_PER_HOUR)
    )
    into_series = F.col("hour") * SECONDS_PER_HOUR - first
    in_hour = _count_runs_before(into_series + SECONDS_PER_HOUR) - _count_runs_before(
        into_series
    )
    return (
        repeated.withColumn("hour", F.explode(hours))
        .groupBy(
            "stop_id", (F.col("hour") % HOURS_PER_DAY).cast("int").alias("hour_of_day")
        )
        .agg(F.sum(in_hour).alias("departures"))
        .where(F.col("departures") > 0)
    )


def get_valid_run_windows(feed: Feed) -> DataFrame:
    """The distinct windows that start runs: valid times, some duration and a positive headway."""
    return (
        _get_positive_duration_windows(feed)
        .where(F.col("headway_secs") > 0)
        .select("trip_id", "start_seconds", "duration_seconds", "headway_secs")
        .distinct()
    )


def _build_run_series(feed: Feed, calls: DataFrame, day: str) -> DataFrame:
    """Per window of a trip on ``day``: how it shifts the calls, its duration and its headway."""
    services = feed.calendar.where(F.col(day) == 1).select("service_id")
    trips = feed.trips.select("trip_id", "service_id")
    operating = (
        salted_join(trips, services, "service_id", "left_semi")
        .select("trip_id")
        .distinct()
    )
    # Using every column of the calls lets this share their one shuffle with the caller.
    earliest = F.min(F.when(filled("stop_id"), F.col("departure"))).alias("earliest")
    starts = calls.groupBy("trip_id").agg(earliest).join(operating, "trip_id")
    # A trip without windows runs once, like a window of one second that starts when the trip does.
    return salted_join(get_valid_run_windows(feed), starts, "trip_id", "right").select(
        "trip_id",
        F.coalesce(F.col("start_seconds") - F.col("earliest"), F.lit(0)).alias("shift"),
        F.coalesce("duration_seconds", F.lit(1)).alias("duration"),
        F.coalesce("headway_secs", F.lit(1)).alias("headway"),
    )


def _get_positive_duration_windows(feed: Feed) -> DataFrame:
    return window_seconds(feed).where(F.col("duration_seconds") > 0)


def _count_runs_before(elapsed: Column) -> Column:
    """How many runs of a series have started strictly before ``elapsed`` seconds into it."""
    within = F.least(F.greatest(elapsed, F.lit(0)), F.col("duration"))
    return integer_divide(within + F.col("headway") - 1, F.col("headway"))
