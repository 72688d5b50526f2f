"""Trips as sequences of calls (scheduled stops), read directly from ``stop_times``.

Unlike the visits in ``pontos_de_parada``, calls include times and repeat stops on loop routes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import filled, integer_divide
from routeloom.functions.times import parse_service_seconds
from routeloom.model import Feed
from routeloom.scale.ordered import top_n_per_group, with_next_row
from routeloom.scale.skew import (
    broadcast_if_small,
    repartition_if_balanced,
    salted_join,
)

# Maximum number of calls from one trip that a single task sorts.
CALLS_PER_BLOCK = 20_000


def get_trip_calls(feed: Feed, *extra_cols: Column) -> DataFrame:
    """Return the first row in file order per trip and sequence, with ``departure`` in seconds."""
    valid_rows = feed.stop_times.where(filled("trip_id", "stop_id", "stop_sequence"))
    valid_rows = repartition_if_balanced(valid_rows, "trip_id")
    departure = parse_service_seconds("departure_time").alias("departure")
    return top_n_per_group(
        valid_rows, ["trip_id", "stop_sequence"], ["line_no"], 1
    ).select("trip_id", "stop_sequence", "stop_id", departure, *extra_cols)


def fill_stop_times(feed: Feed) -> DataFrame:
    """Return every call with ``departure_seconds`` and ``time_source``, interpolating gaps.

    Valid times are marked ``listed``. Other times are linearly interpolated between the trip's
    nearest timed calls: by ``distance`` if all three calls have consistent distances, otherwise by
    ``position`` in the trip. The source is ``unknown`` if there is no timed call on one side, or if
    the later call departs before the earlier one.
    """
    distance = F.col("shape_dist_traveled")
    calls = get_trip_calls(
        feed, F.when(F.abs(distance) < math.inf, distance).alias("metres")
    )
    before = F.col("before")
    after = F.col("after")
    metres = F.col("metres")

    def interpolate(measure: str) -> Column:
        fraction = (F.col(measure) - before[measure]) / (
            after[measure] - before[measure]
        )
        return (
            before["departure"] + (after["departure"] - before["departure"]) * fraction
        )

    has_valid_distance = (after["metres"] > before["metres"]) & metres.between(
        before["metres"], after["metres"]
    )
    is_bounded = after["departure"] >= before["departure"]
    time_source = (
        F.when(filled("departure"), "listed")
        .when(is_bounded & has_valid_distance, "distance")
        .when(is_bounded, "position")
        .otherwise("unknown")
    )
    estimate = F.when(is_bounded & has_valid_distance, interpolate("metres")).when(
        is_bounded, interpolate("rank")
    )
    return _with_timed_neighbours(calls).select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        F.coalesce(F.col("departure").cast("double"), estimate).alias(
            "departure_seconds"
        ),
        time_source.alias("time_source"),
    )


def trip_hops(feed: Feed) -> DataFrame:
    """Return consecutive calls at different stops. ``seconds`` is null if unknown or negative."""
    calls = _with_next_call(get_trip_calls(feed), ["trip_id"], ["stop_id", "departure"])
    elapsed = F.col("next.departure") - F.col("departure")
    return calls.where(F.col("stop_id") != F.col("next.stop_id")).select(
        "trip_id",
        F.col("stop_id").alias("from_stop"),
        F.col("next.stop_id").alias("to_stop"),
        F.when(elapsed >= 0, elapsed).alias("seconds"),
    )


def trip_summaries(feed: Feed) -> DataFrame:
    """Return ``listed_calls``, ``metres``, ``first_departure`` and ``duration`` for each trip."""
    stop_times = feed.stop_times.where(filled("trip_id")).select(
        "trip_id",
        "shape_dist_traveled",
        parse_service_seconds("departure_time").alias("departure"),
    )
    return stop_times.groupBy("trip_id").agg(
        F.count("*").alias("listed_calls"),
        (F.max("shape_dist_traveled") - F.min("shape_dist_traveled")).alias("metres"),
        F.min("departure").alias("first_departure"),
        F.when(F.count("departure") > 1, F.max("departure") - F.min("departure")).alias(
            "duration"
        ),
    )


def get_route_trip_pairs(feed: Feed) -> DataFrame:
    """Return the distinct non-null (``route_id``, ``trip_id``) pairs."""
    return (
        feed.trips.select("route_id", "trip_id")
        .where(filled("route_id", "trip_id"))
        .distinct()
    )


def get_stops_for_trips(feed: Feed, trips: DataFrame) -> DataFrame:
    """Return the distinct stops served by ``trips``, keyed by its columns other than ``trip_id``."""
    calls = feed.stop_times.select("trip_id", "stop_id").where(
        filled("trip_id", "stop_id")
    )
    return (
        salted_join(calls, broadcast_if_small(trips), "trip_id")
        .drop("trip_id")
        .distinct()
    )


def check_trip_sequences(feed: Feed) -> DataFrame:
    """Return trips with fewer than two calls, skipped rows, repeated stops or decreasing times."""
    # Order timed calls separately, so that a missing time cannot mask a decrease.
    calls = get_trip_calls(feed).withColumn("is_timed", filled("departure"))
    time_decreases = F.col("next.departure") < F.col("departure")
    call_stats = (
        _with_next_call(calls, ["trip_id", "is_timed"], ["departure"])
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("call_count"),
            (F.count("*") - F.count_distinct("stop_id")).alias("revisits"),
            F.count_if(time_decreases).alias("backward_steps"),
        )
    )
    raw_counts = feed.stop_times.where(filled("trip_id")).groupBy("trip_id").count()
    skipped_rows = (F.col("count") - F.col("call_count")).alias("skipped_rows")
    return (
        raw_counts.join(call_stats, "trip_id", "left")
        .fillna(0)
        .select("trip_id", "call_count", skipped_rows, "revisits", "backward_steps")
        .where("call_count < 2 OR skipped_rows + revisits + backward_steps > 0")
    )


def stop_links(feed: Feed) -> DataFrame:
    """Return the trip count and min and median travel time per directed pair of adjacent stops."""
    link_keys = ["from_stop", "to_stop"]
    # A trip may traverse a link more than once. Flagging one row avoids a distinct count.
    is_first = (
        F.row_number().over(
            Window.partitionBy("trip_id", *link_keys).orderBy("seconds")
        )
        == 1
    )
    hop_counts = (
        trip_hops(feed)
        .groupBy("trip_id", *link_keys, "seconds")
        .agg(F.count("seconds").alias("timed"))
        .withColumn("is_first", is_first)
    )
    # The percentile keeps a histogram, so memory scales with distinct times rather than row count.
    return hop_counts.groupBy(*link_keys).agg(
        F.count_if("is_first").alias("trip_count"),
        F.sum("timed").alias("timed_hops"),
        F.min("seconds").alias("min_seconds"),
        F.percentile("seconds", 0.5, F.col("timed")).alias("median_seconds"),
    )


def trip_patterns(feed: Feed) -> DataFrame:
    """Return distinct stop sequences per route and direction; ``is_main`` flags the most common."""
    paths = (
        get_trip_calls(feed)
        .groupBy(
            "trip_id", integer_divide("stop_sequence", CALLS_PER_BLOCK).alias("block")
        )
        .agg(_concat_ordered("stop_id", "stop_sequence").alias("stretch"))
        .groupBy("trip_id")
        .agg(_concat_ordered("stretch", "block").alias("stop_path"))
    )
    route_keys = ["route_id", "direction_id"]
    trips = (
        feed.trips.where(filled("route_id")).select("trip_id", *route_keys).distinct()
    )
    patterns = (
        salted_join(trips, paths, "trip_id")
        .groupBy(*route_keys, "stop_path")
        .agg(F.count("*").alias("trip_count"))
        .withColumn("pattern", F.struct(*route_keys, "stop_path"))
    )
    main_patterns = top_n_per_group(
        patterns, route_keys, [F.desc("trip_count"), "stop_path"], 1
    )
    return patterns.join(
        main_patterns.select("pattern", "row_no"), "pattern", "left"
    ).select(*route_keys, "stop_path", "trip_count", filled("row_no").alias("is_main"))


def _with_timed_neighbours(calls: DataFrame) -> DataFrame:
    """Add each call's ``rank`` in its trip, and the nearest timed calls ``before`` and ``after``.

    Calls are sorted within blocks. One summary row per block propagates its first and last timed
    call across block boundaries.
    """

    def last_non_null(call: Column, keys: list[str], order: Column) -> Column:
        window = (
            Window.partitionBy(keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(call, ignorenulls=True).over(window)

    def with_trip_rank(call_col: str) -> Column:
        return F.col(call_col).withField(
            "rank", F.col(f"{call_col}.rank") + F.col("offset")
        )

    block_keys = ["trip_id", "block"]
    timed_call = F.col("timed")
    ranked_calls = (
        calls.withColumn("block", integer_divide("stop_sequence", CALLS_PER_BLOCK))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(block_keys).orderBy("stop_sequence")
            ),
        )
        .withColumn(
            "timed",
            F.when(filled("departure"), F.struct("rank", "departure", "metres")),
        )
    )
    # Referencing every column of the calls lets both branches of the plan reuse one shuffle.
    call_count = F.count("stop_id").alias("calls")
    cumulative_calls = F.sum("calls").over(
        Window.partitionBy("trip_id").orderBy("block")
    )
    block_summaries = (
        ranked_calls.groupBy(block_keys)
        .agg(
            call_count, F.min(timed_call).alias("head"), F.max(timed_call).alias("tail")
        )
        .withColumn("offset", cumulative_calls - F.col("calls"))
        .withColumn(
            "carried_on",
            last_non_null(with_trip_rank("tail"), ["trip_id"], F.asc("block")),
        )
        .withColumn(
            "carried_back",
            last_non_null(with_trip_rank("head"), ["trip_id"], F.desc("block")),
        )
    )
    return (
        ranked_calls.withColumn(
            "before", last_non_null(timed_call, block_keys, F.asc("stop_sequence"))
        )
        .withColumn(
            "after", last_non_null(timed_call, block_keys, F.desc("stop_sequence"))
        )
        .join(block_summaries, block_keys)
        .withColumns(
            {
                "rank": F.col("rank") + F.col("offset"),
                "before": F.coalesce(with_trip_rank("before"), "carried_on"),
                "after": F.coalesce(with_trip_rank("after"), "carried_back"),
            }
        )
    )


def _with_next_call(calls: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return with_next_row(calls, keys, ["stop_sequence"], CALLS_PER_BLOCK, values)


def _concat_ordered(text: str, order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text)))[text], ">"
    )
