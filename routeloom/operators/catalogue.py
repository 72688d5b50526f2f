"""Catalogue of standard network queries, and helpers that persist their results for serving."""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.model import Network
from routeloom.operators import coverage, lookups, reports
from routeloom.scale.batches import (
    compute_content_checksums,
    row_counts,
    run_concurrently,
    totals,
)
from routeloom.scale.workspace import release_materialized, materialize, store
from routeloom.sources.json_records import export_json, count_nulls_per_record

Query = Callable[[Network], DataFrame]


def index_by_name(*questions: Query) -> dict[str, Query]:
    return {query.__name__: query for query in questions}


# Queries served to the web front end.
ENDPOINTS = index_by_name(
    lookups.route_itinerary,
    lookups.routes_at_stop,
    lookups.route_destinations,
    lookups.experimental_routes,
    lookups.partial_routes,
    lookups.variant_routes,
    coverage.routes_without_weekend,
    coverage.route_status_counts,
    coverage.stop_status_counts,
    reports.routes_per_agency,
    reports.trips_per_agency,
    reports.routes_per_fare,
    reports.average_fare,
    reports.fares_by_route_type,
)

QUESTIONS = (
    index_by_name(lookups.first_stops, lookups.route_timetable, lookups.first_trips)
    | ENDPOINTS
    | index_by_name(
        lookups.route_fare,
        lookups.routes_at_price,
        coverage.weekend_routes,
        coverage.unserved_stops,
        coverage.routes_with_unscheduled_trips,
        coverage.routes_without_fare,
        coverage.inactive_route_count,
        reports.route_numbers_per_agency,
    )
)

# Queries that need the full stop sequence of every trip.
PATH_QUERIES = {"route_itinerary", "routes_at_stop"}

# Aggregates of the two large tables: keyword argument -> (builder, queries that accept it).
SHARED_AGGREGATES = {
    "served": (coverage.served_stop_ids, {"unserved_stops", "stop_status_counts"}),
    "services": (
        coverage.route_services,
        {
            "weekend_routes",
            "routes_without_weekend",
            "routes_with_unscheduled_trips",
            "inactive_route_count",
            "route_status_counts",
            "trips_per_agency",
        },
    ),
}


def store_query_results(
    net: Network, target: str, names: str | Iterable[str] | None = None
) -> DataFrame:
    """Write the named queries (default: all) to ``<target>/<name>`` and return row counts."""
    return row_counts(_materialize_results(net, target, names), "query_name")


def summarise_query_results(
    net: Network, target: str, names: str | Iterable[str] | None = None
) -> DataFrame:
    """Like ``store_query_results``, but also count the nulls and characters in each result."""
    return compute_content_checksums(
        _materialize_results(net, target, names), "query_name"
    ).drop("number_sum")


def publish_endpoints(net: Network, target: str) -> DataFrame:
    """Export each endpoint as JSON to ``<target>/<name>`` and return record and null counts."""
    spark = net.consorcio.sparkSession

    def publish(name: str) -> DataFrame:
        export_json(endpoints[name](net), f"{target}/{name}")
        return count_nulls_per_record(spark, f"{target}/{name}")

    with _with_shared_path_shuffle(net, ENDPOINTS) as endpoints:
        null_counts = run_concurrently(spark, publish, endpoints)
    return totals(null_counts, "endpoint", records=F.lit(1), null_values=F.col("nulls"))


@contextlib.contextmanager
def _with_shared_path_shuffle(
    net: Network, questions: dict[str, Query]
) -> Iterator[dict[str, Query]]:
    """Yield the queries, with ``PATH_QUERIES`` sharing one shuffle of stop visits and trips."""
    if not (PATH_QUERIES <= questions.keys() and net.balanced_by_trip):
        yield questions
        return
    paths = materialize(lookups.build_route_paths(net))
    bound_queries = {
        name: functools.partial(questions[name], paths=paths) for name in PATH_QUERIES
    }
    try:
        yield questions | bound_queries
    finally:
        release_materialized(paths)


@contextlib.contextmanager
def _with_shared_aggregates(
    net: Network, questions: dict[str, Query]
) -> Iterator[dict[str, Query]]:
    """Yield the queries, materializing any ``SHARED_AGGREGATES`` that more than one of them use."""
    bound_queries, materialized = dict(questions), []
    try:
        for arg_name, (build_aggregate, consumers) in SHARED_AGGREGATES.items():
            requested = consumers & questions.keys()
            if len(requested) > 1:
                aggregate = materialize(build_aggregate(net))
                materialized.append(aggregate)
                for name in requested:
                    bound_queries[name] = functools.partial(
                        bound_queries[name], **{arg_name: aggregate}
                    )
        yield bound_queries
    finally:
        release_materialized(*materialized)


def _materialize_results(
    net: Network, target: str, names: str | Iterable[str] | None
) -> dict[str, DataFrame]:
    names = [names] if isinstance(names, str) else list(names or QUESTIONS)
    if unknown := sorted(set(names) - QUESTIONS.keys()):
        raise ValueError(f"the catalogue has no question {', '.join(unknown)}")
    queries = {name: QUESTIONS[name] for name in names}
    # Derive the first stops from the stored itineraries to avoid another scan of the stop visits.
    derive_first_stops = {"route_itinerary", "first_stops"} <= queries.keys()
    if derive_first_stops:
        del queries["first_stops"]
    with _with_shared_path_shuffle(net, queries) as with_paths, _with_shared_aggregates(
        net, with_paths
    ) as prepared:
        results = run_concurrently(
            net.tarifa.sparkSession,
            lambda name: store(prepared[name](net), f"{target}/{name}"),
            prepared,
        )
    if derive_first_stops:
        first_stops = lookups.truncate_itineraries(results["route_itinerary"])
        results["first_stops"] = store(first_stops, f"{target}/first_stops")
    return results
