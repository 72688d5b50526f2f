"""Evaluate a log of user searches in batch.

Each distinct query is evaluated once, however many users submitted it, and the result is joined
back to the log at the end. Terms are trimmed and matched literally, ignoring case and accents.
Results are keyed by ``search_key``, the normalized term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.functions.text import clean_search_term, fold
from routeloom.model import Network
from routeloom.operators import lookups
from routeloom.scale.skew import salted_join


def get_itinerary_results(net: Network, searches: DataFrame) -> DataFrame:
    """Return the itineraries for route searches: search_key, sentido, nome_ponto, sequencia."""
    requested_routes = (
        _resolve_route_queries(net, searches)
        .select("numero_linha", "sentido")
        .distinct()
    )
    routes = _normalize_route_numbers(net).join(requested_routes, "numero_linha")
    stops = lookups.get_stops_for_trips(net, lookups.get_trips_for_routes(net, routes))
    return stops.withColumnRenamed("numero_linha", "search_key")


def summarize_itinerary_searches(
    net: Network, searches: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each route search's status, direction, itinerary row count and last stop sequence."""
    itinerary_stats = results.groupBy(
        F.col("search_key").alias("numero_linha"), "sentido"
    ).agg(
        F.count("*").alias("itinerary_rows"), F.max("sequencia").alias("last_sequence")
    )
    query_stats = _resolve_route_queries(net, searches).join(
        itinerary_stats, ["numero_linha", "sentido"], "left"
    )
    route_searches = (
        _prepare_searches(searches, "route")
        .select("search_id", _route_query_key())
        .distinct()
    )
    status = (
        F.when(~filled("question.search_key"), "rejected")
        .when(filled("sentido"), "ok")
        .otherwise("not_found")
    )
    return salted_join(
        route_searches, query_stats.fillna({"itinerary_rows": 0}), "question", "left"
    ).select(
        "search_id",
        status.alias("status"),
        "sentido",
        "itinerary_rows",
        "last_sequence",
    )


def stop_answers(net: Network, searches: DataFrame) -> DataFrame:
    """Return the routes serving each searched stop name.

    Output columns: search_key, numero_linha, nome_linha, nome_destino.
    """
    return lookups.get_routes_for_stops(net, _match_searched_stops(net, searches))


def summarize_stop_searches(
    net: Network, searches: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each stop search's status, matched stop count and result row count."""
    match_counts = (
        _match_searched_stops(net, searches)
        .groupBy("search_key")
        .agg(F.count("*").alias("stops"))
    )
    result_counts = results.groupBy("search_key").agg(F.count("*").alias("answers"))
    query_stats = match_counts.join(result_counts, "search_key", "left")
    stop_searches = (
        _prepare_searches(searches, "stop").select("search_id", "search_key").distinct()
    )
    is_valid = filled("search_key")
    status = (
        F.when(~is_valid, "rejected")
        .when(filled("answers"), "ok")
        .otherwise("not_found")
    )
    return salted_join(stop_searches, query_stats, "search_key", "left").select(
        "search_id",
        status.alias("status"),
        F.when(is_valid, F.coalesce("stops", F.lit(0))).alias("matched_stops"),
        F.when(is_valid, F.coalesce("answers", F.lit(0))).alias("answer_rows"),
    )


def frequent_search_terms(
    searches: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return lowercased terms used in at least 1 in ``support_denominator`` non-blank searches.

    Counts are exact. Dropping duplicate deliveries already requires a shuffle by search, after
    which an exact count costs little more than a sketch would.
    """
    terms = searches.select(
        "search_id", "kind", F.lower(clean_search_term("term")).alias("search_term")
    )
    term_counts = (
        terms.where(filled("search_term"))
        .distinct()
        .groupBy("kind", "search_term")
        .agg(F.count("*").alias("search_estimate"))
    )
    total = term_counts.agg(F.sum("search_estimate")).scalar()
    return term_counts.where(F.col("search_estimate") * support_denominator >= total)


def bucket_searches_by_hour(searches: DataFrame) -> DataFrame:
    """Truncate search times to the hour and select the columns that ``search_demand`` needs."""
    # Use date arithmetic because date_trunc depends on the session time zone.
    midnight = F.col("searched_at").cast("date").cast("timestamp_ntz")
    hour_start = midnight + F.make_dt_interval(F.lit(0), F.hour("searched_at"))
    is_rejected = clean_search_term("term").isNull()
    return searches.select(
        "search_id",
        hour_start.alias("hour_start"),
        "kind",
        is_rejected.alias("rejected"),
    )


def search_demand(bucketed_searches: DataFrame) -> DataFrame:
    """Count total and rejected (blank) searches per hour and kind.

    Expects the deduplicated output of ``bucket_searches_by_hour``.
    """
    return bucketed_searches.groupBy("hour_start", "kind").agg(
        F.count("*").alias("search_count"),
        F.count_if("rejected").alias("rejected_count"),
    )


def _prepare_searches(searches: DataFrame, kind: str) -> DataFrame:
    return searches.where(F.col("kind") == kind).withColumn(
        "search_key", fold(clean_search_term("term"))
    )


def _route_query_key() -> Column:
    # A struct makes the join key null-safe, so a null direction (meaning the default) still matches.
    return F.struct("search_key", "direction_id").alias("question")


def _normalize_route_numbers(net: Network) -> DataFrame:
    routes = net.route_list().where(filled("id_linha", "numero_linha"))
    return routes.select(
        F.col("id_linha").alias("fk_id_linha"),
        fold("numero_linha").alias("numero_linha"),
    ).distinct()


def _resolve_route_queries(net: Network, searches: DataFrame) -> DataFrame:
    """Return distinct queries matching a route, with its normalized number and resolved direction."""
    queries = _prepare_searches(searches, "route").select(_route_query_key()).distinct()
    default_directions = lookups.get_default_directions(
        net, _normalize_route_numbers(net)
    )
    matched_queries = queries.join(
        default_directions, F.col("question.search_key") == F.col("numero_linha")
    )
    return matched_queries.withColumn(
        "sentido", F.coalesce("question.direction_id", "sentido")
    )


def _match_searched_stops(net: Network, searches: DataFrame) -> DataFrame:
    stops = net.pontos_de_onibus.where(filled("id_ponto")).select(
        F.col("id_ponto").alias("fk_id_ponto"), fold("nome_ponto").alias("search_key")
    )
    search_keys = _prepare_searches(searches, "stop").select("search_key").distinct()
    return salted_join(stops, search_keys, "search_key", "left_semi").distinct()
