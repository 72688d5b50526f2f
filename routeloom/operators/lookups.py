"""Rider-facing route and stop lookups.

Given a route number or stop name, a lookup filters on it, ignoring case and accents, and returns
rows in display order. Otherwise it runs in batch over all numbers or names, compares them exactly,
and includes the number or name as a column. Use the batch form for more than a few lookups.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.functions.text import fold, has_prefix, matches_term
from routeloom.model import Network
from routeloom.scale.ordered import top_n_per_group, with_prefix_sum
from routeloom.scale.skew import (
    broadcast_if_small,
    is_balanced,
    repartition_by_row_count,
    replicate_rows,
    salted_join,
)

# Route number prefixes for experimental, partial (shortened) and variant services.
EXPERIMENTAL_PREFIX = "LECD"
PARTIAL_PREFIX = "SP"
VARIANT_PREFIX = "SV"


def route_itinerary(
    net: Network,
    number: str | None = None,
    direction: int | None = None,
    paths: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct stop names and sequence numbers for a route number and direction.

    Several stops can share a sequence number when trips follow different paths. ``paths`` is the
    precomputed output of ``build_route_paths``, if available.
    """
    routes = _get_route_numbers(net, number)
    direction_filter = (
        filled("sentido") if direction is None else F.col("sentido") == direction
    )
    if paths is None:
        trips = get_trips_for_routes(net, routes).where(direction_filter)
        stops = get_stops_for_trips(net, trips, few_trips=number is not None)
    else:
        route_paths = salted_join(
            paths.where(direction_filter).drop("nome_destino"), routes, "fk_id_linha"
        )
        visits = F.inline(F.arrays_zip("fk_id_ponto", "sequencia"))
        stops = _join_stop_names(
            net, route_paths.select("numero_linha", "sentido", visits)
        )
    if number is None:
        return stops
    filter_cols = ["numero_linha"] if direction is None else ["numero_linha", "sentido"]
    return stops.orderBy("sentido", "sequencia", "nome_ponto").drop(*filter_cols)


def first_stops(
    net: Network,
    number: str | None = None,
    direction: int | None = None,
    count: int = 5,
) -> DataFrame:
    """Return the first ``count`` rows (not sequence numbers) of each ``route_itinerary``."""
    top_stops = truncate_itineraries(route_itinerary(net, number, direction), count)
    return top_stops if number is None else top_stops.orderBy(top_stops.columns)


def truncate_itineraries(stops: DataFrame, count: int = 5) -> DataFrame:
    """Compute ``first_stops`` from an existing ``route_itinerary`` result."""
    group_cols = [
        column for column in ("numero_linha", "sentido") if column in stops.columns
    ]
    top_stops = top_n_per_group(stops, group_cols, ["sequencia", "nome_ponto"], count)
    return top_stops.select(*group_cols, "row_no", "nome_ponto", "sequencia")


def route_destinations(net: Network, number: str | None = None) -> DataFrame:
    """Return the directions and destinations of a route number's primary route (smallest id)."""
    all_destinations = (
        net.trip_list().select("fk_id_linha", "sentido", "nome_destino").distinct()
    )
    destinations = all_destinations.join(
        _get_primary_routes(_get_route_numbers(net, number)), "fk_id_linha"
    )
    if number is None:
        return destinations.select("numero_linha", "sentido", "nome_destino")
    return destinations.select("sentido", "nome_destino").orderBy(
        "sentido", "nome_destino"
    )


def default_itinerary(net: Network, number: str | None = None) -> DataFrame:
    """Return the itinerary shown before the rider selects a direction."""
    routes = _get_route_numbers(net, number)
    route_directions = salted_join(
        routes, get_default_directions(net, routes), "numero_linha"
    )
    stops = get_stops_for_trips(
        net, get_trips_for_routes(net, route_directions), few_trips=number is not None
    )
    if number is None:
        return stops
    return stops.drop("numero_linha").orderBy("sequencia", "nome_ponto")


def routes_at_stop(
    net: Network, stop_name: str | None = None, paths: DataFrame | None = None
) -> DataFrame:
    """Return the distinct routes and destinations serving any stop with the given name.

    ``paths`` is the precomputed output of ``build_route_paths``, if available.
    """
    stops = net.pontos_de_onibus.select(
        F.col("id_ponto").alias("fk_id_ponto"), "nome_ponto"
    )
    if stop_name is None:
        return get_routes_for_stops(
            net, stops.where(F.col("nome_ponto") != ""), paths=paths
        )
    matching_stops = stops.where(matches_term("nome_ponto", stop_name)).drop(
        "nome_ponto"
    )
    routes = get_routes_for_stops(net, matching_stops, few_stops=True, paths=paths)
    return routes.orderBy(fold("nome_linha"), "numero_linha", "nome_destino")


def route_fare(net: Network, number: str | None = None) -> DataFrame:
    """Return the price of each matching route row with a known fare, keeping duplicates."""
    return _join_fares(_filter_by_route_number(net.linha, number), net.tarifa)


def routes_at_price(net: Network, price: Decimal | float | str = "15.00") -> DataFrame:
    """Return the route rows whose fare is exactly ``price``, keeping duplicates."""
    return _join_fares(
        net.linha, net.tarifa.where(F.col("valor") == F.lit(Decimal(str(price))))
    )


def route_timetable(net: Network, number: str | None = None) -> DataFrame:
    """Return a route number's operating windows, numbered by direction, start, end, destination."""
    block_cols = ["sentido", "hora_inicio"]
    order_cols = ["hora_fim", "nome_destino"]
    routes = (
        _filter_by_route_number(net.counted_routes(), number)
        .groupBy(F.col("id_linha").alias("fk_id_linha"), "numero_linha")
        .agg(F.sum("row_count").alias("row_count"))
    )
    # Collapse duplicates into one row with a count, and expand them once row offsets are known.
    windows = (
        salted_join(
            net.viagem.select("fk_id_linha", *block_cols, *order_cols),
            routes,
            "fk_id_linha",
        )
        .groupBy("numero_linha", *block_cols, *order_cols)
        .agg(F.sum("row_count").alias("copies"))
    )
    with_offsets = with_prefix_sum(
        windows, ["numero_linha"], block_cols, order_cols, F.col("copies")
    )
    timetable = replicate_rows(with_offsets, "copies", "copy_no").select(
        "numero_linha",
        (F.col("total_before") + F.col("copy_no")).alias("row_no"),
        "nome_destino",
        "sentido",
        "hora_inicio",
        "hora_fim",
    )
    return (
        timetable
        if number is None
        else timetable.orderBy(*block_cols, *order_cols, "row_no")
    )


def first_trips(
    net: Network,
    route_id: str | None = None,
    direction: int | None = None,
    service: str | None = None,
    count: int = 100,
) -> DataFrame:
    """Return the earliest trip rows per route, direction and service; ties go to the latest end."""
    group_filters = {
        "fk_id_linha": route_id,
        "sentido": direction,
        "fk_id_escala": service,
    }
    trips = net.viagem
    for column, value in group_filters.items():
        trips = trips.where(
            F.col(column).isNotNull() if value is None else F.col(column) == value
        )
    order_cols = ["hora_inicio", F.desc("hora_fim"), "id_viagem", "nome_destino"]
    top_trips = top_n_per_group(trips, list(group_filters), order_cols, count)
    return (
        top_trips if route_id is None else top_trips.orderBy(*group_filters, "row_no")
    )


def experimental_routes(net: Network) -> DataFrame:
    """Return the route rows for experimental services."""
    return _filter_routes_by_prefix(net, EXPERIMENTAL_PREFIX)


def partial_routes(net: Network) -> DataFrame:
    """Return the route rows for partial (shortened) services, sorted by number and name."""
    return _filter_routes_by_prefix(net, PARTIAL_PREFIX).orderBy(
        fold("numero_linha"), fold("nome_linha")
    )


def variant_routes(net: Network) -> DataFrame:
    """Return the route rows for variant services, sorted by number and name."""
    return _filter_routes_by_prefix(net, VARIANT_PREFIX).orderBy(
        fold("numero_linha"), fold("nome_linha")
    )


def get_default_directions(net: Network, routes: DataFrame) -> DataFrame:
    """Return the lowest direction of the primary route for each ``numero_linha`` in ``routes``."""
    trips = net.trip_list().where(filled("sentido"))
    min_directions = trips.groupBy("fk_id_linha").agg(F.min("sentido").alias("sentido"))
    return salted_join(_get_primary_routes(routes), min_directions, "fk_id_linha").drop(
        "fk_id_linha"
    )


def get_trips_for_routes(net: Network, routes: DataFrame) -> DataFrame:
    """Return the distinct trip ids, route numbers and directions for ``routes``.

    If ``routes`` has a ``sentido`` column, it is included in the join key.
    """
    trips = (
        net.trip_list()
        .where(filled("id_viagem", "sentido"))
        .select(F.col("id_viagem").alias("fk_id_viagem"), "fk_id_linha", "sentido")
    )
    join_keys = [
        column for column in ("fk_id_linha", "sentido") if column in routes.columns
    ]
    return salted_join(trips, routes, join_keys).drop("fk_id_linha").distinct()


def build_route_paths(net: Network) -> DataFrame:
    """Return the distinct routes, directions and destinations, with their stop visits as arrays.

    Each trip is collected into one row, so this suits networks that are ``balanced_by_trip``.
    """
    trip_key = "fk_id_viagem"
    trips = (
        net.trip_list()
        .select(
            F.col("id_viagem").alias(trip_key), "fk_id_linha", "sentido", "nome_destino"
        )
        .where(filled(trip_key, "fk_id_linha"))
    )
    if is_balanced(trips, trip_key):
        # Co-partition trips with visits so that the deduplication and join share one shuffle.
        trips = repartition_by_row_count(trips, net.visit_load.row_count, trip_key)
    return _collect_distinct_paths(net.pontos_de_parada, trips.distinct().hint("merge"))


def get_stops_for_trips(
    net: Network, trips: DataFrame, few_trips: bool = False
) -> DataFrame:
    """Return the distinct stop names and sequence numbers per route number and direction.

    ``trips`` is the output of ``get_trips_for_routes``.
    """
    visits = net.pontos_de_parada
    if few_trips:
        # Unlike an inner join, a semi join can be pushed below the deduplication of the visits.
        visits = visits.join(trips, "fk_id_viagem", "left_semi")
    # Visits are pre-partitioned by trip where possible, so a sort-merge join shuffles only trips.
    route_visits = _join_visits_to_trips(
        visits, trips.hint("merge"), not few_trips and net.balanced_by_trip
    )
    return _join_stop_names(net, route_visits)


def get_routes_for_stops(
    net: Network,
    stops: DataFrame,
    few_stops: bool = False,
    paths: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct routes and destinations serving ``stops``, keyed by its non-id columns."""
    routes = net.route_list().select(
        F.col("id_linha").alias("fk_id_linha"), "numero_linha", "nome_linha"
    )
    if paths is None:
        route_visits = _get_route_visits(net, stops, few_stops)
    else:
        stop_id = F.explode("fk_id_ponto").alias("fk_id_ponto")
        route_visits = paths.select("fk_id_linha", "nome_destino", stop_id)
    stop_routes = route_visits.join(stops.distinct(), "fk_id_ponto").drop("fk_id_ponto")
    stop_cols = stops.drop("fk_id_ponto").columns
    deduped = _dedupe_by_route_name(stop_routes, routes)
    return deduped.select(*stop_cols, "numero_linha", "nome_linha", "nome_destino")


def _join_stop_names(net: Network, visits: DataFrame) -> DataFrame:
    stop_names = net.pontos_de_onibus.select(
        F.col("id_ponto").alias("fk_id_ponto"), "nome_ponto"
    )
    joined = visits.join(stop_names.distinct(), "fk_id_ponto")
    return joined.select(
        "numero_linha", "sentido", "nome_ponto", "sequencia"
    ).distinct()


def _get_route_visits(net: Network, stops: DataFrame, few_stops: bool) -> DataFrame:
    collect_paths = not few_stops and net.balanced_by_trip
    visits = (
        net.pontos_de_parada.drop("sequencia") if collect_paths else net.visit_list()
    )
    if few_stops:
        visits = salted_join(
            visits, stops.select("fk_id_ponto"), "fk_id_ponto", "left_semi"
        )
    trips = net.trip_list().select(
        F.col("id_viagem").alias("fk_id_viagem"), "fk_id_linha", "nome_destino"
    )
    # Deduplicate to route level first, so a busy stop has one row per route and destination.
    return _join_visits_to_trips(
        visits, broadcast_if_small(trips.distinct()), collect_paths
    )


def _join_visits_to_trips(
    visits: DataFrame, trips: DataFrame, collect_paths: bool
) -> DataFrame:
    """Join visits to ``trips`` and drop the trip id. The result may contain duplicates.

    With ``collect_paths``, each trip is deduplicated as one row of arrays. This shuffles far fewer
    bytes than one row per visit, but requires that no trip is too long to collect.
    """
    trip_key = "fk_id_viagem"
    if not collect_paths:
        return visits.join(trips, trip_key).drop(trip_key).distinct()
    zipped = F.arrays_zip(*visits.drop(trip_key).columns)
    return _collect_distinct_paths(visits, trips).select(
        *trips.drop(trip_key).columns, F.inline(zipped)
    )


def _collect_distinct_paths(visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Replace the trip id in ``trips`` with one array per visit column, then deduplicate."""
    trip_key = "fk_id_viagem"
    visit_cols = visits.drop(trip_key).columns
    paths = (
        visits.where(filled(trip_key, "fk_id_ponto"))
        .groupBy(trip_key)
        .agg(F.sort_array(F.collect_list(F.struct(*visit_cols))).alias("path"))
        .select(
            trip_key, *(F.col("path")[column].alias(column) for column in visit_cols)
        )
    )
    return paths.join(trips, trip_key).drop(trip_key).distinct()


def _dedupe_by_route_name(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Replace the route id in ``df`` with the route number and name, then deduplicate.

    Rows for routes with a unique number and name are deduplicated within the join's partitions.
    Only rows for routes that share a number and name need another shuffle.
    """
    route_key = "fk_id_linha"
    unique_routes = (
        routes.groupBy("numero_linha", "nome_linha")
        .agg(F.min(route_key).alias(route_key), F.max(route_key).alias("last_route"))
        .where(F.col(route_key) == F.col("last_route"))
        .select(routes.columns)
    )
    shared_name_rows = (
        df.join(routes.subtract(unique_routes), route_key).drop(route_key).distinct()
    )
    return (
        df.join(unique_routes, route_key)
        .distinct()
        .drop(route_key)
        .unionByName(shared_name_rows)
    )


def _filter_by_route_number(routes: DataFrame, number: str | None) -> DataFrame:
    if number is None:
        return routes.where(F.col("numero_linha").isNotNull())
    return routes.where(matches_term("numero_linha", number))


def _get_route_numbers(net: Network, number: str | None) -> DataFrame:
    """Return distinct route ids and numbers, normalizing matches to ``number`` if it is given."""
    route_number = F.col("numero_linha") if number is None else F.lit(number)
    return (
        _filter_by_route_number(net.route_list(), number)
        .select(
            F.col("id_linha").alias("fk_id_linha"), route_number.alias("numero_linha")
        )
        .distinct()
    )


def _get_primary_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("numero_linha").agg(F.min("fk_id_linha").alias("fk_id_linha"))


def _join_fares(routes: DataFrame, fares: DataFrame) -> DataFrame:
    # Salt the join: a feed has few fares, so every fare id is a hot key.
    routes = routes.select(
        F.col("fk_id_tarifa").alias("id_tarifa"), "nome_linha", "numero_linha"
    )
    return salted_join(routes, fares, "id_tarifa").select(
        "valor", "nome_linha", "numero_linha"
    )


def _filter_routes_by_prefix(net: Network, prefix: str) -> DataFrame:
    return net.linha.where(has_prefix("numero_linha", prefix)).select(
        "numero_linha", "nome_linha"
    )
