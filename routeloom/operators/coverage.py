"""Service coverage queries: which routes and stops are served, on which days, and which are not.

Queries that run together can share two materialized aggregates: pass the network's
``route_services`` as ``services`` and its ``served_stop_ids`` as ``served``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.functions.text import fold
from routeloom.model import Feed, Network
from routeloom.operators.normalize import flag_weekends
from routeloom.scale.skew import salted_join

# Status labels, as (active, inactive).
ROUTE_STATUS_LABELS = ("Ativa", "Inativa")
STOP_STATUS_LABELS = ("Ativos", "Desativados")


def weekend_routes(net: Network, services: DataFrame | None = None) -> DataFrame:
    """Return the distinct numbers and names of routes with a trip on a weekend service."""
    routes = net.route_list().select("id_linha", "numero_linha", "nome_linha")
    with_weekend = salted_join(
        routes, weekend_route_ids(net, services), "id_linha", "left_semi"
    )
    return with_weekend.drop("id_linha").distinct()


def routes_without_weekend(
    net: Network, services: DataFrame | None = None
) -> DataFrame:
    """Return route rows with no weekend trip (or no trip), by number and then descending type."""
    routes = net.linha.select("id_linha", "numero_linha", "nome_linha", "tipo")
    without_weekend = salted_join(
        routes, weekend_route_ids(net, services), "id_linha", "left_anti"
    )
    return without_weekend.drop("id_linha").orderBy(
        fold("numero_linha"), fold("tipo").desc()
    )


def route_service_days(feed: Feed) -> DataFrame:
    """Flag whether each route runs on weekdays, and at weekends under each of two definitions.

    Where the two weekend columns differ, the loaded flag has missed a Saturday service.
    """
    conditions = {
        "runs_weekdays": F.col("monday") == 1,
        "weekend_as_loaded": F.col("weekend") == 1,
        "weekend_by_days": (F.col("saturday") == 1) | (F.col("sunday") == 1),
    }
    service_flags = (
        flag_weekends(feed)
        .groupBy("service_id")
        .agg(
            *(
                F.bool_or(condition).alias(flag)
                for flag, condition in conditions.items()
            )
        )
    )
    route_flags = (
        salted_join(
            feed.trips.select("route_id", "service_id").distinct(),
            service_flags,
            "service_id",
        )
        .groupBy("route_id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in conditions))
    )
    routes = feed.routes.select("route_id").where(filled("route_id")).distinct()
    return routes.join(route_flags, "route_id", "left").fillna(False)


def unserved_stops(net: Network, served: DataFrame | None = None) -> DataFrame:
    """Return stop rows that no trip visits. The trip id, ``fk_id_viagem``, is always null."""
    stops = net.pontos_de_onibus.select("id_ponto", "nome_ponto")
    served = served_stop_ids(net) if served is None else served
    unserved = salted_join(stops, served, "id_ponto", "left_anti")
    return unserved.withColumn("fk_id_viagem", F.lit(None).cast("string"))


def routes_with_unscheduled_trips(
    net: Network, services: DataFrame | None = None
) -> DataFrame:
    """Return the distinct routes that have a trip with a null service id."""
    unscheduled = _get_trip_route_ids(
        net, F.col("fk_id_escala").isNull(), services
    ).distinct()
    routes = net.route_list().select("id_linha", "nome_linha")
    return salted_join(routes, unscheduled, "id_linha", "left_semi").distinct()


def routes_without_fare(net: Network) -> DataFrame:
    """Return route rows whose fare id is null or unmatched, keeping duplicates."""
    routes = net.linha.select(
        "id_linha", "nome_linha", F.col("fk_id_tarifa").alias("id_tarifa")
    )
    fares = net.tarifa.select("id_tarifa")
    return salted_join(routes, fares, "id_tarifa", "left_anti").drop("id_tarifa")


def inactive_route_count(net: Network, services: DataFrame | None = None) -> DataFrame:
    """Count the route rows (not distinct ids) that have no trip."""
    routes = (
        net.counted_routes()
        .groupBy("id_linha")
        .agg(F.sum("row_count").alias("row_count"))
    )
    active = _get_active_route_ids(net, services).distinct()
    inactive = routes.join(active, "id_linha", "left_anti")
    return inactive.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("quantidade"))


def route_status_counts(
    net: Network,
    labels: tuple[str, str] = ROUTE_STATUS_LABELS,
    services: DataFrame | None = None,
) -> DataFrame:
    """Count the distinct route ids with and without a trip."""
    active_ids = _get_active_route_ids(net, services)
    return _count_by_status(
        net.route_list(), active_ids, "id_linha", "status_linha", labels
    )


def stop_status_counts(
    net: Network,
    labels: tuple[str, str] = STOP_STATUS_LABELS,
    served: DataFrame | None = None,
) -> DataFrame:
    """Count the distinct stop ids that are served and unserved."""
    active_ids = _get_visited_stop_ids(net) if served is None else served
    return _count_by_status(
        net.pontos_de_onibus, active_ids, "id_ponto", "status_ponto", labels
    )


def route_services(net: Network) -> DataFrame:
    """Group trips by route and service, counting rows with a non-null id as ``trip_rows``."""
    rows_with_id = F.when(filled("id_viagem"), F.col("row_count")).otherwise(0)
    grouped = net.counted_trips().groupBy("fk_id_linha", "fk_id_escala")
    return grouped.agg(F.sum(rows_with_id).alias("trip_rows"))


def weekend_route_ids(net: Network, services: DataFrame | None = None) -> DataFrame:
    """Return the distinct ``id_linha`` of trips on a weekend service."""
    weekend_services = net.escala.where(F.col("sab_dom") == 1).select("id_escala")
    trips = (net.trip_list() if services is None else services).select(
        F.col("fk_id_linha").alias("id_linha"), F.col("fk_id_escala").alias("id_escala")
    )
    weekend_trips = salted_join(
        trips.distinct(), weekend_services, "id_escala", "left_semi"
    )
    return weekend_trips.select("id_linha").distinct()


def served_stop_ids(net: Network) -> DataFrame:
    """Return the distinct ``id_ponto`` visited by any trip, without validating foreign keys."""
    return _get_visited_stop_ids(net).distinct()


def _get_visited_stop_ids(net: Network) -> DataFrame:
    visits = net.visit_list().where(filled("fk_id_viagem", "fk_id_ponto"))
    return visits.select(F.col("fk_id_ponto").alias("id_ponto"))


def _get_active_route_ids(net: Network, services: DataFrame | None) -> DataFrame:
    has_id = filled("id_viagem") if services is None else F.col("trip_rows") > 0
    return _get_trip_route_ids(net, has_id, services)


def _get_trip_route_ids(
    net: Network, condition: Column, services: DataFrame | None
) -> DataFrame:
    trips = net.trip_list() if services is None else services
    trips = trips.where(condition & F.col("fk_id_linha").isNotNull())
    return trips.select(F.col("fk_id_linha").alias("id_linha"))


def _count_by_status(
    df: DataFrame,
    active_ids: DataFrame,
    key: str,
    status_col: str,
    labels: tuple[str, str],
) -> DataFrame:
    """Count the distinct ids in ``df`` by status without a join. Null counts as one id."""
    tagged_ids = df.select(key, F.lit(False).alias("is_use")).unionByName(
        active_ids.select(key, F.lit(True).alias("is_use"))
    )
    id_flags = tagged_ids.groupBy(key).agg(
        F.max("is_use").alias("used"), F.min("is_use").alias("unlisted")
    )
    label = F.when(F.col("used"), labels[0]).otherwise(labels[1]).alias(status_col)
    return (
        id_flags.where(~F.col("unlisted"))
        .groupBy(label)
        .agg(F.count("*").alias("quantidade"))
    )
