"""Aggregate reports per agency and per fare.

Counts are of joined table rows, so duplicates in ``linha`` and ``viagem`` fan out. Each side is
pre-aggregated and the counts are multiplied, so the full join is never computed. For deduplicated
counts, see ``profiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.labels import percentage, format_percentage, route_type_label
from routeloom.model import Network
from routeloom.scale.skew import salted_join


def routes_per_agency(net: Network) -> DataFrame:
    """Count route rows with a non-null route number per agency name, in descending order."""
    totals = _sum_by_agency_name(
        net,
        net.counted_routes(),
        _row_count_if_not_null("numero_linha"),
        "total_linhas",
    )
    return totals.orderBy(F.desc("total_linhas"))


def route_numbers_per_agency(net: Network) -> DataFrame:
    """Count distinct route numbers per agency id, then sum the counts by agency name."""
    route_numbers = (
        net.route_list().select("fk_id_consorcio", "numero_linha").distinct()
    )
    has_number = F.col("numero_linha").isNotNull().cast("int")
    return _sum_by_agency_name(net, route_numbers, has_number, "total_linhas")


def trips_per_agency(net: Network, services: DataFrame | None = None) -> DataFrame:
    """Count the rows of the route-to-trip join per agency name, in descending order.

    Pass ``services`` to reuse the network's already materialized ``coverage.route_services``.
    """
    if services is None:
        services = net.counted_trips().withColumn(
            "trip_rows", _row_count_if_not_null("id_viagem")
        )
    grouped_by_route = services.groupBy(F.col("fk_id_linha").alias("id_linha"))
    trip_counts = grouped_by_route.agg(F.sum("trip_rows").alias("trip_rows"))
    routes = net.counted_routes().select("id_linha", "fk_id_consorcio", "row_count")
    joined_row_count = F.col("row_count") * F.col("trip_rows")
    joined = salted_join(routes, trip_counts, "id_linha")
    totals = _sum_by_agency_name(net, joined, joined_row_count, "total_viagens")
    return totals.orderBy(F.desc("total_viagens"))


def routes_per_fare(net: Network) -> DataFrame:
    """Count distinct (route, fare) pairs per price, ordered by ascending price."""
    route_fares = net.counted_routes().select("id_linha", "fk_id_tarifa").distinct()
    return (
        route_fares.groupBy("fk_id_tarifa")
        .count()
        .join(_select_fare_prices(net), "fk_id_tarifa")
        .groupBy("valor")
        .agg(F.sum("count").alias("total_linhas"))
        .orderBy("valor")
    )


def average_fare(net: Network) -> DataFrame:
    """Return the mean price over fare rows, not weighted by routes, or null if none has a price."""
    # avg() on this decimal column would round to six decimal places.
    mean_price = F.try_divide(F.sum("valor"), F.count("valor"))
    return net.tarifa.agg(mean_price.cast("double").alias("media_valor"))


def fares_by_route_type(net: Network) -> DataFrame:
    """Return the distinct prices for each route type, ordered by ascending price."""
    route_type_fares = (
        net.counted_routes().where(F.col("tipo") != "").select("tipo", "fk_id_tarifa")
    )
    return (
        route_type_fares.distinct()
        .join(_select_fare_prices(net), "fk_id_tarifa")
        .select(route_type_label("tipo").alias("tipo_formatado"), "valor")
        .distinct()
        .orderBy("valor")
    )


def share_of_total(counts: DataFrame, count_column: str) -> DataFrame:
    """Add ``pct`` and ``pct_label``: each row's share of the column's total, null if that is 0."""
    total = counts.agg(F.sum(count_column)).scalar()
    return (
        counts.withColumn("_total", total)
        .withColumn("pct", percentage(count_column, "_total"))
        .withColumn("pct_label", format_percentage("pct"))
        .drop("_total")
    )


def _row_count_if_not_null(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.col("row_count")).otherwise(0)


def _sum_by_agency_name(
    net: Network, df: DataFrame, value: Column, total_column: str
) -> DataFrame:
    totals_by_id = df.groupBy("fk_id_consorcio").agg(F.sum(value).alias(total_column))
    totals_with_names = totals_by_id.join(
        net.consorcio, F.col("fk_id_consorcio") == F.col("id_consorcio")
    )
    return totals_with_names.groupBy("nome_consorcio").agg(
        F.sum(total_column).alias(total_column)
    )


def _select_fare_prices(net: Network) -> DataFrame:
    return net.tarifa.select(
        F.col("id_tarifa").alias("fk_id_tarifa"), F.col("valor").cast("double")
    )
