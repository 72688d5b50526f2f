"""Aggregate reports by agency and fare, with formatted display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.functions import labels
from routeloom.operators import dashboard, lookups, reports
from routeloom.plans.inputs import read_network


def routes_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``linha`` rows with a non-null route number per agency."""
    return reports.routes_per_agency(read_network(spark, data_dir))


def route_numbers_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct route numbers per agency."""
    return reports.route_numbers_per_agency(read_network(spark, data_dir))


def trips_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per agency after joining ``linha`` to ``viagem``.

    Fare rules, route types and service windows all cause join fan-out that inflates this count.
    Use ``agency_scorecard`` for distinct trip counts.
    """
    return reports.trips_per_agency(read_network(spark, data_dir))


def routes_per_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count route-fare pairs at each price."""
    return reports.routes_per_fare(read_network(spark, data_dir))


def average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean ticket price. Each fare row counts once, however many routes charge it."""
    return reports.average_fare(read_network(spark, data_dir))


def fares_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of route type label and price."""
    return reports.fares_by_route_type(read_network(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages for the agency, route status and stop status pie charts."""
    return dashboard.chart_shares(read_network(spark, data_dir))


def route_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw route type value with its display label and route row count."""
    routes_by_type = read_network(spark, data_dir).counted_routes().groupBy("tipo")
    label = labels.route_type_label("tipo").alias("tipo_formatado")
    return routes_by_type.agg(label, F.sum("row_count").alias("total_linhas"))


def route_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route number's distinct fares with currency-formatted labels."""
    prices_df = lookups.route_fare(read_network(spark, data_dir)).select(
        "numero_linha", "valor"
    )
    return prices_df.distinct().withColumn(
        "valor_formatado", labels.format_currency("valor")
    )


def stop_visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's visit count, with a chart label that includes its share of all visits."""
    visits_by_stop = read_network(spark, data_dir).pontos_de_parada.groupBy(
        "fk_id_ponto"
    )
    shares_df = reports.share_of_total(
        visits_by_stop.agg(F.count("*").alias("quantidade")), "quantidade"
    )
    label = labels.format_count_with_percentage("quantidade", "pct_label", grouped=True)
    return shares_df.select("fk_id_ponto", "quantidade", label.alias("label"))


def destination_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's distinct destination labels, replacing nulls with empty strings."""
    destination = labels.blank_if_null("nome_destino").alias("nome_destino")
    return (
        read_network(spark, data_dir)
        .trip_list()
        .select("fk_id_linha", destination)
        .distinct()
    )
