"""Publish query results for a dashboard or API to serve. Reruns overwrite existing output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import catalogue, dashboard
from routeloom.plans.inputs import read_network, read_shared_network
from routeloom.plans.loading import refresh_network
from routeloom.scale.workspace import resolve_output_folder
from routeloom.sources.json_records import export_json
from routeloom.sources.warehouse import Warehouse


def run_query_catalogue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    names: str | Iterable[str] | None = None,
) -> DataFrame:
    """Refresh ``<target>/network`` and write query results to ``<target>/answers``.

    Runs the catalogue queries listed in ``names``, or all of them by default.
    """
    target = resolve_output_folder(spark, target, "catalogue")
    refresh_network(spark, data_dir, f"{target}/network")
    network = Warehouse(spark, f"{target}/network").network(just_reloaded=True)
    return catalogue.store_query_results(network, f"{target}/answers", names)


def publish_api_answers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write responses for the 14 API endpoints so they can be served without a database."""
    target = resolve_output_folder(spark, target, "api_answers")
    return catalogue.publish_endpoints(read_shared_network(spark, data_dir), target)


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the formatted data for the dashboard's initial view."""
    panels_df = dashboard.dashboard_snapshot(read_shared_network(spark, data_dir))
    return export_json(panels_df, resolve_output_folder(spark, target, "dashboard"))


def export_table(
    spark: SparkSession, data_dir: str, target: str | None = None, table: str = "viagem"
) -> DataFrame:
    """Export one of the eight network tables as JSON and return the exported records."""
    return export_json(
        read_network(spark, data_dir)[table],
        resolve_output_folder(spark, target, table),
    )
