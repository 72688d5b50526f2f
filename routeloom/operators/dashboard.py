"""Build the dashboard's panels and pie charts, formatted for display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import as_column
from routeloom.functions.labels import (
    blank_if_null,
    format_count_with_percentage,
    format_currency,
)
from routeloom.model import Network
from routeloom.operators import coverage, lookups, reports
from routeloom.scale.batches import union_all


def chart_shares(net: Network) -> DataFrame:
    """Return one row per slice of the three pie charts: chart, label, quantity, pct, pct_label."""
    return union_all(
        slices.select(F.lit(chart).alias("chart"), "*")
        for chart, slices in _build_pie_charts(net).items()
    )


def dashboard_snapshot(net: Network) -> DataFrame:
    """Return all eleven panels as non-null string columns ``panel``, ``label`` and ``value``."""
    pie_charts = _build_pie_charts(net)
    price = format_currency("valor")
    name_and_type = F.concat_ws(
        " | ", blank_if_null("nome_linha"), blank_if_null("tipo")
    )
    route_count = format_count_with_percentage("quantity", "pct_label")
    stop_count = format_count_with_percentage("quantity", "pct_label", grouped=True)
    panels = {
        "experimental_routes": (
            lookups.experimental_routes(net),
            "numero_linha",
            "nome_linha",
        ),
        "partial_routes": (lookups.partial_routes(net), "numero_linha", "nome_linha"),
        "variant_routes": (lookups.variant_routes(net), "numero_linha", "nome_linha"),
        "routes_without_weekend": (
            coverage.routes_without_weekend(net),
            "numero_linha",
            name_and_type,
        ),
        "trips_per_agency": (
            reports.trips_per_agency(net),
            "nome_consorcio",
            "total_viagens",
        ),
        "routes_per_agency": (pie_charts["agencies"], "label", "pct_label"),
        "routes_per_fare": (reports.routes_per_fare(net), price, "total_linhas"),
        "fares_by_route_type": (
            reports.fares_by_route_type(net),
            "tipo_formatado",
            price,
        ),
        "average_fare": (
            reports.average_fare(net),
            F.lit(""),
            format_currency("media_valor"),
        ),
        "route_status_counts": (pie_charts["routes"], "label", route_count),
        "stop_status_counts": (pie_charts["stops"], "label", stop_count),
    }
    return union_all(_build_panel(name, *spec) for name, spec in panels.items())


def _build_pie_charts(net: Network) -> dict[str, DataFrame]:
    counts = {
        "agencies": reports.routes_per_agency(net),
        "routes": coverage.route_status_counts(net),
        "stops": coverage.stop_status_counts(net),
    }
    return {
        chart: reports.share_of_total(df.toDF("label", "quantity"), "quantity")
        for chart, df in counts.items()
    }


def _build_panel(
    name: str, df: DataFrame, label: Column | str, value: Column | str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        blank_if_null(label).alias("label"),
        blank_if_null(as_column(value).cast("string")).alias("value"),
    )
