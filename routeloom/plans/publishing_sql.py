"""DuckDB SQL equivalents of the ``publishing`` plans."""

from routeloom.plans import coverage_sql, lookups_sql, reports_sql
from routeloom.plans.shared_sql import VIAGEM

ENDPOINT_QUERIES = {
    "route_itinerary": lookups_sql.ROUTE_ITINERARY,
    "routes_at_stop": lookups_sql.ROUTES_AT_STOP,
    "route_destinations": lookups_sql.ROUTE_DESTINATIONS,
    "experimental_routes": lookups_sql.EXPERIMENTAL_ROUTES,
    "partial_routes": lookups_sql.PARTIAL_ROUTES,
    "variant_routes": lookups_sql.VARIANT_ROUTES,
    "routes_without_weekend": coverage_sql.ROUTES_WITHOUT_WEEKEND,
    "route_status_counts": coverage_sql.ROUTE_STATUS_COUNTS,
    "stop_status_counts": coverage_sql.STOP_STATUS_COUNTS,
    "routes_per_agency": reports_sql.ROUTES_PER_AGENCY,
    "trips_per_agency": reports_sql.TRIPS_PER_AGENCY,
    "routes_per_fare": reports_sql.ROUTES_PER_FARE,
    "average_fare": reports_sql.AVERAGE_FARE,
    "fares_by_route_type": reports_sql.FARES_BY_ROUTE_TYPE,
}

CATALOGUE_QUERIES = {
    **ENDPOINT_QUERIES,
    "first_stops": lookups_sql.FIRST_STOPS,
    "route_timetable": lookups_sql.ROUTE_TIMETABLE,
    "first_trips": lookups_sql.FIRST_TRIPS,
    "route_fare": lookups_sql.ROUTE_FARE,
    "routes_at_price": lookups_sql.ROUTES_AT_PRICE,
    "weekend_routes": coverage_sql.WEEKEND_ROUTES,
    "unserved_stops": coverage_sql.UNSERVED_STOPS,
    "routes_with_unscheduled_trips": coverage_sql.ROUTES_WITH_UNSCHEDULED_TRIPS,
    "routes_without_fare": coverage_sql.ROUTES_WITHOUT_FARE,
    "inactive_route_count": coverage_sql.INACTIVE_ROUTE_COUNT,
    "route_numbers_per_agency": reports_sql.ROUTE_NUMBERS_PER_AGENCY,
}

CATALOGUE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS query_name, count(*) AS row_count FROM ({query})"
    for name, query in CATALOGUE_QUERIES.items()
)

ENDPOINT_RECORD_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS endpoint, count(*) AS records,
           CAST(coalesce(sum(list_sum([*COLUMNS(*)])), 0) AS BIGINT) AS null_values
    FROM (SELECT CAST(COLUMNS(*) IS NULL AS INTEGER) FROM ({query}))
    """ for name, query in ENDPOINT_QUERIES.items())

EXPORTED_TRIPS = VIAGEM

_CURRENCY_LABEL = "'R$ ' || replace(CAST(round(CAST(valor AS DECIMAL(20, 9)), 2) AS VARCHAR), '.', ',')"

DASHBOARD_SNAPSHOT = f"""
    WITH slices AS ({reports_sql.SHARE_OF_TOTAL}),
    panels(panel, label, value) AS (
        SELECT 'experimental_routes', * FROM ({lookups_sql.EXPERIMENTAL_ROUTES})
        UNION ALL SELECT 'partial_routes', * FROM ({lookups_sql.PARTIAL_ROUTES})
        UNION ALL SELECT 'variant_routes', * FROM ({lookups_sql.VARIANT_ROUTES})
        UNION ALL SELECT 'routes_without_weekend', numero_linha, concat(nome_linha, ' | ', tipo)
            FROM ({coverage_sql.ROUTES_WITHOUT_WEEKEND})
        UNION ALL SELECT 'trips_per_agency', nome_consorcio, CAST(total_viagens AS VARCHAR)
            FROM ({reports_sql.TRIPS_PER_AGENCY})
        UNION ALL SELECT 'routes_per_fare', {_CURRENCY_LABEL}, CAST(total_linhas AS VARCHAR)
            FROM ({reports_sql.ROUTES_PER_FARE})
        UNION ALL SELECT 'fares_by_route_type', tipo_formatado, {_CURRENCY_LABEL}
            FROM ({reports_sql.FARES_BY_ROUTE_TYPE})
        UNION ALL SELECT 'average_fare', '', {_CURRENCY_LABEL} FROM ({reports_sql.AVERAGE_FARE}) mean(valor)
        UNION ALL SELECT 'routes_per_agency', label, pct_label FROM slices WHERE chart = 'agencies'
        UNION ALL SELECT 'route_status_counts', label,
                concat(quantity, chr(10), '(', pct_label, ')')
            FROM slices WHERE chart = 'routes'
        UNION ALL SELECT 'stop_status_counts', label,
                concat({reports_sql.FORMATTED_QUANTITY}, chr(10), '(', pct_label, ')')
            FROM slices WHERE chart = 'stops'
    )
    SELECT panel, ifnull(label, '') AS label, ifnull(value, '') AS value FROM panels
"""
