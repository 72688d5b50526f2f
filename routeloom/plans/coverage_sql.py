"""DuckDB reference queries for ``coverage``."""

from routeloom.plans.shared_sql import (
    ACTIVE_ROUTES,
    LINHA,
    SERVED_STOPS,
    WEEKEND_ROUTE_IDS,
)

_ROUTES_BY_SERVICE_PREFIX = (
    "SELECT route_id FROM trips JOIN calendar USING (service_id) WHERE"
)

WEEKEND_ROUTES = f"""
    SELECT DISTINCT route_short_name AS numero_linha, route_long_name AS nome_linha
    FROM routes WHERE route_id IN ({WEEKEND_ROUTE_IDS})
"""

ROUTES_WITHOUT_WEEKEND = f"""
    SELECT numero_linha, nome_linha, tipo FROM ({LINHA})
    WHERE (id_linha IN ({WEEKEND_ROUTE_IDS})) IS NOT TRUE
"""

ROUTE_SERVICE_DAYS = f"""
    SELECT DISTINCT route_id,
           (route_id IN ({_ROUTES_BY_SERVICE_PREFIX} monday = 1)) IS TRUE AS runs_weekdays,
           route_id IN ({WEEKEND_ROUTE_IDS}) AS weekend_as_loaded,
           (route_id IN ({_ROUTES_BY_SERVICE_PREFIX} 1 IN (saturday, sunday))) IS TRUE AS weekend_by_days
    FROM routes WHERE route_id IS NOT NULL
"""

UNSERVED_STOPS = f"""
    SELECT stop_id AS id_ponto, stop_name AS nome_ponto, CAST(NULL AS VARCHAR) AS fk_id_viagem
    FROM stops WHERE (stop_id IN ({SERVED_STOPS})) IS NOT TRUE
"""

ROUTES_WITH_UNSCHEDULED_TRIPS = """
    SELECT DISTINCT route_id AS id_linha, route_long_name AS nome_linha
    FROM routes JOIN trips USING (route_id) WHERE service_id IS NULL
"""

ROUTES_WITHOUT_FARE = f"""
    SELECT id_linha, nome_linha FROM ({LINHA})
    WHERE NOT EXISTS (FROM fare_attributes WHERE fare_id = fk_id_tarifa)
"""

INACTIVE_ROUTE_COUNT = f"""
    SELECT count(*) AS quantidade FROM ({LINHA}) WHERE (id_linha IN ({ACTIVE_ROUTES})) IS NOT TRUE
"""

ROUTE_STATUS_COUNTS = f"""
    SELECT if(route_id IN ({ACTIVE_ROUTES}), 'Ativa', 'Inativa') AS status_linha,
           count(*) AS quantidade
    FROM (SELECT DISTINCT route_id FROM routes) GROUP BY 1
"""

STOP_STATUS_COUNTS = f"""
    SELECT if(stop_id IN ({SERVED_STOPS}), 'Ativos', 'Desativados') AS status_ponto,
           count(*) AS quantidade
    FROM (SELECT DISTINCT stop_id FROM stops) GROUP BY 1
"""
