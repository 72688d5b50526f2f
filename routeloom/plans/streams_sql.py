"""DuckDB SQL for the expected output of the ``streams`` jobs after all input is processed."""

from routeloom.plans import reports_sql
from routeloom.plans.shared_sql import SERVED_STOPS, VISITS, trim_whitespace

STOP_VISITS = VISITS

STOP_STATUS = f"""
    SELECT id_ponto, if(count(stop_id) > 0, 'Ativos', 'Desativados') AS status_ponto,
           count(stop_id) AS call_rows
    FROM (SELECT DISTINCT stop_id AS id_ponto FROM stops WHERE stop_id IS NOT NULL)
    LEFT JOIN ({SERVED_STOPS}) ON stop_id = id_ponto
    GROUP BY id_ponto
"""

TRIPS_PER_AGENCY = reports_sql.TRIPS_PER_AGENCY

SEARCH_DEMAND = f"""
    SELECT date_trunc('hour', searched_at) AS hour_start, kind,
           count(DISTINCT search_id) AS search_count,
           count(DISTINCT search_id) FILTER (ifnull({trim_whitespace("term")}, '') = '') AS rejected_count
    FROM searches GROUP BY ALL
"""
