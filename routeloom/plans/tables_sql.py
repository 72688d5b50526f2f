"""DuckDB SQL equivalents of the ``tables`` plans."""

from routeloom.plans.shared_sql import (
    ESCALA,
    LINHA,
    VIAGEM,
    VIAGEM_COLUMNS,
    VISITS,
    format_clock_time,
    seconds,
)

AGENCIES = """
    SELECT agency_id AS id_consorcio, agency_name AS nome_consorcio, agency_url AS site FROM agency
"""

CALENDAR = ESCALA

STOPS = """
    SELECT stop_id AS id_ponto, stop_name AS nome_ponto, parent_station AS ponto_mais_proximo,
           platform_code AS cod_plataforma
    FROM stops
"""

FARES = "SELECT fare_id AS id_tarifa, price AS valor FROM fare_attributes"

FARE_AGENCIES = (
    "SELECT agency_id AS fk_id_consorcio, fare_id AS fk_id_tarifa FROM fare_attributes"
)

ROUTE_TYPE_LOOKUP = (
    "SELECT servico, tipo_rota FROM itinerario GROUP BY servico, tipo_rota"
)

ROUTES_WITH_RULE_FARES = """
    SELECT route_id, agency_id, route_short_name, route_long_name, route_desc, route_type, f.fare_id
    FROM routes LEFT JOIN fare_rules f USING (route_id)
"""

ROUTES = LINHA

TRIPS = VIAGEM

LISTED_VISITS = """
    SELECT line_no, trip_id AS fk_id_viagem, stop_id AS fk_id_ponto, stop_sequence AS sequencia
    FROM stop_times
"""

STOP_VISITS = f"SELECT fk_id_viagem, fk_id_ponto, sequencia FROM ({VISITS})"

TRIP_PREVIEW = f"""
    SELECT CAST(row_number() OVER (ORDER BY t.line_no, f.line_no) AS INTEGER) AS row_no,
           {VIAGEM_COLUMNS}
    FROM trips t LEFT JOIN frequencies f ON f.trip_id = t.trip_id
    QUALIFY row_no <= 50
"""

WINDOW_SECONDS = f"""
    SELECT line_no, trip_id, {seconds("start_time")} AS start_seconds,
           {seconds("end_time")} AS end_seconds, end_seconds - start_seconds AS duration_seconds
    FROM frequencies
"""

WINDOW_CLOCK_TIMES = f"""
    SELECT line_no, trip_id, {format_clock_time("start_time")} AS hora_inicio, {format_clock_time("end_time")} AS hora_fim
    FROM frequencies
"""

NETWORK = {
    "consorcio": AGENCIES,
    "escala": CALENDAR,
    "pontos_de_onibus": STOPS,
    "tarifa": FARES,
    "linha": ROUTES,
    "viagem": TRIPS,
    "pontos_de_parada": STOP_VISITS,
    "tarifa_consorcio": FARE_AGENCIES,
}

NETWORK_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in NETWORK.items()
)
