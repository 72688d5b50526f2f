"""DuckDB SQL fragments shared by multiple queries."""

PRICE = "CAST(price AS DOUBLE)"


def seconds(time_expr: str) -> str:
    """Return SQL that parses a time into seconds since the service day began, or null if invalid."""
    hours, minutes, secs = (
        f"CAST(split_part(trim({time_expr}), ':', {n}) AS BIGINT)" for n in (1, 2, 3)
    )
    is_valid = (
        f"regexp_full_match({time_expr}, ' *[0-9]{{1,3}}:[0-5][0-9]:[0-5][0-9] *')"
    )
    return f"(CASE WHEN {is_valid} THEN {hours} * 3600 + {minutes} * 60 + {secs} END)"


def format_clock_time(time_expr: str) -> str:
    total_seconds = f"coalesce({seconds(time_expr)}, 0)"
    return (
        f"printf('%02d:%02d', {total_seconds} // 3600 % 24, {total_seconds} // 60 % 60)"
    )


def trim_whitespace(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def folded(text_expr: str) -> str:
    return f"lower(strip_accents({text_expr}))"


ESCALA = """
    SELECT service_id AS id_escala, monday AS seg_sex,
           CASE WHEN row_number() OVER (ORDER BY line_no) = 2 THEN 1 ELSE sunday END AS sab_dom
    FROM calendar
"""

LINHA = """
    SELECT r.route_id AS id_linha, route_short_name AS numero_linha, route_long_name AS nome_linha,
           route_desc AS descricao, coalesce(tipo_rota, route_type) AS tipo,
           agency_id AS fk_id_consorcio, f.fare_id AS fk_id_tarifa
    FROM routes r
    LEFT JOIN fare_rules f ON f.route_id = r.route_id
    LEFT JOIN (SELECT DISTINCT servico, tipo_rota FROM itinerario) ON servico = route_short_name
"""

VIAGEM_COLUMNS = f"""
    t.trip_id AS id_viagem, trip_headsign AS nome_destino, direction_id AS sentido,
    route_id AS fk_id_linha, service_id AS fk_id_escala,
    {format_clock_time("start_time")} AS hora_inicio, {format_clock_time("end_time")} AS hora_fim
"""

VIAGEM = f"SELECT {VIAGEM_COLUMNS} FROM trips t LEFT JOIN frequencies f ON f.trip_id = t.trip_id"

VISITS = """
    SELECT trip_id AS fk_id_viagem, stop_id AS fk_id_ponto, stop_sequence AS sequencia, line_no
    FROM stop_times
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_id ORDER BY line_no) = 1
"""

CALLS = f"""
    SELECT trip_id, stop_id, stop_sequence, {seconds("departure_time")} AS departure
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY line_no) = 1
"""

HOPS = f"""
    SELECT trip_id, from_stop, to_stop, CASE WHEN elapsed >= 0 THEN elapsed END AS seconds
    FROM (
        SELECT trip_id, stop_id AS from_stop, lead(stop_id) OVER along AS to_stop,
               lead(departure) OVER along - departure AS elapsed
        FROM ({CALLS})
        WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence)
    )
    WHERE from_stop <> to_stop
"""

ROUTE_STOPS = """
    SELECT DISTINCT route_id, stop_id FROM trips JOIN stop_times USING (trip_id)
    WHERE route_id IS NOT NULL AND stop_id IS NOT NULL
"""

SERVED_STOPS = (
    "SELECT stop_id FROM stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL"
)

ACTIVE_ROUTES = (
    "SELECT route_id FROM trips WHERE trip_id IS NOT NULL AND route_id IS NOT NULL"
)

WEEKEND_ROUTE_IDS = f"""
    SELECT route_id FROM trips JOIN ({ESCALA}) ON id_escala = service_id
    WHERE sab_dom = 1 AND route_id IS NOT NULL
"""
