"""DuckDB SQL equivalents of the ``lookups`` plans."""

from routeloom.plans.shared_sql import LINHA, VIAGEM, VISITS, folded

_PRIMARY_ROUTES = """
    SELECT route_short_name AS numero_linha, min(route_id) AS route_id
    FROM routes WHERE route_short_name IS NOT NULL GROUP BY ALL
"""

_ROUTES_WITH_FARES = f"""
    SELECT price AS valor, nome_linha, numero_linha
    FROM ({LINHA}) JOIN fare_attributes ON fare_id = fk_id_tarifa
"""

_ROUTES_LIKE = f"SELECT numero_linha, nome_linha FROM ({LINHA}) WHERE {folded('numero_linha')} LIKE"

ROUTE_ITINERARY = f"""
    SELECT DISTINCT route_short_name AS numero_linha, direction_id AS sentido,
           stop_name AS nome_ponto, sequencia
    FROM routes
    JOIN trips USING (route_id)
    JOIN ({VISITS}) ON fk_id_viagem = trip_id
    JOIN stops ON stop_id = fk_id_ponto
    WHERE route_short_name IS NOT NULL AND direction_id IS NOT NULL
"""

FIRST_STOPS = f"""
    SELECT numero_linha, sentido,
           CAST(row_number() OVER (
               PARTITION BY numero_linha, sentido
               ORDER BY sequencia NULLS FIRST, nome_ponto NULLS FIRST
           ) AS INTEGER) AS row_no,
           nome_ponto, sequencia
    FROM ({ROUTE_ITINERARY})
    QUALIFY row_no <= 5
"""

ROUTE_DESTINATIONS = f"""
    SELECT DISTINCT numero_linha, direction_id AS sentido, trip_headsign AS nome_destino
    FROM ({_PRIMARY_ROUTES}) JOIN trips USING (route_id)
"""

DEFAULT_ITINERARY = f"""
    SELECT * FROM ({ROUTE_ITINERARY}) i
    WHERE sentido = (
        SELECT min(d.sentido) FROM ({ROUTE_DESTINATIONS}) d WHERE d.numero_linha = i.numero_linha
    )
"""

ROUTES_AT_STOP = """
    SELECT DISTINCT stop_name AS nome_ponto, route_short_name AS numero_linha,
           route_long_name AS nome_linha, trip_headsign AS nome_destino
    FROM stops
    JOIN stop_times USING (stop_id)
    JOIN trips USING (trip_id)
    JOIN routes USING (route_id)
    WHERE stop_name <> ''
"""

ROUTE_TIMETABLE = f"""
    SELECT numero_linha,
           row_number() OVER (
               PARTITION BY numero_linha
               ORDER BY sentido NULLS FIRST, hora_inicio, hora_fim, nome_destino NULLS FIRST
           ) AS row_no,
           nome_destino, sentido, hora_inicio, hora_fim
    FROM ({LINHA}) JOIN ({VIAGEM}) ON fk_id_linha = id_linha
    WHERE numero_linha IS NOT NULL
"""

FIRST_TRIPS = f"""
    SELECT *,
           CAST(row_number() OVER (
               PARTITION BY fk_id_linha, sentido, fk_id_escala
               ORDER BY hora_inicio, hora_fim DESC, id_viagem NULLS FIRST, nome_destino NULLS FIRST
           ) AS INTEGER) AS row_no
    FROM ({VIAGEM})
    WHERE fk_id_linha IS NOT NULL AND sentido IS NOT NULL AND fk_id_escala IS NOT NULL
    QUALIFY row_no <= 100
"""

EXPERIMENTAL_ROUTES = f"{_ROUTES_LIKE} 'lecd%'"

PARTIAL_ROUTES = f"{_ROUTES_LIKE} 'sp%'"

VARIANT_ROUTES = f"{_ROUTES_LIKE} 'sv%'"

ROUTE_FARE = f"{_ROUTES_WITH_FARES} WHERE numero_linha IS NOT NULL"

ROUTES_AT_PRICE = f"{_ROUTES_WITH_FARES} WHERE price = 15.00"
