"""DuckDB SQL equivalents of the ``reports`` plans."""

from routeloom.plans.coverage_sql import ROUTE_STATUS_COUNTS, STOP_STATUS_COUNTS
from routeloom.plans.lookups_sql import ROUTE_FARE
from routeloom.plans.shared_sql import LINHA, PRICE, VIAGEM, VISITS, folded

_TYPE_LABEL = f"""
    coalesce(
        MAP {{'regular': 'Regular', 'brt': 'BRT', '700': 'Especial', 'frescao': 'Frescão'}}
            [{folded("tipo")}],
        tipo
    )
"""

_PCT_TENTHS = "(2000 * quantity + total) // (2 * nullif(total, 0))"

_PCT_LABEL = f"({_PCT_TENTHS} // 10) || '.' || ({_PCT_TENTHS} % 10) || '%'"

FORMATTED_QUANTITY = "replace(format('{:,}', quantity), ',', '.')"

ROUTES_PER_AGENCY = f"""
    SELECT agency_name AS nome_consorcio, count(numero_linha) AS total_linhas
    FROM agency JOIN ({LINHA}) ON fk_id_consorcio = agency_id GROUP BY ALL
"""

ROUTE_NUMBERS_PER_AGENCY = """
    SELECT agency_name AS nome_consorcio, count(route_short_name) AS total_linhas
    FROM agency JOIN (SELECT DISTINCT route_short_name, agency_id FROM routes) USING (agency_id)
    GROUP BY ALL
"""

TRIPS_PER_AGENCY = f"""
    SELECT agency_name AS nome_consorcio, count(id_viagem) AS total_viagens
    FROM agency
    JOIN ({LINHA}) ON fk_id_consorcio = agency_id
    JOIN ({VIAGEM}) ON fk_id_linha = id_linha
    GROUP BY ALL
"""

ROUTES_PER_FARE = f"""
    SELECT {PRICE} AS valor, count(*) AS total_linhas
    FROM (SELECT DISTINCT * FROM fare_rules WHERE route_id IN (SELECT route_id FROM routes))
    JOIN fare_attributes USING (fare_id)
    GROUP BY ALL
"""

AVERAGE_FARE = "SELECT avg(price) AS media_valor FROM fare_attributes"

FARES_BY_ROUTE_TYPE = f"""
    SELECT DISTINCT {_TYPE_LABEL} AS tipo_formatado, {PRICE} AS valor
    FROM ({LINHA}) JOIN fare_attributes ON fare_id = fk_id_tarifa
    WHERE tipo <> ''
"""

SHARE_OF_TOTAL = f"""
    WITH slices(chart, label, quantity) AS (
        SELECT 'agencies', * FROM ({ROUTES_PER_AGENCY})
        UNION ALL SELECT 'routes', * FROM ({ROUTE_STATUS_COUNTS})
        UNION ALL SELECT 'stops', * FROM ({STOP_STATUS_COUNTS})
    )
    SELECT chart, label, quantity, CAST({_PCT_TENTHS} AS DOUBLE) / 10 AS pct, {_PCT_LABEL} AS pct_label
    FROM (SELECT *, sum(quantity) OVER (PARTITION BY chart) AS total FROM slices)
"""

ROUTE_TYPE_LABELS = f"""
    SELECT tipo, {_TYPE_LABEL} AS tipo_formatado, count(*) AS total_linhas
    FROM ({LINHA}) GROUP BY ALL
"""

ROUTE_PRICE_LABELS = f"""
    SELECT DISTINCT numero_linha, valor,
           'R$ ' || replace(CAST(valor AS VARCHAR), '.', ',') AS valor_formatado
    FROM ({ROUTE_FARE})
"""

STOP_VISIT_LABELS = f"""
    SELECT fk_id_ponto, quantity AS quantidade,
           {FORMATTED_QUANTITY} || chr(10) || '(' || {_PCT_LABEL} || ')' AS label
    FROM (
        SELECT fk_id_ponto, count(*) AS quantity, sum(count(*)) OVER () AS total
        FROM ({VISITS}) GROUP BY fk_id_ponto
    )
"""

DESTINATION_LABELS = """
    SELECT DISTINCT route_id AS fk_id_linha, ifnull(trip_headsign, '') AS nome_destino FROM trips
"""
