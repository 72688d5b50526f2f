"""DuckDB reference queries for ``loading``."""

from routeloom.model import TABLES
from routeloom.plans.shared_sql import LINHA, SERVED_STOPS, folded
from routeloom.plans.tables_sql import NETWORK, NETWORK_SIZES, STOPS


def _build_outcomes_sql(table_name: str) -> str:
    table = TABLES[table_name]
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    is_orphan = " OR ".join(
        f"{column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {TABLES[parent].key[0]} FROM {parent} WHERE outcome = 'loaded')"
        for column, parent in table.foreign_keys.items()
    )
    key_columns = ", ".join(table.key)
    unique_column = table.unique_name or "CAST(NULL AS VARCHAR)"
    return f"""
        WITH keyed AS (
            SELECT *,
                CASE WHEN {has_null_key} THEN 'null_key' WHEN {is_orphan or "FALSE"} THEN 'orphan' END
                AS bad_key
            FROM ({NETWORK[table_name]})
        ),
        single AS (
            SELECT *, coalesce(bad_key, CASE
                WHEN row_number() OVER (
                    PARTITION BY bad_key, {key_columns} ORDER BY {unique_column} NULLS LAST
                ) > 1
                THEN 'repeated_key' END) AS fault
            FROM keyed
        )
        SELECT *, coalesce(fault, CASE
            WHEN {unique_column} IS NOT NULL
             AND row_number() OVER (PARTITION BY fault, {unique_column} ORDER BY {key_columns}) > 1
            THEN 'repeated_name' ELSE 'loaded' END) AS outcome
        FROM single
    """


_ALL_OUTCOMES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, outcome FROM {name}" for name in TABLES
)

LOADED_ROW_COUNTS = NETWORK_SIZES

DATABASE_ROW_COUNTS = f"""
    SELECT table_name, list_position({list(NETWORK)}, table_name) AS load_order, row_count
    FROM ({NETWORK_SIZES})
"""

CONSTRAINT_OUTCOMES = f"""
    WITH {", ".join(f"{name} AS ({_build_outcomes_sql(name)})" for name in TABLES)}
    SELECT table_name, outcome, count(*) AS row_count
    FROM ({_ALL_OUTCOMES})
    GROUP BY ALL
"""

REACH_AT_PRICE = """
    SELECT route_short_name AS numero_linha, count(DISTINCT trip_id) AS total_viagens,
           count(DISTINCT stop_id) AS total_pontos
    FROM routes JOIN trips USING (route_id) JOIN stop_times USING (trip_id)
    WHERE direction_id = 0 AND route_id IN (
        SELECT route_id FROM fare_rules JOIN fare_attributes USING (fare_id) WHERE price = 15.00
    )
    GROUP BY ALL
"""

TIDIED_STOPS = f"""
    WITH kept AS (
        FROM ({STOPS})
        WHERE id_ponto IN ({SERVED_STOPS}) OR id_ponto IN (SELECT parent_station FROM stops)
    )
    SELECT id_ponto, nome_ponto,
           if(ponto_mais_proximo IN (SELECT id_ponto FROM kept), ponto_mais_proximo, NULL)
               AS ponto_mais_proximo,
           cod_plataforma
    FROM kept
    UNION ALL
    SELECT stop_id, NULL, NULL, NULL FROM ({SERVED_STOPS} EXCEPT SELECT id_ponto FROM kept)
"""

SPELLING_CHECKS = f"""
    SELECT 1 AS statement_no, stop_id AS item_id, stop_name AS item_text
    FROM stops WHERE {folded("stop_name")} LIKE 'praca %'
    UNION ALL
    SELECT 2, id_linha, numero_linha FROM ({LINHA})
    WHERE {folded("tipo")} IN ('frescao', 'brt') OR {folded("numero_linha")} LIKE 'lecd%'
    UNION ALL
    SELECT 3, id_linha, fk_id_tarifa
    FROM ({LINHA}) JOIN fare_attributes ON {folded("fk_id_tarifa")} = {folded("fare_id")}
"""
