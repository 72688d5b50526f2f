"""DuckDB reference queries for ``audits``."""

from routeloom.model import FEED_FILES, TABLES
from routeloom.plans.shared_sql import (
    CALLS,
    LINHA,
    VIAGEM,
    folded,
    seconds,
    trim_whitespace,
)
from routeloom.plans.tables_sql import NETWORK

_LIMIT_PREDICATES = {
    "agency_id": "agency_id BETWEEN -2147483648 AND 2147483647",
    **{
        flag: f"{flag} BETWEEN -128 AND 127"
        for flag in ("monday", "sunday", "direction_id")
    },
    **{
        time_column: f"{seconds(time_column)} IS NOT NULL"
        for time_column in ("start_time", "end_time", "arrival_time", "departure_time")
    },
}

BROKEN_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, CAST({table.key[0]} AS VARCHAR) AS key_1,
           CAST({(*table.key, "NULL")[1]} AS VARCHAR) AS key_2, count(*) AS row_count
    FROM ({NETWORK[name]})
    GROUP BY {", ".join(table.key)}
    HAVING count(*) > 1 OR {table.key[0]} IS NULL OR {table.key[-1]} IS NULL
    """ for name, table in TABLES.items())

REPEATED_AGENCY_NAMES = """
    SELECT agency_name AS nome_consorcio, count(*) AS row_count
    FROM agency GROUP BY agency_name HAVING count(agency_name) > 1
"""

BROKEN_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value,
           count(*) AS row_count
    FROM ({NETWORK[name]}) child
    WHERE {column} IS NOT NULL
      AND NOT EXISTS (FROM ({NETWORK[parent]}) WHERE {TABLES[parent].key[0]} = child.{column})
    GROUP BY {column}
    """
    for name, table in TABLES.items()
    for column, parent in table.foreign_keys.items()
)

VALUES_BEYOND_LIMITS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name,
           count({column}) FILTER (NOT ({_LIMIT_PREDICATES.get(column, f"length({column}) <= 255")}))
               AS bad_values,
           count({column}) AS checked_values
    FROM {name} HAVING bad_values > 0
    """
    for name, file in FEED_FILES.items()
    for column, data_type in file.columns.items()
    if data_type == "string" or column in _LIMIT_PREDICATES
)

ROUTE_FANOUT = f"""
    WITH repeated AS (
        SELECT id_linha AS id, count(*) AS route_rows FROM ({LINHA})
        GROUP BY id HAVING count(id_linha) > 1
    )
    SELECT id AS route_id,
           (SELECT count(*) FROM routes r WHERE r.route_id = id) AS listings,
           (SELECT count(*) FROM fare_rules f WHERE f.route_id = id) AS rule_rows,
           (
               SELECT count(DISTINCT [tipo_rota])
               FROM routes r JOIN itinerario ON servico = route_short_name WHERE r.route_id = id
           ) AS type_count,
           route_rows,
           (SELECT count(DISTINCT trip_id) FROM trips t WHERE t.route_id = id) AS distinct_trips,
           route_rows * (SELECT count(id_viagem) FROM ({VIAGEM}) WHERE fk_id_linha = id)
               AS counted_trips
    FROM repeated
"""

BROKEN_TRIP_SEQUENCES = f"""
    WITH calls AS ({CALLS}),
    listed AS (SELECT trip_id, count(*) AS n FROM stop_times WHERE trip_id IS NOT NULL GROUP BY 1),
    kept AS (SELECT trip_id, count(*) AS n, count(DISTINCT stop_id) AS stops FROM calls GROUP BY 1),
    backward AS (
        SELECT trip_id, count(*) AS n
        FROM (
            SELECT trip_id FROM calls WHERE departure IS NOT NULL
            QUALIFY departure < lag(departure) OVER (PARTITION BY trip_id ORDER BY stop_sequence)
        )
        GROUP BY ALL
    )
    SELECT trip_id, coalesce(kept.n, 0) AS call_count, listed.n - call_count AS skipped_rows,
           call_count - coalesce(stops, 0) AS revisits, coalesce(backward.n, 0) AS backward_steps
    FROM listed LEFT JOIN kept USING (trip_id) LEFT JOIN backward USING (trip_id)
    WHERE call_count < 2 OR skipped_rows > 0 OR revisits > 0 OR backward_steps > 0
"""

STOP_NAME_VARIANTS = f"""
    SELECT stop_name,
           first(stop_name) OVER (PARTITION BY alike ORDER BY stop_rows DESC, stop_name)
               AS preferred_name,
           stop_rows, count(*) OVER (PARTITION BY alike) AS spellings
    FROM (
        SELECT stop_name, {folded(trim_whitespace("stop_name"))} AS alike, count(*) AS stop_rows
        FROM stops WHERE {trim_whitespace("stop_name")} <> '' GROUP BY ALL
    )
    QUALIFY spellings > 1
"""
