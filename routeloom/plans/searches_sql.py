"""DuckDB SQL equivalents of the ``searches`` plans."""

from routeloom.plans.shared_sql import VISITS, folded, trim_whitespace

_NORMALIZED_SEARCHES = f"""
    SELECT DISTINCT search_id, kind, direction_id AS chosen, nullif({trim_whitespace("term")}, '') AS typed,
           {folded("typed")} AS search_key
    FROM searches
"""

ITINERARY_SEARCH = f"""
    WITH numbered AS (SELECT {folded("route_short_name")} AS search_key, route_id FROM routes),
    defaults AS (
        SELECT search_key, min(direction_id) AS usual
        FROM (SELECT search_key, min(route_id) AS route_id FROM numbered GROUP BY search_key)
        JOIN trips USING (route_id) GROUP BY ALL
    ),
    extents AS (
        SELECT search_key, direction_id AS sentido,
               count(DISTINCT (stop_name, sequencia)) AS length,
               max(sequencia) AS last_sequence
        FROM numbered
        JOIN trips USING (route_id)
        JOIN ({VISITS}) ON fk_id_viagem = trip_id
        JOIN stops ON stop_id = fk_id_ponto
        GROUP BY ALL
    ),
    resolved AS (
        SELECT search_id, search_key,
               CASE WHEN typed IS NULL THEN 'rejected'
                    WHEN usual IS NULL THEN 'not_found' ELSE 'ok' END
                   AS status,
               CASE WHEN status = 'ok' THEN coalesce(chosen, usual) END AS sentido
        FROM ({_NORMALIZED_SEARCHES}) LEFT JOIN defaults USING (search_key) WHERE kind = 'route'
    )
    SELECT search_id, status, sentido,
           CASE WHEN status = 'ok' THEN coalesce(length, 0) END AS itinerary_rows, last_sequence
    FROM resolved LEFT JOIN extents USING (search_key, sentido)
"""

STOP_SEARCH = f"""
    WITH named AS (SELECT {folded("stop_name")} AS search_key, stop_id FROM stops),
    matches AS (SELECT search_key, count(DISTINCT stop_id) AS stops FROM named GROUP BY ALL),
    answers AS (
        SELECT search_key,
               count(DISTINCT (route_short_name, route_long_name, trip_headsign)) AS length
        FROM named
        JOIN stop_times USING (stop_id) JOIN trips USING (trip_id) JOIN routes USING (route_id)
        GROUP BY ALL
    )
    SELECT search_id,
           CASE WHEN typed IS NULL THEN 'rejected' WHEN length > 0 THEN 'ok' ELSE 'not_found' END
               AS status,
           CASE WHEN typed IS NOT NULL THEN coalesce(stops, 0) END AS matched_stops,
           CASE WHEN typed IS NOT NULL THEN coalesce(length, 0) END AS answer_rows
    FROM ({_NORMALIZED_SEARCHES}) LEFT JOIN matches USING (search_key) LEFT JOIN answers USING (search_key)
    WHERE kind = 'stop'
"""

# DuckDB's levenshtein operates on bytes, so it only prefilters candidate pairs for the exact check.
STOP_NAME_SUGGESTIONS = f"""
    WITH names AS (
        SELECT {folded(trim_whitespace("stop_name"))} AS name, count(DISTINCT stop_id) AS stop_count
        FROM stops WHERE name <> '' GROUP BY ALL
    ),
    terms AS (
        SELECT search_key AS term, count(*) AS search_count FROM ({_NORMALIZED_SEARCHES})
        WHERE kind = 'stop' AND search_key <> '' AND search_key NOT IN (SELECT name FROM names)
        GROUP BY ALL
    ),
    near AS MATERIALIZED (
        FROM terms JOIN names ON length(name) BETWEEN length(term) - 1 AND length(term) + 1
        WHERE levenshtein(term, name) <= 4
    )
    SELECT term AS folded_term, name AS folded_name, search_count, stop_count FROM near
    WHERE EXISTS (
        FROM generate_series(0, length(term)) same(n)
        WHERE left(term, n) = left(name, n) AND (
            substr(term, n + 2) IN (substr(name, n + 1), substr(name, n + 2))
            OR substr(term, n + 1) = substr(name, n + 2)
        )
    )
"""

FREQUENT_SEARCH_TERMS = f"""
    SELECT kind, lower(typed) AS search_term, count(*) AS search_estimate
    FROM ({_NORMALIZED_SEARCHES}) WHERE typed IS NOT NULL GROUP BY kind, search_term
    QUALIFY count(*) >= 0.002 * sum(count(*)) OVER ()
"""
