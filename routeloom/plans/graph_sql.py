"""DuckDB reference queries for ``graph``, using recursive CTEs."""

from routeloom.plans.shared_sql import CALLS, HOPS

_BUSIEST_STOP = """
    SELECT stop_id FROM stop_times WHERE stop_id IS NOT NULL
    GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1
"""

LINKS = f"SELECT from_stop, to_stop, min(seconds) AS seconds FROM ({HOPS}) GROUP BY ALL"

STATION_ROOTS = """
    WITH RECURSIVE parents AS (
        SELECT stop_id, min(parent_station) AS parent
        FROM stops WHERE stop_id IS NOT NULL GROUP BY ALL
    ),
    descended AS (
        SELECT stop_id, if(parent IS NULL, 'ok', 'dangling') AS status,
               stop_id AS root_id, 0 AS depth
        FROM parents WHERE parent IS NULL OR parent NOT IN (SELECT stop_id FROM parents)
        UNION ALL
        SELECT p.stop_id, status, root_id, depth + 1
        FROM parents p JOIN descended d ON p.parent = d.stop_id
    )
    SELECT stop_id, coalesce(status, 'cycle') AS status, root_id, depth
    FROM parents LEFT JOIN descended USING (stop_id)
"""

NETWORK_COMPONENTS = """
    WITH RECURSIVE chained AS (
        SELECT DISTINCT stop_id AS a,
               lag(stop_id, 1, stop_id) OVER (PARTITION BY trip_id ORDER BY line_no) AS b
        FROM stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
    ),
    edges AS MATERIALIZED (SELECT a, b FROM chained UNION ALL SELECT b, a FROM chained),
    labels(stop_id, component_id) USING KEY (stop_id) AS (
        SELECT DISTINCT a, a FROM edges
        UNION ALL
        SELECT b, min(changed.component_id)
        FROM labels changed
        JOIN edges ON a = changed.stop_id
        JOIN recurring.labels known ON known.stop_id = b
        WHERE changed.component_id < known.component_id
        GROUP BY b
    )
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

RIDES_FROM_HUB = f"""
    WITH RECURSIVE calls AS MATERIALIZED ({CALLS}),
    reached(stop_id, rides) USING KEY (stop_id) AS (
        SELECT stop_id, 0 FROM ({_BUSIEST_STOP})
        UNION ALL
        SELECT DISTINCT alight.stop_id, rides + 1
        FROM reached
        JOIN calls board USING (stop_id)
        JOIN calls alight
          ON alight.trip_id = board.trip_id AND alight.stop_sequence > board.stop_sequence
        WHERE alight.stop_id NOT IN (SELECT stop_id FROM recurring.reached)
    )
    SELECT stop_id, rides
    FROM (SELECT DISTINCT stop_id FROM stop_times WHERE stop_id IS NOT NULL)
    LEFT JOIN reached USING (stop_id)
"""

TRAVEL_TIME_FROM_HUB = f"""
    WITH RECURSIVE links AS MATERIALIZED ({LINKS}),
    best(stop_id, travel_seconds) USING KEY (stop_id) AS (
        SELECT stop_id, CAST(0 AS BIGINT) FROM ({_BUSIEST_STOP})
        UNION ALL
        SELECT to_stop, min(changed.travel_seconds + seconds)
        FROM best changed
        JOIN links ON from_stop = changed.stop_id AND seconds IS NOT NULL
        LEFT JOIN recurring.best known ON known.stop_id = to_stop
        WHERE known.stop_id IS NULL OR changed.travel_seconds + seconds < known.travel_seconds
        GROUP BY to_stop
    )
    SELECT * FROM best
"""
