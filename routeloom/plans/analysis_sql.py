"""DuckDB reference queries for ``analysis``. Queries for approximate jobs return exact values."""

from routeloom.plans.shared_sql import (
    ACTIVE_ROUTES,
    CALLS,
    HOPS,
    ROUTE_STOPS,
    SERVED_STOPS,
    WEEKEND_ROUTE_IDS,
    seconds,
)

_WINDOWS = f"""
    SELECT DISTINCT trip_id, {seconds("start_time")} AS opens, {seconds("end_time")} AS closes,
           headway_secs
    FROM frequencies WHERE closes > opens
"""

ROUTE_PROFILE = f"""
    WITH runs AS (SELECT DISTINCT route_id, trip_id FROM trips WHERE trip_id IS NOT NULL),
    windows AS (SELECT DISTINCT trip_id, start_time, end_time FROM frequencies),
    prices AS (SELECT route_id, price FROM fare_rules JOIN fare_attributes USING (fare_id))
    SELECT route_id,
           (SELECT count(*) FROM runs WHERE route_id = r.route_id) AS trip_count,
           (SELECT count(*) FROM runs JOIN windows USING (trip_id) WHERE route_id = r.route_id)
               AS window_count,
           (SELECT count(*) FROM ({ROUTE_STOPS}) WHERE route_id = r.route_id) AS stop_count,
           (SELECT min(price) FROM prices WHERE route_id = r.route_id) AS min_price,
           (SELECT max(price) FROM prices WHERE route_id = r.route_id) AS max_price,
           route_id IN ({WEEKEND_ROUTE_IDS}) AS runs_weekends
    FROM (SELECT DISTINCT route_id FROM routes WHERE route_id IS NOT NULL) r
"""

AGENCY_SCORECARD = f"""
    WITH reach AS (
        SELECT agency_id, stop_id, count(*) OVER (PARTITION BY stop_id) AS agencies
        FROM agency JOIN routes USING (agency_id) JOIN ({ROUTE_STOPS}) USING (route_id)
        GROUP BY agency_id, stop_id
    )
    SELECT agency_id, agency_name,
           (SELECT count(DISTINCT route_id) FROM routes WHERE agency_id = a.agency_id)
               AS route_count,
           (
               SELECT count(DISTINCT route_id) FROM routes
               WHERE agency_id = a.agency_id AND route_id IN ({ACTIVE_ROUTES})
           ) AS active_routes,
           (
               SELECT count(DISTINCT trip_id) FROM routes JOIN trips USING (route_id)
               WHERE agency_id = a.agency_id
           ) AS trip_count,
           (SELECT count(*) FROM reach WHERE agency_id = a.agency_id) AS stop_count,
           (SELECT count(*) FROM reach WHERE agency_id = a.agency_id AND agencies = 1)
               AS exclusive_stops
    FROM (
        SELECT agency_id, min(agency_name) AS agency_name
        FROM agency WHERE agency_id IS NOT NULL GROUP BY agency_id
    ) a
"""

EXACT_STOP_TRAFFIC = """
    SELECT stop_id, count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes
    FROM stop_times LEFT JOIN trips USING (trip_id)
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL GROUP BY ALL
"""

TRIP_TIMES = f"""
    SELECT trip_id, min(departure) AS first_departure,
           CASE WHEN count(departure) > 1 THEN max(departure) - min(departure) END AS duration
    FROM (SELECT trip_id, {seconds("departure_time")} AS departure FROM stop_times)
    WHERE trip_id IS NOT NULL GROUP BY ALL
"""

SORTED_AGENCY_DURATIONS = f"""
    SELECT agency_id, list(duration ORDER BY duration) AS durations
    FROM (SELECT DISTINCT agency_id, trip_id FROM routes JOIN trips USING (route_id))
    JOIN ({TRIP_TIMES}) USING (trip_id)
    WHERE agency_id IS NOT NULL AND duration IS NOT NULL GROUP BY ALL
"""

TRIP_PATTERNS = f"""
    SELECT route_id, direction_id, stop_path, count(*) AS trip_count,
           row_number() OVER (
               PARTITION BY route_id, direction_id ORDER BY count(*) DESC, stop_path
           ) = 1 AS is_main
    FROM (SELECT DISTINCT trip_id, route_id, direction_id FROM trips WHERE route_id IS NOT NULL)
    JOIN (
        SELECT trip_id, string_agg(stop_id, '>' ORDER BY stop_sequence) AS stop_path
        FROM ({CALLS}) GROUP BY ALL
    ) USING (trip_id)
    GROUP BY route_id, direction_id, stop_path
"""

STOP_LINKS = f"""
    SELECT from_stop, to_stop, count(DISTINCT trip_id) AS trip_count, count(seconds) AS timed_hops,
           min(seconds) AS min_seconds, quantile_cont(seconds, 0.5) AS median_seconds
    FROM ({HOPS}) GROUP BY ALL
"""

VARIANT_OVERLAP = f"""
    WITH reach AS (
        SELECT route_short_name AS number, list_distinct(list(stop_id)) AS stops
        FROM routes LEFT JOIN ({ROUTE_STOPS}) USING (route_id) GROUP BY ALL
    )
    SELECT v.number AS variant_number, substr(v.number, 3) AS base_number,
           b.number IS NOT NULL AS base_exists,
           len(list_intersect(v.stops, coalesce(b.stops, []))) AS shared_stops,
           len(v.stops) - shared_stops AS added_stops,
           coalesce(len(b.stops), 0) - shared_stops AS skipped_stops
    FROM reach v LEFT JOIN reach b ON b.number = substr(v.number, 3)
    WHERE regexp_matches(v.number, '^[Ss][PpVv]')
"""

ROUTE_TRANSFER_COUNTS = f"""
    WITH members AS ({ROUTE_STOPS})
    SELECT a.route_id, count(DISTINCT a.stop_id) AS stop_count,
           count(DISTINCT b.stop_id) AS transfer_stops,
           count(DISTINCT b.route_id) AS connected_routes
    FROM members a LEFT JOIN members b ON a.stop_id = b.stop_id AND a.route_id <> b.route_id
    GROUP BY ALL
"""

SIMILAR_ROUTES = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY route_id) AS stops FROM ({ROUTE_STOPS}))
    SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_stops,
           count(*) / (a.stops + b.stops - count(*)) AS similarity
    FROM members a JOIN members b ON a.stop_id = b.stop_id AND a.route_id < b.route_id
    GROUP BY a.route_id, b.route_id, a.stops, b.stops
    HAVING 10 * count(*) >= 7 * (a.stops + b.stops - count(*))
"""

ROUTE_SERVICE_SPANS = f"""
    WITH windows AS (
        SELECT DISTINCT route_id, direction_id, service_id, opens, closes
        FROM trips JOIN ({_WINDOWS}) USING (trip_id)
        WHERE route_id IS NOT NULL AND direction_id IS NOT NULL AND service_id IS NOT NULL
    ),
    beginnings AS (
        SELECT DISTINCT route_id, direction_id, service_id, opens FROM windows w
        WHERE NOT EXISTS (
            FROM windows e
            WHERE e.route_id = w.route_id AND e.direction_id = w.direction_id
              AND e.service_id = w.service_id AND e.opens < w.opens AND e.closes >= w.opens
        )
    )
    SELECT route_id, direction_id, service_id, b.opens AS start_seconds, max(closes) AS end_seconds,
           count(*) AS window_count,
           b.opens - lag(max(closes)) OVER (
               PARTITION BY route_id, direction_id, service_id ORDER BY b.opens
           ) AS gap_seconds
    FROM windows ASOF JOIN beginnings b USING (route_id, direction_id, service_id, opens)
    GROUP BY route_id, direction_id, service_id, b.opens
"""

STOP_DEPARTURES_BY_HOUR = f"""
    WITH calls AS (
        SELECT *, min(departure) OVER (PARTITION BY trip_id) AS earliest FROM ({CALLS})
        WHERE departure IS NOT NULL
          AND trip_id IN (
              SELECT trip_id FROM trips JOIN calendar USING (service_id) WHERE monday = 1
          )
    ),
    runs AS (
        SELECT trip_id, unnest(range(opens, closes, headway_secs)) AS starts
        FROM ({_WINDOWS}) WHERE headway_secs > 0
    )
    SELECT stop_id,
           CAST((departure + ifnull(starts - earliest, 0)) // 3600 % 24 AS INTEGER) AS hour_of_day,
           count(*) AS departures
    FROM calls LEFT JOIN runs USING (trip_id) GROUP BY ALL
"""

DAILY_SERVICE_SUPPLY = f"""
    WITH days AS (
        SELECT *, CAST(unnest(generate_series(
            try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY
        )) AS DATE) AS service_date
        FROM calendar
        WHERE regexp_full_match(start_date || '-' || end_date, '[0-9]{{8}}-[0-9]{{8}}')
    ),
    running AS (
        SELECT DISTINCT agency_id, service_date, route_id, trip_id
        FROM trips JOIN routes USING (route_id) JOIN days USING (service_id)
        WHERE agency_id IS NOT NULL AND trip_id IS NOT NULL AND 1 =
            [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
    ),
    runs AS (
        SELECT trip_id, sum(len(range(opens, closes, headway_secs))) AS runs
        FROM ({_WINDOWS}) WHERE headway_secs > 0 GROUP BY ALL
    ),
    lengths AS (
        SELECT trip_id, max(shape_dist_traveled) - min(shape_dist_traveled) AS metres
        FROM stop_times WHERE isfinite(shape_dist_traveled) GROUP BY ALL
    ),
    of_routes AS (
        SELECT agency_id, service_date, count(DISTINCT route_id) AS route_count
        FROM running GROUP BY ALL
    )
    SELECT agency_id, service_date, route_count, count(*) AS trip_count,
           CAST(sum(ifnull(runs, 1)) AS BIGINT) AS run_count,
           sum(ifnull(runs, 1) * ifnull(metres, 0)) / 1000 AS vehicle_km
    FROM (SELECT DISTINCT agency_id, service_date, trip_id FROM running)
    JOIN of_routes USING (agency_id, service_date)
    LEFT JOIN runs USING (trip_id) LEFT JOIN lengths USING (trip_id)
    GROUP BY ALL
"""

FILLED_STOP_TIMES = f"""
    WITH calls AS (
        SELECT trip_id, stop_sequence, stop_id, {seconds("departure_time")} AS t,
               CASE WHEN isfinite(shape_dist_traveled) THEN shape_dist_traveled END AS d,
               dense_rank() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS n
        FROM stop_times
        WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY line_no) = 1
    ),
    timed AS (SELECT * FROM calls WHERE t IS NOT NULL),
    judged AS (
        SELECT c.*, a, b, CASE
            WHEN c.t IS NOT NULL THEN 'listed'
            WHEN (b.t >= a.t) IS NOT TRUE THEN 'unknown'
            WHEN b.d > a.d AND c.d BETWEEN a.d AND b.d THEN 'distance'
            ELSE 'position' END AS time_source
        FROM calls c
        ASOF LEFT JOIN timed a ON a.trip_id = c.trip_id AND a.n < c.n
        ASOF LEFT JOIN timed b ON b.trip_id = c.trip_id AND b.n > c.n
    )
    SELECT trip_id, stop_sequence, stop_id, CASE time_source
        WHEN 'listed' THEN t
        WHEN 'distance' THEN a.t + (b.t - a.t) * ((d - a.d) / (b.d - a.d))
        WHEN 'position' THEN a.t + (b.t - a.t) * ((n - a.n) / (b.n - a.n))
        END AS departure_seconds, time_source
    FROM judged
"""

NEAREST_SERVED_STOP = f"""
    WITH positions AS (
        SELECT stop_id, stop_lat AS lat, stop_lon AS lon, stop_id IN ({SERVED_STOPS}) AS served
        FROM stops
        WHERE stop_id IS NOT NULL AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
          AND NOT (stop_lat = 0 AND stop_lon = 0)
    ),
    nearest AS (
        SELECT a.stop_id, b.stop_id AS nearest_stop_id,
               2 * 6371000 * asin(sqrt(least(1,
                   sin(radians(b.lat - a.lat) / 2) ** 2
                   + cos(radians(a.lat)) * cos(radians(b.lat))
                     * sin(radians(b.lon - a.lon) / 2) ** 2
               ))) AS distance_m
        FROM positions a JOIN positions b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
        WHERE NOT a.served AND b.served AND distance_m <= 500
        QUALIFY row_number() OVER (PARTITION BY a.stop_id ORDER BY distance_m, b.stop_id) = 1
    )
    SELECT stop_id, nearest_stop_id, distance_m
    FROM (SELECT DISTINCT stop_id FROM positions WHERE NOT served) LEFT JOIN nearest USING (stop_id)
"""
