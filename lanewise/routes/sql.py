"""DuckDB reference SQL for the route queries. Tests compare each query's output with its reference result."""

from __future__ import annotations

from lanewise.accidents.sql import LOCATED_ACCIDENTS
from lanewise.functions.sql import (
    json_number,
    json_text,
    km,
    located,
    with_nearest_segment,
)
from lanewise.vehicles.sql import MATCHED

_PARSED_ROUTE_FILES = r"""
    SELECT file_name, json_extract(CASE WHEN json_valid(json_text) THEN json_text END, '$[*]') AS elements
    FROM route_files WHERE json_valid(json_text) AND regexp_matches(json_text, '^\s*\[')"""

STORED_ROUTE_POINTS = f"""
    SELECT file_name, (place - 1)::INT AS seq, {json_text("point", "lat")} AS lat, {json_text("point", "lon")} AS lon,
           {json_number("point", "speed")} AS speed
    FROM (SELECT file_name, unnest(elements) AS point, generate_subscripts(elements, 1) AS place FROM ({_PARSED_ROUTE_FILES}))"""
VALID_ROUTE_POINTS = located(STORED_ROUTE_POINTS)

ROUTE_FLEET_PINGS = f"""
    SELECT file_name, car_id, seq, TIMESTAMP '2024-01-01 08:00:00' + to_seconds(3 * car_id + 2 * seq) AS ts, lat, lon,
           speed
    FROM ({STORED_ROUTE_POINTS}), range(15) cars(car_id)"""

ROUTE_SUMMARY = f"""
    WITH legs AS (
        SELECT file_name, speed, before.speed AS leg_speed, {km("before.y", "before.x", "y", "x")} AS km
        FROM (SELECT *, lag(p) OVER (PARTITION BY file_name ORDER BY seq) AS before FROM ({VALID_ROUTE_POINTS}) p)),
    readable AS (
        SELECT file_name, any_value(len(elements)) AS points, count(legs.file_name) AS valid_points,
               coalesce(sum(km), 0) AS length_km,
               coalesce(sum(60 * km / leg_speed) FILTER (leg_speed > 0), 0) AS drive_minutes,
               count(*) FILTER (speed = 0 AND leg_speed IS DISTINCT FROM 0) AS halts
        FROM ({_PARSED_ROUTE_FILES}) LEFT JOIN legs USING (file_name) GROUP BY file_name)
    SELECT file_name, points IS NOT NULL AS readable, points, valid_points, length_km, drive_minutes, halts
    FROM route_files LEFT JOIN readable USING (file_name)"""

ROUTE_LIMIT_CHECK = f"""
    SELECT file_name, road_name, count(*) AS points, min(seq) AS first_seq,
           count(*) FILTER (speed > speed_limit + 10) AS speeding_points,
           count(*) FILTER (speed = 0) AS stopped_points,
           max(speed - speed_limit) FILTER (speed > speed_limit + 10) AS max_excess
    FROM ({with_nearest_segment(VALID_ROUTE_POINTS)}) GROUP BY ALL"""

ROUTE_ACCIDENT_EXPOSURE = f"""
    SELECT file_name, count(DISTINCT accident_id) AS accidents,
           count(DISTINCT accident_id) FILTER (severity IN (3, 4)) AS severe,
           max(start_time) AS last_accident
    FROM ({_PARSED_ROUTE_FILES}) LEFT JOIN (
        SELECT file_name, accident_id, severity, start_time
        FROM ({VALID_ROUTE_POINTS}) p JOIN ({LOCATED_ACCIDENTS}) a ON a.y BETWEEN p.y - 0.01 AND p.y + 0.01
        WHERE accident_id IS NOT NULL AND {km("p.y", "p.x", "a.y", "a.x")} <= 0.1) USING (file_name)
    GROUP BY file_name"""

ALL_SIMILAR_ROUTES = f"""
    WITH routes AS (SELECT file_name, list(DISTINCT floor(1024 * y) || ' ' || floor(1024 * x)) AS cells
    FROM ({VALID_ROUTE_POINTS}) GROUP BY ALL)
    SELECT a.file_name AS file_a, b.file_name AS file_b,
           len(list_intersect(a.cells, b.cells)) / list_unique(a.cells || b.cells) AS similarity
    FROM routes a JOIN routes b ON a.file_name < b.file_name WHERE similarity >= 0.7"""

ROUTE_OBSERVED_TIMES = f"""
    WITH readings AS MATERIALIZED ({MATCHED}), points AS MATERIALIZED ({VALID_ROUTE_POINTS}),
    usable AS (SELECT road_id, hour(ts) AS hour, speed FROM readings WHERE ts IS NOT NULL AND speed BETWEEN 0 AND 250),
    hourly AS (SELECT road_id, hour, avg(speed) AS at_hour FROM usable GROUP BY ALL HAVING count(*) >= 10),
    overall AS (SELECT road_id, avg(speed) AS usual FROM usable GROUP BY ALL HAVING count(*) >= 10),
    pairs AS (SELECT file_name, seq, y, x, lead(y) OVER route AS to_y, lead(x) OVER route AS to_x FROM points
              WINDOW route AS (PARTITION BY file_name ORDER BY seq)),
    steps AS MATERIALIZED (SELECT *, {km("y", "x", "to_y", "to_x")} AS km FROM pairs WHERE to_y IS NOT NULL),
    on_roads AS MATERIALIZED ({with_nearest_segment("FROM steps")}),
    by_hour AS (SELECT file_name, steps.km, road_id, speed_limit, unnest(range(24)) AS hour
                FROM steps LEFT JOIN on_roads USING (file_name, seq)),
    timed AS (SELECT *, coalesce(at_hour, usual, CASE WHEN speed_limit > 0 THEN speed_limit END, 50) AS speed
              FROM by_hour LEFT JOIN hourly USING (road_id, hour) LEFT JOIN overall USING (road_id))
    SELECT file_name, hour::INT AS hour, sum(km) AS distance_km, sum(60 * km / greatest(speed, 5)) AS minutes,
           coalesce(sum(km) FILTER (usual IS NOT NULL), 0) AS observed_km
    FROM timed GROUP BY file_name, hour"""
