"""DuckDB reference SQL for the road queries. Tests compare each query's output with its reference result."""

from __future__ import annotations

from lanewise.accidents.sql import LOCATED_ACCIDENTS
from lanewise.functions.sql import SEGMENTS, km, number, valid, with_nearest_segment
from lanewise.vehicles.sql import (
    MATCHED,
    PING_LINE_MATCH,
    SEGMENT_RECORDS,
    TIMED_MATCHED,
    TRACKS,
    steps,
)

_BOTH_ENDS = f"{valid('start_lat', 'start_lon')} AND {valid('end_lat', 'end_lon')}"
_LENGTH = f"CASE WHEN {_BOTH_ENDS} THEN {km(*map(number, ('start_lat', 'start_lon', 'end_lat', 'end_lon')))} END AS length_km"
_ENDS = (
    "SELECT road_id, unnest([[a_lat, a_lon], [b_lat, b_lon]]) AS here, unnest([[b_lat, b_lon], [a_lat, "
    f"a_lon]]) AS there FROM ({SEGMENTS})"
)

SEGMENT_FILE_LOAD = (
    f"SELECT * EXCLUDE (delivered_at), {_BOTH_ENDS} AS usable FROM ({SEGMENT_RECORDS})"
)

SEGMENT_HISTORY_MERGE = f"""
    WITH standing AS (
        SELECT road_id, delivered_at AS valid_from, speed_limit, road_name
        FROM (FROM road_segments UNION ALL BY NAME {SEGMENT_RECORDS}) WHERE road_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY road_id, valid_from ORDER BY file_name DESC, record_no DESC,
        speed_limit, road_name) = 1),
    changes AS (
        FROM standing WINDOW w AS (PARTITION BY road_id ORDER BY valid_from NULLS FIRST)
        QUALIFY row_number() OVER w = 1 OR speed_limit IS DISTINCT FROM lag(speed_limit) OVER w
            OR road_name IS DISTINCT FROM lag(road_name) OVER w)
    SELECT road_id, valid_from,
           lead(valid_from) OVER (PARTITION BY road_id ORDER BY valid_from NULLS FIRST) AS valid_to, speed_limit,
           road_name
    FROM changes"""

SEGMENT_LENGTHS_IN_SQL = f"SELECT road_id, {_LENGTH} FROM road_segments"
SEGMENT_LENGTHS = f"{SEGMENT_LENGTHS_IN_SQL} WHERE {_BOTH_ENDS}"
ROAD_LENGTHS = f"""
    SELECT road_name, count(*) AS segments, count(*) - count(length_km) AS invalid_segments, sum(length_km) AS total_km,
           max(length_km) AS longest_km
    FROM (SELECT DISTINCT *, {_LENGTH} FROM road_segments) GROUP BY road_name"""

_SIGN_FLIPPED_LENGTHS = [
    km(
        f"{lat_sign} * {number('start_lat')}",
        f"{lon_sign} * {number('start_lon')}",
        number("end_lat"),
        number("end_lon"),
    )
    for lat_sign, lon_sign in ((-1, 1), (1, -1))
]
ROAD_LIST_AUDIT = f"""
    FROM (SELECT *, unnest([
              CASE WHEN road_id IS NULL THEN 'no_id' WHEN count(*) OVER (PARTITION BY road_id) > 1 THEN 'reused_id' END,
              CASE WHEN coalesce(speed_limit, 0) <= 0 THEN 'no_limit' END,
              CASE WHEN length_km IS NULL THEN 'invalid_end' WHEN length_km = 0 THEN 'zero_length'
                   WHEN length_km <= 20 THEN NULL WHEN least({", ".join(_SIGN_FLIPPED_LENGTHS)}) <= 20 THEN 'lost_sign'
                   ELSE 'too_long' END]) AS problem
          FROM (SELECT DISTINCT *, {_LENGTH} FROM road_segments))
    WHERE problem IS NOT NULL"""

ROAD_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE ends AS MATERIALIZED ({_ENDS}),
    reach(home, other) AS (SELECT here, here FROM ends UNION SELECT home, there FROM reach JOIN ends ON other = here)
    SELECT home[1] AS lat, home[2] AS lon, min(other)[1] AS root_lat, min(other)[2] AS root_lon,
           count(DISTINCT other) AS junctions
    FROM reach GROUP BY home"""

SEGMENT_SPEED_PROFILE = f"""
    SELECT road_id, hour(ts)::INT AS hours, count(*) AS pings, avg(speed) AS avg_speed,
           list(speed ORDER BY speed)[(85 * count(*) + 99) // 100] AS p85_speed,
           100 * avg(speed_limit_exceeded::INT) AS speeding_pct, 100 * avg(stopping::INT) AS stopped_pct
    FROM ({MATCHED}) WHERE ts IS NOT NULL AND speed BETWEEN 0 AND 250 GROUP BY road_id, hours"""

ROAD_CONGESTION = f"""
    WITH usable AS MATERIALIZED (
        FROM ({MATCHED}) WHERE ts IS NOT NULL AND avg_distance <= 1 AND speed BETWEEN 0 AND 250),
    free AS (SELECT road_id, list(speed ORDER BY speed)[(85 * count(*) + 99) // 100] AS free_speed
             FROM usable WHERE speed > 0 GROUP BY road_id)
    SELECT road_name, hour(ts)::INT AS hours, count(*) AS pings, avg(speed) AS avg_speed,
           1 / nullif(avg(speed / free_speed), 0) AS travel_time_index
    FROM usable JOIN free USING (road_id) GROUP BY ALL"""

SEGMENT_TURN_COUNTS = f"""
    SELECT *, 100 * turns / sum(turns) OVER (PARTITION BY from_road_id) AS pct_of_exits
    FROM (SELECT before.road_id AS from_road_id, road_id AS to_road_id, count(*) AS turns,
           count(DISTINCT car_id) AS cars
          FROM ({steps(f"{TIMED_MATCHED} AND road_id IS NOT NULL")}) WHERE gap <= 30 AND before.road_id <> road_id
          GROUP BY ALL)"""

_JAMMED_MINUTES = f"""
    SELECT road_id, date_trunc('minute', ts) AS minute, list(DISTINCT car_id) AS cars
    FROM ({TIMED_MATCHED}) WHERE road_id IS NOT NULL AND stopping GROUP BY ALL HAVING count(DISTINCT car_id) >= 2"""

TRAFFIC_JAM_EPISODES = f"""
    SELECT road_id, min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS minutes,
           max(len(cars)) AS peak_cars, list_unique(flatten(list(cars)))::BIGINT AS cars
    FROM (SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY road_id ORDER BY minute)) AS episode
    FROM ({_JAMMED_MINUTES}))
    GROUP BY road_id, episode"""

JAM_CLUSTERS = f"""
    WITH RECURSIVE cells AS MATERIALIZED (SELECT {{'minute': minute, 'road_id': road_id}} AS cell FROM ({_JAMMED_MINUTES})),
    touching AS MATERIALIZED (SELECT DISTINCT a.road_id AS one, b.road_id AS two FROM ({_ENDS}) a
    JOIN ({_ENDS}) b USING (here)),
    reach(home, other) AS (
        SELECT cell, cell FROM cells
        UNION SELECT home, cell FROM reach JOIN touching ON other.road_id = one JOIN cells ON cell.road_id = two
        WHERE abs(epoch(cell.minute) - epoch(other.minute)) <= 60)
    SELECT root.minute AS first_minute, root.road_id AS first_road_id, max(home.minute) AS last_minute,
           count(DISTINCT home.road_id) AS segments, count(*) AS cells
    FROM (SELECT home, min(other) AS root FROM reach GROUP BY home) GROUP BY root"""

_MATCHED_ACCIDENT_POSITIONS = f"SELECT DISTINCT y, x, road_id FROM ({with_nearest_segment(LOCATED_ACCIDENTS)}) WHERE avg_distance <= 1"
ACCIDENTS_PER_SEGMENT = f"""
    SELECT road_id, count(counted) AS accidents, count(*) FILTER (severity IN (3, 4)) AS severe,
           max(start_time) AS last_accident
    FROM (SELECT road_id, severity, start_time, true AS counted FROM accidents_raw
    LEFT JOIN ({_MATCHED_ACCIDENT_POSITIONS}) ON y = start_lat AND x = start_lng
          UNION ALL BY NAME SELECT road_id FROM road_segments WHERE road_id IS NOT NULL)
    GROUP BY road_id"""

SEGMENT_ACCIDENT_RATES = f"""
    SELECT road_id, accidents, car_hours, accidents / car_hours AS rate,
           (rank() OVER (ORDER BY accidents / car_hours DESC))::INT AS rank_no
    FROM (SELECT road_id, count(DISTINCT (car_id, date_trunc('hour', ts))) AS car_hours
          FROM ({TIMED_MATCHED}) WHERE avg_distance <= 1 GROUP BY road_id HAVING car_hours >= 3)
    JOIN ({ACCIDENTS_PER_SEGMENT}) USING (road_id)"""

MISSING_ROAD_DISCOVERY = f"""
    WITH RECURSIVE strays AS MATERIALIZED (
        FROM ({TRACKS}) JOIN ({PING_LINE_MATCH}) USING (ping_id)
        WHERE NOT on_road AND speed > 0 AND speed <= 250 AND (y <> 0 OR x <> 0)),
    links AS MATERIALIZED (
        SELECT a.ping_id AS one, b.ping_id AS other
        FROM strays a JOIN strays b ON a.y BETWEEN b.y - 0.001 AND b.y + 0.001
        WHERE {km("a.y", "a.x", "b.y", "b.x")} <= 0.05),
    reach(stretch_id, ping_id) AS (
        SELECT one, one FROM links GROUP BY one HAVING min(other) = one
        UNION SELECT stretch_id, other FROM reach JOIN links ON ping_id = one),
    members AS (SELECT ping_id, min(stretch_id) AS stretch_id FROM reach GROUP BY ping_id)
    SELECT stretch_id, first.y + 0 AS lat, first.x + 0 AS lon,
           max({km("first.y", "first.x", "p.y", "p.x")}) AS reach_km,
           count(*) AS pings, count(DISTINCT p.car_id) AS cars, count(DISTINCT p.ts::DATE) AS days,
           avg(p.speed) AS avg_speed
    FROM members JOIN strays p USING (ping_id) JOIN strays first ON first.ping_id = stretch_id
    GROUP BY stretch_id, first.y, first.x HAVING pings >= 10 AND cars >= 3"""
