"""DuckDB reference SQL for the ping queries. The tests compare each query's output with its reference result."""

from __future__ import annotations

from lanewise.functions.sql import (
    SCORE,
    SEGMENTS,
    csv_fields,
    json_number,
    json_text,
    km,
    located,
    number,
    seconds,
    valid,
    with_nearest_segment,
)

FLAGS = "coalesce(speed > speed_limit + 10, false) AS speed_limit_exceeded, coalesce(speed = 0, false) AS stopping"


def matched_sql(pings_sql: str, partition_prefix: str = "") -> str:
    """Build SQL selecting the closest ping-segment pair per car, timestamp and any ``partition_prefix`` columns."""
    return f"""
        SELECT *, {FLAGS} FROM ({with_nearest_segment(located(pings_sql))})
        QUALIFY row_number() OVER (PARTITION BY {partition_prefix} car_id, ts ORDER BY avg_distance, road_id, speed_limit,
        road_name, speed DESC, ping_id) = 1"""


def matched_in_batches_sql(pings_sql: str) -> str:
    return matched_sql(
        f"SELECT *, time_bucket(INTERVAL 10 SECOND, received_at) AS batch_start FROM ({pings_sql})",
        "batch_start,",
    )


def steps(query: str) -> str:
    """Build SQL adding the car's previous row as ``before``, the ``gap`` in seconds and the distance ``step_km``."""
    return f"""
        SELECT *, {seconds("before.ts", "ts")} AS gap, {km("before.y", "before.x", "y", "x")} AS step_km
        FROM (SELECT *, lag(r) OVER (PARTITION BY car_id ORDER BY ts) AS before FROM ({query}) r)"""


def runs(query: str, continue_condition: str) -> str:
    """Extend :func:`steps` with a per-car ``run`` number that increments when ``continue_condition`` is not met."""
    return f"""
        SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY car_id ORDER BY ts) AS run
        FROM (SELECT *, coalesce({continue_condition}, false) AS continues FROM ({steps(query)}))"""


def cars_per_road_sql(query: str, flag_col: str, count_col: str) -> str:
    return f"""
        SELECT batch_start, road_name, count(road_name) AS {count_col}
        FROM (SELECT DISTINCT batch_start, road_name, car_id FROM ({query}) WHERE {flag_col}) GROUP BY ALL"""


def penalties(query: str) -> str:
    return (
        f"SELECT batch_start, car_id, road_name, speed_limit, max(speed) AS speed FROM ({query}) "
        "WHERE speed_limit_exceeded GROUP BY ALL"
    )


def daily_totals_sql(query: str) -> str:
    return f"""
        SELECT batch_start::DATE AS arrival_date, road_name, count(*) AS traffic_points,
               count(DISTINCT (batch_start, car_id)) FILTER (speed_limit_exceeded AND road_name IS NOT NULL)
                   AS speeding_total,
               count(DISTINCT (batch_start, car_id)) FILTER (stopping AND road_name IS NOT NULL) AS stopping_total,
               count(DISTINCT (batch_start, car_id, speed_limit)) FILTER (speed_limit_exceeded) AS penalties
        FROM ({query}) GROUP BY ALL"""


def _output_records_sql(query: str) -> str:
    """Build SQL returning each monitor output record as ``kind``, ``batch_start``, ``identity`` and ``content``."""
    return f"""
        SELECT 'traffic' AS kind, batch_start, json_array(car_id, ts) AS identity,
               json_array(road_name, lat, lon, speed) AS content FROM ({query})
        UNION ALL SELECT 'speed_limit_exceeded', batch_start, json_array(road_name), json_array(cars)
        FROM ({cars_per_road_sql(query, "speed_limit_exceeded", "cars")})
        UNION ALL SELECT 'stopping_road', batch_start, json_array(road_name), json_array(cars)
        FROM ({cars_per_road_sql(query, "stopping", "cars")})
        UNION ALL SELECT 'penalty', batch_start, json_array(car_id, road_name, speed_limit), json_array(speed)
        FROM ({penalties(query)})"""


def _quote_string_sql(expr: str) -> str:
    return rf"""'"' || regexp_replace({expr}, '(["\\])', '\\\1', 'g') || '"'"""


MATCHED = matched_sql("FROM pings")
TIMED_MATCHED = f"FROM ({MATCHED}) WHERE car_id IS NOT NULL AND ts IS NOT NULL"
BATCH_MATCHED = matched_in_batches_sql("FROM pings")
POSITIONS = f"SELECT DISTINCT ping_id, y, x FROM ({located('FROM pings')})"
TRACKS = f"""
    FROM ({located("FROM pings")}) WHERE car_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_id, ts ORDER BY ping_id) = 1"""
SEGMENT_RECORDS = rf"""
    SELECT file_name, delivered_at, record_no,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?\d+ *') THEN TRY_CAST(f[1] AS BIGINT) END AS road_id,
           f[2] AS start_lat, f[3] AS start_lon, f[4] AS end_lat, f[5] AS end_lon, {number("f[6]")} AS speed_limit,
           f[7] AS road_name
    FROM ({csv_fields("segment_files")})"""

PING_SEGMENT_MATCH = f"""
    SELECT car_id, ts, ping_id, lat, lon, speed, road_id, road_name, speed_limit, avg_distance, speed_limit_exceeded,
           stopping
    FROM ({MATCHED})"""
NEAREST_SEGMENTS = (
    f"SELECT car_id, ts, ping_id, road_id, road_name, speed_limit FROM ({MATCHED})"
)
SEGMENT_SCORES = f"SELECT car_id, ts, road_id, avg_distance FROM ({MATCHED})"
SPEEDING_FLAGS = (
    f"SELECT car_id, ts, speed, speed_limit, speed_limit_exceeded FROM ({MATCHED})"
)
SPEEDING_PINGS = f"{SPEEDING_FLAGS} WHERE speed_limit_exceeded"
STOPPING_FLAGS = (
    "SELECT ping_id, speed, coalesce(speed = 0, false) AS stopping FROM pings"
)
SPEEDING_CARS = f"SELECT DISTINCT batch_start, road_name, car_id FROM ({BATCH_MATCHED}) WHERE speed_limit_exceeded"
SPEEDING_CARS_PER_ROAD = cars_per_road_sql(
    BATCH_MATCHED, "speed_limit_exceeded", "speed_limit_exceeded_count"
)
STOPPED_CARS_PER_ROAD = cars_per_road_sql(BATCH_MATCHED, "stopping", "stopping_count")
PENALTIES_WITHOUT_ISSUE_TIME = penalties(BATCH_MATCHED)
VEHICLE_MONITOR_BACKFILL = daily_totals_sql(BATCH_MATCHED)
MONITOR_STORE_RETENTION = f"""
    WITH kept AS MATERIALIZED ({BATCH_MATCHED}),
    records AS (
        SELECT 'traffic' AS kind, batch_start, road_name, speed FROM kept
        UNION ALL BY NAME
        SELECT 'speed_limit_exceeded' AS kind, * FROM ({cars_per_road_sql("FROM kept", "speed_limit_exceeded", "cars")})
        UNION ALL BY NAME SELECT 'stopping_road' AS kind, * FROM ({cars_per_road_sql("FROM kept", "stopping", "cars")})
        UNION ALL BY NAME SELECT 'penalty' AS kind, * FROM ({penalties("FROM kept")}))
    SELECT kind, date_trunc('hour', batch_start) AS hour_start, road_name,
           if(kind = 'penalty' OR batch_start::DATE > today - 7, 'detail', 'summary') AS tier,
           count(*) AS records, max(cars) AS peak_cars, avg(speed) AS avg_speed
    FROM records, (SELECT max(received_at)::DATE AS today FROM pings) GROUP BY ALL"""
_LISTED_AND_REVISED_CTES = f"""
    WITH revisions AS (
        SELECT * EXCLUDE (file_name, delivered_at, record_no) FROM ({SEGMENT_RECORDS})
        WHERE road_id IS NOT NULL AND {valid("start_lat", "start_lon")} AND {valid("end_lat", "end_lon")}
        QUALIFY row_number() OVER (
            PARTITION BY road_id ORDER BY delivered_at DESC, file_name DESC, record_no DESC) = 1),
    revised AS MATERIALIZED (
        FROM main.road_segments ANTI JOIN revisions USING (road_id) UNION ALL BY NAME FROM revisions),
    on_listed AS MATERIALIZED ({BATCH_MATCHED}),
    on_revised AS MATERIALIZED (WITH road_segments AS (FROM revised) FROM ({BATCH_MATCHED}))"""
MONITOR_STORE_AUDIT = f"""{_LISTED_AND_REVISED_CTES}
    SELECT batch_start::DATE AS arrival_date, kind, count(*) FILTER (due.content = held.content) AS sound,
           count(*) FILTER (held.content IS NULL) AS missing, count(*) FILTER (due.content IS NULL) AS surplus,
           0::BIGINT AS repeated, count(*) FILTER (due.content != held.content) AS different
    FROM ({_output_records_sql("FROM on_revised")}) due FULL JOIN ({_output_records_sql("FROM on_listed")}) held
    USING (kind, batch_start, identity) GROUP BY ALL"""
PENALTY_CORRECTIONS = f"""{_LISTED_AND_REVISED_CTES}
    SELECT coalesce(due.batch_start, sent.batch_start) AS batch_start, coalesce(due.car_id, sent.car_id) AS car_id,
           coalesce(due.road_name, sent.road_name) AS road_name,
           coalesce(due.speed_limit, sent.speed_limit) AS speed_limit, (sent.speed IS NOT NULL)::INT AS revision,
           CASE WHEN sent.speed IS NULL THEN 'issued' WHEN due.speed IS NULL THEN 'withdrawn'
                WHEN due.speed > sent.speed THEN 'raised' ELSE 'lowered' END AS action,
           sent.speed AS speed_before, due.speed
    FROM ({penalties("FROM on_revised")}) due FULL JOIN ({penalties("FROM on_listed")}) sent
        ON due.batch_start = sent.batch_start AND due.speed_limit = sent.speed_limit
        AND due.car_id IS NOT DISTINCT FROM sent.car_id AND due.road_name IS NOT DISTINCT FROM sent.road_name
    WHERE due.speed IS DISTINCT FROM sent.speed"""

TRAFFIC_POINT_VALUES = f"""
    SELECT 'traffic' AS measurement, car_id::VARCHAR AS tag_car_id, road_name AS tag_road_segment,
           lat, lon, road_name AS road_segment, speed, ts AS time FROM ({MATCHED})"""
SPEEDING_POINT_VALUES = f"""
    SELECT 'speed_limit_exceeded' AS measurement, road_name AS tag_road_name, speed_limit_exceeded_count,
           batch_start AS time
    FROM ({SPEEDING_CARS_PER_ROAD})"""
STOPPING_POINT_VALUES = f"""
    SELECT 'stopping_road' AS measurement, road_name AS tag_road_name, stopping_count, batch_start AS time
    FROM ({STOPPED_CARS_PER_ROAD})"""
TRAFFIC_POINTS_EXPORT = rf"""
    SELECT car_id, ts, concat_ws(' ',
        concat_ws(',', 'traffic', 'car_id=' || car_id,
                  'road_segment=' || nullif(regexp_replace(road, '([, =])', '\\\1', 'g'), '')),
        concat_ws(',', 'lat=' || {_quote_string_sql("lat")}, 'lon=' || {_quote_string_sql("lon")},
                  'road_segment=' || {_quote_string_sql("road")}, 'speed=' || speed),
        epoch_ns(ts)) AS line
    FROM (SELECT *, regexp_replace(road_name, '[\r\n]', ' ', 'g') AS road FROM ({MATCHED})) WHERE ts IS NOT NULL"""

PING_SEGMENT_CANDIDATES = f"""
    SELECT ping_id, (row_number() OVER (PARTITION BY ping_id ORDER BY avg_distance, road_id))::INT AS rn, road_id,
           avg_distance
    FROM (SELECT ping_id, road_id, min({SCORE}) AS avg_distance FROM ({POSITIONS}), ({SEGMENTS})
    WHERE road_id IS NOT NULL GROUP BY ALL)
    QUALIFY rn <= 3"""

PING_LINE_MATCH = f"""
    WITH positions AS MATERIALIZED ({POSITIONS}), roads AS MATERIALIZED ({SEGMENTS}),
    plane AS (
        SELECT ping_id, road_id, 111195 * (a_lat - y) AS ay, 111195 * (b_lat - y) AS "by",
               111195 * cos(radians(y)) * (a_lon - x - 360 * round((a_lon - x) / 360)) AS ax,
               111195 * cos(radians(y)) * (b_lon - x - 360 * round((b_lon - x) / 360)) AS bx
        FROM positions JOIN roads ON a_lat BETWEEN y - 0.2 AND y + 0.2
        WHERE road_id IS NOT NULL AND {km("y", "x", "a_lat", "a_lon")} <= 20
            AND {km("y", "x", "b_lat", "b_lon")} <= 20),
    offsets AS (
        SELECT ping_id, road_id, bx - ax AS dx, "by" - ay AS dy,
               CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE least(1,
               greatest(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) END AS t,
               sqrt(pow(ax + t * dx, 2) + pow(ay + t * dy, 2)) AS metres
        FROM plane),
    best AS (
        SELECT ping_id, min(road_id) AS road_id, min(metres) AS offset_m
        FROM (FROM offsets QUALIFY metres <= min(metres) OVER (PARTITION BY ping_id) + 0.001) GROUP BY ALL
        HAVING offset_m <= 50)
    SELECT ping_id, offset_m IS NOT NULL AS on_road, road_id, offset_m FROM positions LEFT JOIN best USING (ping_id)"""

REPEAT_OFFENDERS = f"""
    SELECT (row_number() OVER (ORDER BY offence_days DESC, offences DESC, car_id))::INT AS rank_no, *
    FROM (SELECT car_id, count(DISTINCT ts::DATE) AS offence_days, count(*) AS offences,
           count(DISTINCT road_name) AS roads,
                 max(speed - speed_limit) AS worst_excess, max(ts) AS last_offence
          FROM ({TIMED_MATCHED}) WHERE speed_limit_exceeded GROUP BY car_id HAVING offence_days >= 2)
    QUALIFY rank_no <= 100"""

_SAME_SECTION = (
    "gap <= 30 AND step_km * 3600 / gap <= 300"
    " AND road_name IS NOT DISTINCT FROM before.road_name AND speed_limit IS NOT DISTINCT FROM before.speed_limit"
)
SECTION_SPEED_VIOLATIONS = f"""
    SELECT car_id, min(ts) AS start_ts, max(ts) AS end_ts, road_name, speed_limit,
           sum(step_km) FILTER (continues) AS distance_km,
           distance_km * 3600 / {seconds("start_ts", "end_ts")} AS avg_speed
    FROM ({runs(f"{TIMED_MATCHED} AND avg_distance <= 1", _SAME_SECTION)})
    GROUP BY car_id, run, road_name, speed_limit HAVING distance_km >= 0.5 AND avg_speed > speed_limit + 10"""

SPEEDING_BY_LIMIT_IN_FORCE = f"""
    SELECT *, CASE WHEN speed > listed_limit + 10 AND speed > limit_in_force + 10 THEN 'upheld'
                   WHEN speed > listed_limit + 10 THEN 'wrong' ELSE 'missed' END AS verdict
    FROM (SELECT car_id, ts, m.road_id, speed, m.speed_limit AS listed_limit,
                 CASE WHEN r.road_id IS NULL THEN m.speed_limit ELSE r.speed_limit END AS limit_in_force
          FROM ({MATCHED}) m LEFT JOIN ({SEGMENT_RECORDS}) r ON r.road_id = m.road_id AND r.delivered_at <= m.ts
          WHERE ts IS NOT NULL AND m.road_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY car_id, ts ORDER BY delivered_at DESC, file_name DESC,
          record_no DESC) = 1)
    WHERE speed > listed_limit + 10 OR speed > limit_in_force + 10"""

CAR_TRIPS = f"""
    SELECT car_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
           coalesce(sum(step_km) FILTER (continues AND step_km * 3600 / gap <= 300), 0) AS distance_km,
           max(speed) AS top_speed
    FROM ({runs(TRACKS, "gap <= 300")}) GROUP BY car_id, run"""

TRIP_ORIGIN_DESTINATION = f"""
    SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trips, count(DISTINCT car_id) AS cars,
           avg(minutes) AS avg_minutes,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY from_lat, from_lon) AS pct_of_origin
    FROM (SELECT car_id, floor(128 * arg_min(y, ts))::INT AS from_lat, floor(128 * arg_min(x, ts))::INT AS from_lon,
                 floor(128 * arg_max(y, ts))::INT AS to_lat, floor(128 * arg_max(x, ts))::INT AS to_lon,
                 {seconds("min(ts)", "max(ts)")} / 60 AS minutes
          FROM ({runs(TRACKS, "gap <= 300")}) GROUP BY car_id, run HAVING count(*) > 1)
    GROUP BY from_lat, from_lon, to_lat, to_lon"""

CAR_STOP_EPISODES = f"""
    SELECT car_id, min(ts) AS start_ts, max(ts) AS end_ts, {seconds("min(ts)", "max(ts)")} AS seconds,
           count(*) AS pings,
           arg_min(y, ts) AS lat, arg_min(x, ts) AS lon
    FROM ({runs(TRACKS, "gap <= 30 AND speed = 0 AND before.speed = 0")}) WHERE speed = 0 GROUP BY car_id, run
    HAVING seconds >= 15"""

HARSH_BRAKING_EVENTS = f"""
    SELECT car_id, ts, before.speed AS speed_before, speed AS speed_after, (before.speed - speed) / gap AS deceleration,
           y AS lat, x AS lon
    FROM ({steps(f"FROM ({TRACKS}) WHERE speed BETWEEN 0 AND 250")})
    WHERE gap BETWEEN 1 AND 5 AND deceleration > 12.36"""

TRACKER_POSITION_JUMPS = f"""
    SELECT car_id, count(*) AS steps, count(*) FILTER (jump) AS jumps, 100 * jumps / steps AS jump_pct,
           max(step_km) FILTER (jump) AS longest_jump_km, min(ts) FILTER (jump) AS first_jump_ts
    FROM (SELECT *, step_km > 1 AND step_km * 3600 / gap > 300 AS jump FROM ({steps(TRACKS)}) WHERE gap IS NOT NULL)
    GROUP BY car_id HAVING jumps > 0"""

TRACKER_FEED_HEALTH = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, sum(copies)::BIGINT AS stored_rows, count(*) AS pings,
           count(DISTINCT car_id) AS cars,
           count(*) FILTER (NOT {valid()}) AS bad_positions,
           count(*) FILTER (place > 1 AND car_id IS NOT NULL AND ts IS NOT NULL) AS resends,
           count(*) FILTER (delay > 600) AS late, median(delay) AS median_delay
    FROM (SELECT *, {seconds("ts", "received_at")} AS delay,
           row_number() OVER (PARTITION BY car_id, ts ORDER BY received_at, ping_id) AS place
          FROM (SELECT *, count(*) AS copies FROM pings GROUP BY ALL))
    GROUP BY ALL"""

TRACKER_CLOCK_OFFSETS = f"""
    WITH leads AS (
        SELECT *, min(ahead) OVER day AS least, max(ahead) OVER day AS most
        FROM (SELECT DISTINCT *, received_at::DATE AS arrival_date, {seconds("received_at", "ts")} AS ahead FROM pings
              WHERE car_id IS NOT NULL AND ts IS NOT NULL)
        WINDOW day AS (PARTITION BY car_id, arrival_date))
    SELECT car_id, arrival_date, count(*) AS pings, min(received_at) AS first_arrival, max(received_at) AS last_arrival,
           max(ahead) AS offset_seconds
    FROM leads WHERE ahead > 600 OR most < -600
    GROUP BY car_id, arrival_date HAVING count(*) >= 3 OR min(least) > 600 OR min(most) < -600"""

SCORED_CANDIDATES = f"""
    SELECT ping_id, road_id, speed_limit, road_name, {SCORE} AS avg_distance
    FROM ({POSITIONS}) JOIN ({SEGMENTS}) ON a_lat BETWEEN y - 0.01 AND y + 0.01 WHERE avg_distance <= 0.5"""

PING_MINUTE_ROLLUP = f"""
    SELECT car_id, date_trunc('minute', ts) AS minute_start, count(*) AS pings, avg(speed) AS avg_speed,
           max(speed) AS top_speed,
           count(*) FILTER (speed = 0) AS stopped_pings, arg_max(y, ts) AS last_lat, arg_max(x, ts) AS last_lon
    FROM ({TRACKS}) GROUP BY ALL"""

MESSAGES = rf"""
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN {valid()} THEN 'ok' ELSE 'bad_position' END AS status
    FROM (SELECT message_id, received_at, doc, {json_text("doc", "lat")} AS lat, {json_text("doc", "lon")} AS lon,
                 {json_number("doc", "speed")} AS speed,
                 CASE WHEN json_type(doc, '$.car_id') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(doc ->> 'car_id' AS BIGINT) END AS car_id,
                 TRY_CAST(regexp_extract(doc ->> 'timestamp', '^(\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?)\d*$',
                 1) AS TIMESTAMP) AS ts
          FROM (SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload,
                 '^\s*{{') THEN payload END AS doc FROM ping_messages))"""
DECODED_MESSAGES = (
    f"SELECT message_id, status, car_id, ts, lat, lon, speed FROM ({MESSAGES})"
)

PING_HISTORY_COMPACTION = f"""
    SELECT car_id, ts, ts::DATE AS ping_date, source, ping_id, received_at, lat, lon, speed
    FROM (SELECT *, 'stored' AS source FROM pings
          UNION ALL BY NAME SELECT *, message_id AS ping_id, 'topic' AS source FROM ({MESSAGES}))
    WHERE car_id IS NOT NULL AND ts IS NOT NULL AND {valid()}
    QUALIFY row_number() OVER (PARTITION BY car_id, ts ORDER BY received_at, source, ping_id) = 1"""
