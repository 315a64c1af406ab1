"""DuckDB reference queries for the tests, giving each streaming job's expected output once its stream has ended."""

from __future__ import annotations

from lanewise.accidents.sql import DELIVERED_ACCIDENTS, IDENTIFIED_ACCIDENTS
from lanewise.functions.sql import km, located, seconds, valid, with_nearest_segment
from lanewise.vehicles.sql import (
    FLAGS,
    MESSAGES,
    cars_per_road_sql,
    daily_totals_sql,
    matched_in_batches_sql,
    penalties,
    runs,
)

_MATCHED_MESSAGES = matched_in_batches_sql(
    f"SELECT *, message_id AS ping_id FROM ({MESSAGES})"
)
_VALID_PINGS = f"""
    FROM ({located("FROM pings")}) WHERE car_id IS NOT NULL AND abs({seconds("ts", "received_at")}) <= 600
    QUALIFY row_number() OVER (PARTITION BY car_id, ts ORDER BY received_at, ping_id) = 1"""
_MATCHED_PINGS = f"SELECT *, {FLAGS} FROM ({with_nearest_segment(_VALID_PINGS)})"

CONSUMED_MESSAGES = "FROM ping_messages"
PING_TOPIC_ARCHIVE = f"SELECT message_id, received_at::DATE AS arrival_date, status, car_id, ts, lat, lon, speed FROM ({MESSAGES})"

VEHICLE_MONITOR = f"""
    WITH kept AS MATERIALIZED ({_MATCHED_MESSAGES})
    SELECT 'traffic' AS kind, batch_start, car_id, ts, road_name, NULL::DOUBLE AS speed_limit, lat, lon, speed FROM kept
    UNION ALL BY NAME SELECT 'speed_limit_exceeded' AS kind, *
    FROM ({cars_per_road_sql("FROM kept", "speed_limit_exceeded", "cars")})
    UNION ALL BY NAME SELECT 'stopping_road' AS kind, * FROM ({cars_per_road_sql("FROM kept", "stopping", "cars")})
    UNION ALL BY NAME SELECT 'penalty' AS kind, * FROM ({penalties("FROM kept")})"""
MONITOR_DAILY_TOTALS = daily_totals_sql(_MATCHED_MESSAGES)
MONITOR_ROAD_COUNTS = f"SELECT kind, batch_start, road_name, cars FROM ({VEHICLE_MONITOR}) WHERE cars IS NOT NULL"

_LATEST_POSITIONS = f"""
    FROM ({located(MESSAGES)}) WHERE car_id IS NOT NULL AND ts <= received_at + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY ts DESC, message_id DESC) = 1"""
STREAM_CAR_LAST_POSITION = f"""
    SELECT car_id, ts, y AS lat, x AS lon, speed, road_id, road_name
    FROM ({_LATEST_POSITIONS}) LEFT JOIN (SELECT car_id, road_id, road_name FROM ({with_nearest_segment(_LATEST_POSITIONS)})) USING (car_id)"""

STREAM_PING_DEDUP = f"""
    SELECT ping_id, car_id, ts,
           CASE WHEN car_id IS NULL OR ts IS NULL OR NOT {valid()} THEN 'invalid'
                WHEN {seconds("ts", "received_at")} > 600 THEN 'late' WHEN {seconds("ts", "received_at")} < -600
                    THEN 'future'
                WHEN ping_id IN (SELECT ping_id FROM ({_VALID_PINGS})) THEN 'kept' ELSE 'resend' END AS status
    FROM (SELECT DISTINCT * FROM pings)"""

STREAM_SEGMENT_SPEEDS = f"""
    SELECT date_trunc('minute', ts) AS window_start, road_id, count(*) AS pings, count(DISTINCT car_id) AS cars,
           avg(speed) AS avg_speed, count(*) FILTER (speed_limit_exceeded) AS speeding_pings
    FROM ({_MATCHED_PINGS}) GROUP BY ALL"""

STREAM_JAM_ALERTS = f"""
    SELECT time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(10 * back) AS window_start, road_id,
           count(DISTINCT car_id) FILTER (stopping) AS stopped_cars, count(DISTINCT car_id) AS cars
    FROM ({_MATCHED_PINGS}), range(6) slides(back) WHERE road_id IS NOT NULL GROUP BY ALL HAVING stopped_cars >= 3"""

STREAM_CAR_TRIPS = f"""
    SELECT car_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
           count(*) FILTER (speed = 0) AS stopped_pings,
           avg(speed) AS avg_speed, max(speed) AS top_speed
    FROM ({runs(_VALID_PINGS, "gap <= 300")}) GROUP BY car_id, run"""

STREAM_SPEEDING_EPISODES = f"""
    SELECT car_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings, max(speed - speed_limit) AS max_excess,
           first(road_name ORDER BY ts) AS road_name
    FROM ({runs(_MATCHED_PINGS, "gap <= 30 AND speed_limit_exceeded AND before.speed_limit_exceeded")})
    WHERE speed_limit_exceeded GROUP BY car_id, run"""

STREAM_ACCIDENT_COUNTS = f"""
    SELECT state, start_time::DATE AS date, count(*) AS accidents, count(*) FILTER (severity IN (3, 4)) AS severe
    FROM (FROM ({DELIVERED_ACCIDENTS}) WHERE accident_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY delivered_at DESC, file_name DESC,
          record_no DESC) = 1)
    GROUP BY ALL"""

_DISTANCE_KM = km("p.y", "p.x", "a.y", "a.x")
STREAM_ACCIDENT_WARNINGS = f"""
    SELECT accident_id, car_id, min(ts) AS first_ts, count(DISTINCT ts) AS pings, min({_DISTANCE_KM}) AS closest_km
    FROM ({_VALID_PINGS}) p JOIN ({IDENTIFIED_ACCIDENTS}) a ON ts BETWEEN start_time AND start_time + INTERVAL 30 MINUTE
    WHERE {_DISTANCE_KM} <= 0.5 GROUP BY ALL"""

STREAM_ROAD_STATUS = f"""
    WITH counted AS MATERIALIZED (
        SELECT road_id, batch_start + to_seconds(10 * ahead) AS tick, count(*) AS pings,
               CASE WHEN avg(stopping::INT) > 0.5 THEN 'standing'
                    WHEN avg(speed_limit_exceeded::INT) > 0.5 THEN 'speeding' ELSE 'flowing' END AS status
        FROM ({_MATCHED_MESSAGES}), range(1, 7) ticks(ahead) WHERE road_id IS NOT NULL AND speed BETWEEN 0 AND 250
        GROUP BY road_id, tick)
    SELECT coalesce(now.road_id, before.road_id) AS road_id,
           coalesce(now.tick, before.tick + INTERVAL 10 SECOND) AS changed_at, coalesce(now.status, 'silent') AS status,
           coalesce(before.status, 'silent') AS previous_status, coalesce(now.pings, 0) AS pings
    FROM counted now FULL JOIN counted before
        ON now.road_id = before.road_id AND now.tick = before.tick + INTERVAL 10 SECOND
    WHERE now.status IS DISTINCT FROM before.status"""
