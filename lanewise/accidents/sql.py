"""DuckDB reference SQL for the accident queries. Tests compare each query's result with its reference."""

from __future__ import annotations

from lanewise.functions.sql import csv_fields, km, number, seconds
from lanewise.schemas import ACCIDENT_TYPES
from lanewise.vehicles.sql import TRACKS


def _enrich_sql(rows: str) -> str:
    return f"""
        SELECT *, start_time::DATE AS date, strftime(start_time, '%a') AS day_of_week, month(start_time)::INT AS month,
               strftime(start_time, '%Y') AS year, hour(start_time)::INT AS hours,
               CASE WHEN hour(start_time) BETWEEN 6 AND 23 THEN 'PART_1' ELSE 'PART_2' END AS part_of_day,
               (month(start_time) % 12 // 3 + 1)::BIGINT AS season, (temperature_f - 32) * 5 / 9 AS temperature
        FROM ({rows})"""


def _parse_timestamp_sql(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^(\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?)\d*$', 1) AS TIMESTAMP)"


def _select_enriched_sql(columns: str) -> str:
    return f"SELECT accident_id, {columns} FROM ({ENRICHED_ACCIDENTS})"


_COUNTS = "count(*) AS accidents, count(*) FILTER (severity IN (3, 4)) AS severe"
_TIMEFRAME = "CASE part_of_day WHEN 'PART_1' THEN '06:00 - 23:00' ELSE '23:00 - 06:00' END AS part_of_day_timeframe"

ENRICHED_ACCIDENTS = _enrich_sql("FROM accidents_raw")
LOCATED_ACCIDENTS = "SELECT *, start_lat AS y, start_lng AS x FROM accidents_raw WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180"
IDENTIFIED_ACCIDENTS = f"FROM ({LOCATED_ACCIDENTS}) WHERE accident_id IS NOT NULL AND start_time IS NOT NULL"
DELIVERED_ACCIDENTS = f"""
    SELECT file_name, delivered_at, record_no, f[1] AS accident_id, TRY_CAST(f[3] AS INT) AS severity,
           {_parse_timestamp_sql("f[4]")} AS start_time, {_parse_timestamp_sql("f[5]")} AS end_time, f[11] AS city, f[12] AS county, f[13] AS state,
           {number("f[14]")} AS temperature_f, f[18] AS weather_condition
    FROM ({csv_fields("accident_files")})"""

ACCIDENT_ETL = f"""
    SELECT accident_id, start_time, city, county, state, weather_condition,
           date, day_of_week, month, year, hours, part_of_day, season, temperature
    FROM ({_enrich_sql(DELIVERED_ACCIDENTS)})"""

ACCIDENT_UPSERT = f"""
    SELECT accident_id, severity, start_time, end_time, state, start_time::DATE AS date, file_name AS source_file
    FROM (FROM accidents_raw UNION ALL BY NAME {DELIVERED_ACCIDENTS}) WHERE accident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY delivered_at DESC, file_name DESC, record_no DESC,
                               end_time DESC, severity DESC, start_time DESC, state DESC) = 1"""

ACCIDENT_DATABASE_EXPORT = f"""
    SELECT state, year, count(*) AS accidents_no, count(temperature) AS with_temperature,
           avg(temperature) AS avg_temperature, max(length(description))::INT AS longest_description
    FROM ({ENRICHED_ACCIDENTS}) GROUP BY ALL"""

ACCIDENT_DATES = _select_enriched_sql("start_time, date")
ACCIDENT_WEEKDAYS = _select_enriched_sql("start_time, day_of_week")
ACCIDENT_MONTHS = _select_enriched_sql("start_time, month")
ACCIDENT_YEARS = _select_enriched_sql("start_time, year")
ACCIDENT_HOURS = _select_enriched_sql("start_time, hours")
ACCIDENT_PARTS_OF_DAY = _select_enriched_sql("start_time, part_of_day")
ACCIDENT_TIMEFRAMES = _select_enriched_sql(f"start_time, part_of_day, {_TIMEFRAME}")
ACCIDENT_SEASONS = _select_enriched_sql("start_time, season")
ACCIDENT_TEMPERATURES = _select_enriched_sql("temperature_f, temperature")

ACCIDENTS_PER_DAY = "SELECT start_time::DATE AS date, count(*) AS number_of_accidents FROM accidents_raw GROUP BY ALL"
ACCIDENTS_PER_PART_OF_DAY = (
    f"SELECT {_TIMEFRAME}, count(*) AS count FROM ({ENRICHED_ACCIDENTS}) GROUP BY ALL"
)
ACCIDENTS_PER_COUNTY = (
    "SELECT county, count(*) AS count FROM accidents_raw GROUP BY ALL"
)
ACCIDENTS_PER_WEATHER = "SELECT weather_condition, count(*) AS accidents_per_weather_condition FROM accidents_raw GROUP BY ALL"
ACCIDENTS_PER_CITY = (
    "SELECT city, count(*) AS accidents_count FROM accidents_raw GROUP BY ALL"
)
ACCIDENTS_PER_STATE_YEAR = f"SELECT state, year, count(*) AS accidents_no FROM ({ENRICHED_ACCIDENTS}) GROUP BY ALL"
ACCIDENT_TOTALS = f"SELECT count(*) AS accidents, avg(temperature) AS avg_temperature FROM ({ENRICHED_ACCIDENTS})"
ACCIDENTS_ABOVE_MEAN_TEMPERATURE = f"{_select_enriched_sql('start_time, temperature')} QUALIFY temperature > avg(temperature) OVER ()"
ACCIDENTS_TEMPERATURE_SPLIT = f"""
    SELECT 100 * above / nullif(total, 0) AS percentage_of_accidents_above_avg_temp,
           100 * (total - above) / nullif(total, 0) AS percentage_of_accidents_under_avg_temp
    FROM (SELECT count(*) AS above FROM ({ACCIDENTS_ABOVE_MEAN_TEMPERATURE})),
           (SELECT count(*) AS total FROM accidents_raw)"""
ACCIDENTS_WEEKDAY_SHARE = f"""
    SELECT day_of_week, 100 * count(*) / sum(count(*)) OVER () AS percentage_of_accidents_per_day_of_week
    FROM ({ENRICHED_ACCIDENTS}) GROUP BY day_of_week"""
CITY_RANKS = f"SELECT *, (dense_rank() OVER (ORDER BY accidents_count))::INT AS rank_no FROM ({ACCIDENTS_PER_CITY})"
CITIES_FEWEST_ACCIDENTS = f"FROM ({CITY_RANKS}) WHERE rank_no <= 9"
CITIES_WITH_TOTAL = f"SELECT *, (sum(accidents_count) OVER ())::BIGINT AS total FROM ({ACCIDENTS_PER_CITY})"
CITY_SHARES = f"SELECT city, 100 * accidents_count / total AS percentage FROM ({CITIES_WITH_TOTAL})"
DAYS_IN_ORDER = f"{ACCIDENTS_PER_DAY} ORDER BY date"
DAYS_WITH_PREVIOUS_COUNT = f"SELECT *, lag(number_of_accidents, 1, 0) OVER (ORDER BY date) AS previous_accidents FROM ({ACCIDENTS_PER_DAY})"
ACCIDENTS_DAILY_CHANGE = (
    "SELECT date, number_of_accidents - previous_accidents AS accident_diff "
    f"FROM ({DAYS_WITH_PREVIOUS_COUNT}) ORDER BY date"
)
YEAR_RANKS = f"""
    SELECT *, (row_number() OVER (PARTITION BY state ORDER BY accidents_no DESC, year))::INT AS row_index
    FROM ({ACCIDENTS_PER_STATE_YEAR})"""
TOP_YEARS_PER_STATE = f"FROM ({YEAR_RANKS}) WHERE row_index <= 2"

ACCIDENT_DASHBOARD_REFRESH = f"""
    SELECT 'top_years_per_state' AS report, state AS label, year, accidents_no::DOUBLE AS amount, row_index AS rank_no
    FROM ({TOP_YEARS_PER_STATE})
    UNION ALL SELECT 'cities_fewest_accidents', city, NULL, accidents_count, rank_no FROM ({CITIES_FEWEST_ACCIDENTS})
    UNION ALL SELECT 'accidents_per_day', #1::VARCHAR, NULL, #2, NULL FROM ({ACCIDENTS_PER_DAY})
    UNION ALL SELECT 'accidents_daily_change', #1::VARCHAR, NULL, #2, NULL FROM ({ACCIDENTS_DAILY_CHANGE})
    UNION ALL SELECT 'accidents_per_part_of_day', #1, NULL, #2, NULL FROM ({ACCIDENTS_PER_PART_OF_DAY})
    UNION ALL SELECT 'accidents_per_county', #1, NULL, #2, NULL FROM ({ACCIDENTS_PER_COUNTY})
    UNION ALL SELECT 'accidents_per_weather', #1, NULL, #2, NULL FROM ({ACCIDENTS_PER_WEATHER})
    UNION ALL SELECT 'accidents_weekday_share', #1, NULL, #2, NULL FROM ({ACCIDENTS_WEEKDAY_SHARE})
    UNION ALL SELECT 'accidents_temperature_split', 'above', NULL, #1, NULL FROM ({ACCIDENTS_TEMPERATURE_SPLIT})
    UNION ALL SELECT 'accidents_temperature_split', 'under', NULL, #2, NULL FROM ({ACCIDENTS_TEMPERATURE_SPLIT})"""

_SUSPECT_VALUES = {
    **{
        name: f"{name} = '' OR {name} LIKE ' %' OR {name} LIKE '% '"
        for name, data_type in ACCIDENT_TYPES.items()
        if data_type == "string"
    },
    "severity": "severity < 1 OR severity > 4",
    "start_lat": "start_lat < -90 OR start_lat > 90",
    "start_lng": "start_lng < -180 OR start_lng > 180",
    "temperature_f": "temperature_f < -80 OR temperature_f > 140",
    "end_time": "end_time < start_time",
}
ACCIDENT_QUALITY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
               count(DISTINCT {name}) AS distinct_values,
               count(*) FILTER ({_SUSPECT_VALUES.get(name, "false")}) AS suspect_rows
        FROM accidents_raw"""
    for name in ACCIDENT_TYPES
)

ACCIDENT_PLACE_ROLLUP = f"""
    SELECT 3 AS place_level, state, county, city, {_COUNTS},
           100 * count(*) / sum(count(*)) OVER (PARTITION BY state, county) AS pct_of_parent
    FROM accidents_raw GROUP BY state, county, city
    UNION ALL SELECT 2, state, county, NULL, {_COUNTS}, 100 * count(*) / sum(count(*)) OVER (PARTITION BY state)
    FROM accidents_raw GROUP BY state, county
    UNION ALL SELECT 1, state, NULL, NULL, {_COUNTS}, 100 * count(*) / sum(count(*)) OVER () FROM accidents_raw
    GROUP BY state
    UNION ALL SELECT 0, NULL, NULL, NULL, {_COUNTS}, 100 FROM accidents_raw HAVING count(*) > 0"""

ACCIDENT_SEASON_WEATHER = f"""
    SELECT season, nullif(lower(trim(weather_condition, ' ')), '') AS weather, count(*) AS accidents,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY season) AS pct_of_season,
           100 * avg((severity >= 3)::INT) FILTER (severity BETWEEN 1 AND 4) AS severe_pct,
           avg(temperature) AS avg_temperature
    FROM ({ENRICHED_ACCIDENTS}) GROUP BY season, weather"""

ACCIDENT_TEMPERATURE_BANDS = f"""
    SELECT *, 100 * sum(accidents) OVER (PARTITION BY part_of_day
        ORDER BY band_from) / sum(accidents) OVER (PARTITION BY part_of_day) AS cumulative_pct
    FROM (SELECT part_of_day, (5 * floor(temperature / 5))::INT AS band_from, {_COUNTS}
          FROM ({ENRICHED_ACCIDENTS}) WHERE temperature_f BETWEEN -80 AND 140 GROUP BY ALL)"""

ACCIDENT_CLEARANCE_TIMES = f"""
    SELECT state, severity, count(*) AS accidents, avg(minutes) AS mean_minutes,
           quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
    FROM (SELECT *, {seconds("start_time", "end_time")} / 60 AS minutes FROM accidents_raw WHERE end_time >= start_time)
    GROUP BY ALL"""

ACCIDENT_WEEK_HOUR_MATRIX = f"""
    WITH dated AS (FROM ({ENRICHED_ACCIDENTS}) WHERE start_time IS NOT NULL),
    cells AS (
        SELECT s.state, d.day_of_week, h.hours::INT AS hours, count(a.start_time) AS accidents
        FROM (SELECT DISTINCT state FROM dated) s
        CROSS JOIN (SELECT unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS day_of_week) d
        CROSS JOIN range(24) h(hours)
        LEFT JOIN dated a ON a.state IS NOT DISTINCT FROM s.state AND a.day_of_week = d.day_of_week
            AND a.hours = h.hours GROUP BY ALL)
    SELECT *, 100 * accidents / sum(accidents) OVER (PARTITION BY state) AS pct_of_state,
           accidents = max(accidents) OVER (PARTITION BY state) AS is_peak FROM cells"""

ACCIDENT_ROLLING_TREND = """
    WITH counts AS (SELECT state, start_time::DATE AS date, count(*) AS accidents FROM accidents_raw
    WHERE start_time IS NOT NULL GROUP BY ALL),
    calendar AS (SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM counts
    GROUP BY state),
    days AS (SELECT c.*, coalesce(accidents, 0) AS accidents
             FROM calendar c LEFT JOIN counts n ON c.state IS NOT DISTINCT FROM n.state AND c.date = n.date)
    SELECT *, avg(accidents) OVER (w ROWS 6 PRECEDING) AS mean_7d,
           CASE WHEN row_number() OVER w > 28 THEN avg(accidents) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END
               AS mean_prior_28d,
           coalesce(accidents >= 3 AND accidents > 2 * mean_prior_28d, false) AS is_spike
    FROM days WINDOW w AS (PARTITION BY state ORDER BY date)"""

ACCIDENT_YEAR_OVER_YEAR = f"""
    WITH months AS (SELECT state, year, month, count(*) AS accidents FROM ({ENRICHED_ACCIDENTS})
    WHERE start_time IS NOT NULL GROUP BY ALL)
    SELECT m.*, coalesce(p.accidents, 0) AS prior_accidents,
           100 * (m.accidents - p.accidents) / p.accidents AS change_pct,
           (sum(m.accidents) OVER (PARTITION BY m.state, m.year ORDER BY m.month))::BIGINT AS year_to_date
    FROM months m LEFT JOIN months p ON m.state IS NOT DISTINCT FROM p.state AND m.month = p.month
        AND m.year::INT = p.year::INT + 1"""

_CELL = "floor(128 * y)::INT AS cell_lat, floor(128 * x)::INT AS cell_lon"
ACCIDENT_HOTSPOT_CELLS = f"""
    SELECT state, (row_number() OVER (PARTITION BY state ORDER BY accidents DESC, severe DESC, cell_lat, cell_lon))::INT
        AS rank_no, * EXCLUDE (state)
    FROM (SELECT state, {_CELL}, {_COUNTS} FROM ({LOCATED_ACCIDENTS}) GROUP BY ALL) QUALIFY rank_no <= 10"""

ACCIDENT_HOTSPOT_REGIONS = f"""
    WITH RECURSIVE dense AS (SELECT {_CELL}, {_COUNTS} FROM ({LOCATED_ACCIDENTS}) GROUP BY ALL HAVING count(*) >= 5),
    reach(home, other) AS (
        SELECT [cell_lat, cell_lon], [cell_lat, cell_lon] FROM dense
        UNION SELECT home, [cell_lat, cell_lon] FROM reach
        JOIN dense ON abs(other[1] - cell_lat) <= 1 AND abs(other[2] - cell_lon) <= 1)
    SELECT root[1] AS cell_lat, root[2] AS cell_lon, count(*) AS cells, sum(accidents)::BIGINT AS accidents,
           sum(severe)::BIGINT AS severe, max(accidents) AS peak_accidents
    FROM (SELECT home, min(other) AS root FROM reach GROUP BY home)
    JOIN dense ON home = [dense.cell_lat, dense.cell_lon] GROUP BY root"""

_APART = km("a.y", "a.x", "b.y", "b.x")
SECONDARY_ACCIDENTS = f"""
    WITH reports AS ({IDENTIFIED_ACCIDENTS}),
    pairs AS (
        SELECT b.accident_id, a.accident_id AS primary_id,
               {seconds("a.start_time", "b.start_time")} / 60 AS gap_minutes, {_APART} AS distance_km
        FROM reports a JOIN reports b ON b.start_time > a.start_time + INTERVAL 10 MINUTE
            AND b.start_time <= a.start_time + INTERVAL 120 MINUTE
        WHERE a.accident_id <> b.accident_id AND distance_km <= 1)
    SELECT accident_id, count(DISTINCT primary_id) OVER (PARTITION BY accident_id) AS earlier_accidents, primary_id,
           gap_minutes, distance_km
    FROM pairs QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY gap_minutes, primary_id, distance_km) = 1"""

ACCIDENT_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE reports AS ({IDENTIFIED_ACCIDENTS}),
    links AS MATERIALIZED (
        SELECT DISTINCT a.accident_id AS one, b.accident_id AS two FROM reports a
        JOIN reports b ON b.start_time BETWEEN a.start_time - INTERVAL 10 MINUTE AND a.start_time + INTERVAL 10 MINUTE
        WHERE {_APART} <= 0.2),
    reach(accident_id, other) AS (
        SELECT accident_id, accident_id FROM accidents_raw WHERE accident_id IS NOT NULL
        UNION SELECT accident_id, two FROM reach JOIN links ON other = one)
    SELECT accident_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY accident_id"""

ACCIDENT_TRAFFIC_IMPACT = f"""
    WITH reports AS ({IDENTIFIED_ACCIDENTS}
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY start_time, y, x) = 1),
    near AS (
        SELECT accident_id, car_id, speed, ts BETWEEN start_time AND start_time + INTERVAL 30 MINUTE AS during
        FROM reports a JOIN ({TRACKS}) b ON b.y BETWEEN a.y - 0.01 AND a.y + 0.01
        WHERE speed BETWEEN 0 AND 250 AND {_APART} <= 0.2)
    SELECT accident_id, count(DISTINCT car_id) FILTER (during) AS cars,
           count(DISTINCT car_id) FILTER (during AND speed = 0) AS stopped_cars,
           avg(speed) FILTER (during) AS speed_during, avg(speed) FILTER (NOT during) AS speed_otherwise
    FROM near GROUP BY accident_id HAVING cars > 0"""

_FACTORS = (
    "state",
    "weather_condition",
    "junction",
    "traffic_signal",
    "day_of_week",
    "part_of_day",
    "season",
    "freezing",
    "low_visibility",
    "wet",
)


def _format_per_factor(template: str, separator: str = " AND ") -> str:
    return separator.join(
        template.format(name=name, bit=1 << index)
        for index, name in enumerate(_FACTORS)
    )


ACCIDENT_RISK_PATTERNS = f"""
    WITH used AS MATERIALIZED (
        SELECT *, temperature_f <= 32 AS freezing, visibility_mi < 1 AS low_visibility, precipitation_in > 0 AS wet
        FROM ({ENRICHED_ACCIDENTS}) WHERE severity BETWEEN 1 AND 4),
    patterns AS MATERIALIZED (
        SELECT {_format_per_factor("if(mask & {bit} > 0, used.{name}, NULL) AS {name}", ", ")}, {_COUNTS}, mask
        FROM used, range(1024) masks(mask) WHERE {_format_per_factor("(mask & {bit} = 0 OR used.{name} IS NOT NULL)")}
        GROUP BY ALL HAVING count(*) >= 20 AND 1000 * count(*) >= (SELECT count(*) FROM used)),
    parts AS (SELECT a.range AS whole, b.range AS part FROM range(1024) a, range(1024) b WHERE whole & part = part),
    beaten AS (
        SELECT p.* FROM patterns p JOIN parts ON whole = p.mask AND part < whole JOIN patterns q ON q.mask = part
        AND {_format_per_factor("if(part & {bit} > 0, p.{name}, NULL) IS NOT DISTINCT FROM q.{name}")}
        WHERE p.severe * q.accidents <= q.severe * p.accidents)
    SELECT * EXCLUDE (mask), severe / accidents / (SELECT severe / accidents FROM patterns WHERE mask = 0) AS lift
    FROM (FROM patterns WHERE mask > 0 EXCEPT FROM beaten)"""
