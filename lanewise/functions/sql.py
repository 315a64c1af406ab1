"""Pieces of DuckDB SQL that the statements in each package's ``sql`` module share.

Those statements say what a query returns in the plainest way, by brute force and without regard to
scale. The tests compare each query with its statement.
"""

from __future__ import annotations


def _finite_or_null_sql(text: str) -> str:
    return f"nullif(nullif(TRY_CAST({text} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def number(text: str) -> str:
    decimal = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{decimal}') THEN {_finite_or_null_sql(f'trim({text})')} END"


def valid(lat: str = "lat", lon: str = "lon") -> str:
    return f"coalesce(abs({number(lat)}) <= 90 AND abs({number(lon)}) <= 180, false)"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    haversine = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    return f"(2 * 6371 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def csv_fields(table: str) -> str:
    """Each record of a table of CSV files, with its fields as the list ``f``."""
    unquoted = """CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END"""
    return rf"""
        SELECT file_name, delivered_at, record_no::INT AS record_no,
               list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda x: nullif({unquoted}, '')) AS f
        FROM (SELECT file_name, delivered_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
              FROM (SELECT *, list_filter(regexp_split_to_array(csv_text, '\r?\n')[2:], lambda x: x <> '') AS lines
              FROM {table}))"""


def json_text(document: str, key: str) -> str:
    return (
        f"CASE WHEN json_type({document}, '$.{key}') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN json_extract_string({document}, '$.{key}') END"
    )


def json_number(document: str, key: str) -> str:
    value = _finite_or_null_sql(f"json_extract_string({document}, '$.{key}')")
    return f"CASE WHEN json_type({document}, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value} END"


SEGMENTS = f"""
    SELECT road_id, speed_limit, road_name,
           {number("start_lat")} AS a_lat, {number("start_lon")} AS a_lon, {number("end_lat")} AS b_lat,
           {number("end_lon")} AS b_lon
    FROM road_segments WHERE {valid("start_lat", "start_lon")} AND {valid("end_lat", "end_lon")}"""

SCORE = f"({km('y', 'x', 'a_lat', 'a_lon')} + {km('y', 'x', 'b_lat', 'b_lon')}) / 2"


def located(rows: str) -> str:
    """The rows with valid ``lat`` and ``lon`` texts, with the numbers as ``y`` and ``x``."""
    return f"SELECT *, {number('lat')} AS y, {number('lon')} AS x FROM ({rows}) WHERE {valid()}"


def with_nearest_segment(rows: str) -> str:
    """Rows with ``y`` and ``x``, each with the best of all segments."""
    return f"""
        WITH positioned AS MATERIALIZED ({rows}), roads AS MATERIALIZED ({SEGMENTS}),
        best AS (
            SELECT y, x, min({{'avg_distance': {SCORE}, 'road_id': road_id,
                              'speed_limit': speed_limit, 'road_name': road_name}}) AS best
            FROM (SELECT DISTINCT y, x FROM positioned), roads GROUP BY y, x)
        SELECT positioned.*, unnest(best) FROM positioned JOIN best USING (y, x)"""
