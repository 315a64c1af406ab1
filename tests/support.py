"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lanewise.schemas import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 10, 2, 0)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float) -> datetime:
    """Return a timestamp offset from ``START_TIME``, which falls in the DST gap of the test time zone."""
    return START_TIME + timedelta(seconds=seconds)


def arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    fields = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in (column.split() for column in schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(fields.names, row))
            for row in rows
        ],
        fields,
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order that ignores floating-point rounding errors."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value is None for value in row],
            [round(value, 7) for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within a tolerance."""
    actual_rows = sorted_rows(result)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the output of the SQL query in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(actual, sorted_rows(expected))


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute great-circle distance from the angle between unit vectors, independently of the library's formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    vec1 = to_unit_vector(lat1, lon1)
    vec2 = to_unit_vector(lat2, lon2)
    return (
        2
        * 6371
        * math.atan2(math.dist(vec1, vec2), math.dist(vec1, [-value for value in vec2]))
    )
