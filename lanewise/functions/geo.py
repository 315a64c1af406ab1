"""Geospatial helpers. Coordinate arguments are column names or SQL expressions, in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from lanewise.functions.parsing import DECIMAL_PATTERN

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
METRES_PER_DEGREE = 111195.0
MAP_CELLS_PER_DEGREE = 128


def _is_valid_coordinate_sql(text: str, bound: int) -> str:
    return f"({text} RLIKE r'{DECIMAL_PATTERN}' AND abs(try_cast({text} AS DOUBLE)) <= {bound})"


def _coordinate_sql(text: str, bound: int) -> str:
    return (
        f"if({_is_valid_coordinate_sql(text, bound)}, try_cast({text} AS DOUBLE), NULL)"
    )


def _distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # Rounding can push the argument just above 1 for antipodal points, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def valid_position_sql(lat: str, lon: str) -> str:
    """Return :func:`is_valid_position` as a SQL string, for use inside a lambda."""
    return f"coalesce({_is_valid_coordinate_sql(lat, 90)} AND {_is_valid_coordinate_sql(lon, 180)}, false)"


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that the ``lat`` and ``lon`` strings are decimals in [-90, 90] and [-180, 180]. Never null."""
    return expr(valid_position_sql(lat, lon))


def is_in_coordinate_range(lat: str, lon: str) -> Column:
    """Check that numeric ``lat`` and ``lon`` are in [-90, 90] and [-180, 180]. Never null."""
    return expr(f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)")


def degrees_sql(text: str) -> str:
    """Return SQL that casts a validated coordinate string to a double, normalizing negative zero to zero."""
    return f"(try_cast({text} AS DOUBLE) + 0D)"


def degrees(text: str) -> Column:
    """Return :func:`degrees_sql` as a column."""
    return expr(degrees_sql(text))


def located(df: DataFrame) -> DataFrame:
    """Keep rows with valid ``lat`` and ``lon`` strings and add numeric ``latitude`` and ``longitude`` columns."""
    coordinate_exprs = ", ".join(
        f"if({source_col} RLIKE r'{DECIMAL_PATTERN}', {degrees_sql(source_col)}, NULL) AS {alias}"
        for source_col, alias in (("lat", "latitude"), ("lon", "longitude"))
    )
    # Filters are not pushed down through a generator, so each string is parsed only once.
    return df.selectExpr("*", f"inline(array(struct({coordinate_exprs})))").where(
        is_in_coordinate_range("latitude", "longitude")
    )


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance between two positions, or null if any coordinate is null."""
    return expr(_distance_sql(lat1, lon1, lat2, lon2))


def segment_score_sql(
    lat: str, lon: str, a_lat: str, a_lon: str, b_lat: str, b_lon: str
) -> str:
    """Return SQL for the match score: the mean distance in km from a position to a segment's endpoints."""
    return f"({_distance_sql(lat, lon, a_lat, a_lon)} + {_distance_sql(lat, lon, b_lat, b_lon)}) / 2"


def cartesian_coordinates_sql(lat: str, lon: str) -> tuple[str, str, str]:
    """Return SQL for a position's Earth-centred x, y and z coordinates in km."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return (
        f"({axis_distance} * cos(radians({lon})))",
        f"({axis_distance} * sin(radians({lon})))",
        f"({EARTH_RADIUS_KM}D * sin(radians({lat})))",
    )


def longitude_difference(lon: str, origin: str) -> Column:
    """Return ``lon - origin``, wrapped to [-180, 180]."""
    difference = f"({lon} - {origin})"
    return expr(
        f"{difference} - if(abs({difference}) > 180, 360 * sign({difference}), 0)"
    )


def map_cell(coordinate: str, cells_per_degree: int = MAP_CELLS_PER_DEGREE) -> Column:
    """Return a coordinate's grid row or column index. By default a cell is under a kilometre wide."""
    return expr(f"int(floor({coordinate} * {cells_per_degree}))")


def register_distance_function(spark: SparkSession, name: str = "haversine_km") -> None:
    """Register ``name(lat1, lon1, lat2, lon2)`` as a temporary SQL function.

    It accepts numbers or numeric strings and returns null unless both positions are valid. As a SQL
    function, it is inlined into the calling query and runs as generated code.
    """
    bounds = {"lat1": 90, "lon1": 180, "lat2": 90, "lon2": 180}
    parameters = ", ".join(f"{parameter} STRING" for parameter in bounds)
    body = _distance_sql(
        *[_coordinate_sql(parameter, bound) for parameter, bound in bounds.items()]
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS DOUBLE RETURN {body}"
    )
