"""GPX track simplification using the Douglas-Peucker algorithm."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, inline, pandas_udf

from lanewise.functions.geo import METRES_PER_DEGREE, degrees, valid_position_sql
from lanewise.sources.gpx import parse_tracks
from lanewise.sources.route_json import encode_routes, write_routes

TOLERANCE_METRES = 10.0
_SIMPLIFIED_POINTS_SCHEMA = "array<struct<seq: int, lat: string, lon: string>>"

# Pickle this module by value so executors can run the UDF without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify_polyline_indices(
    lats: np.ndarray, lons: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return the indices of the points to retain, using a planar projection centred on the first point."""
    if len(lats) < 3:
        return np.arange(len(lats))
    delta_lon = lons - lons[0]
    delta_lon -= 360 * np.sign(delta_lon) * (np.abs(delta_lon) > 180)
    x = METRES_PER_DEGREE * np.cos(np.radians(lats[0])) * delta_lon
    y = METRES_PER_DEGREE * (lats - lats[0])
    retained_indices = [0, len(lats) - 1]
    pending_ranges = [(0, len(lats) - 1)]
    while pending_ranges:
        first, last = pending_ranges.pop()
        if last - first < 2:
            continue
        px = x[first + 1 : last] - x[first]
        py = y[first + 1 : last] - y[first]
        dx, dy = x[last] - x[first], y[last] - y[first]
        projection = (
            np.clip((px * dx + py * dy) / (dx * dx + dy * dy), 0, 1) if dx or dy else 0
        )
        distances = np.hypot(px - projection * dx, py - projection * dy)
        if distances.max() > tolerance_m:
            farthest = first + 1 + int(distances.argmax())
            retained_indices.append(farthest)
            pending_ranges += [(first, farthest), (farthest, last)]
    return np.sort(retained_indices)


def simplify_track_points(
    files: DataFrame, tolerance_m: float = TOLERANCE_METRES
) -> DataFrame:
    """Simplify each well-formed track's ``points`` to within ``tolerance_m`` metres, keeping their original ``seq``."""

    @pandas_udf("array<int>")
    def simplify_udf(lats: pd.Series, lons: pd.Series) -> pd.Series:
        return pd.Series(
            [
                simplify_polyline_indices(lat, lon, tolerance_m).astype("int32")
                for lat, lon in zip(lats, lons)
            ],
            dtype=object,
        )

    indexed_points = expr("transform(points, (p, seq) -> struct(seq, p.lat, p.lon))")
    tracks = (
        parse_tracks(files)
        .where("points IS NOT NULL")
        .withColumn("points", indexed_points)
    )
    valid_tracks = tracks.select(
        "file_name",
        expr(f"filter(points, p -> {valid_position_sql('p.lat', 'p.lon')}) AS points"),
    )
    coordinates = [
        expr(f"CAST(points.{axis} AS array<double>)") for axis in ("lat", "lon")
    ]
    return valid_tracks.withColumn("places", simplify_udf(*coordinates)).selectExpr(
        "file_name", "transform(places, place -> points[place]) AS points"
    )


def write_simplified_tracks(
    files: DataFrame, output_dir: str, tolerance_m: float = TOLERANCE_METRES
) -> DataFrame:
    """Write each simplified track as a JSON route to ``output_dir`` and return the points read back from storage."""
    written = write_routes(
        encode_routes(simplify_track_points(files, tolerance_m)), output_dir
    )
    points = written.select(
        "file_name", inline(from_json("json_text", _SIMPLIFIED_POINTS_SCHEMA))
    )
    return points.select(
        "file_name", "seq", degrees("lat").alias("lat"), degrees("lon").alias("lon")
    )
