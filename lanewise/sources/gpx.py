"""Parse GPX tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    from_xml,
    lit,
    ltrim,
    posexplode,
    regexp_like,
    regexp_replace,
    when,
)

from lanewise.functions.parsing import BYTE_ORDER_MARK, evaluate_once

_SCHEMA = "trk array<struct<trkseg: array<struct<trkpt: array<struct<_lat: string, _lon: string>>>>>>, broken string"
_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "broken",
}
_NON_ELEMENT_PATTERN = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
# With ignoreNamespace, lat/lon attributes from other namespaces would be mistaken for the point's coordinates.
_NAMESPACED_COORDINATE_PATTERN = r"""(\s(?!xmlns:)[\w.-]++:)(l(?:at|on)\s*+=\s*+["'])"""
_CONTENT_AFTER_ROOT_PATTERN = r"</(?:[\w.-]+:)?gpx\s*>\s*\S"


def parse_tracks(files_df: DataFrame) -> DataFrame:
    """Add ``points``, the ``lat`` and ``lon`` strings of all track points in document order.

    Waypoints, route points and comments are ignored. ``points`` is null for a malformed document.
    Spark's parser stops at the end of the root element, so trailing content is checked separately.
    """
    text = ltrim("gpx_text", lit(BYTE_ORDER_MARK))
    has_trailing = regexp_like(
        regexp_replace(text, _NON_ELEMENT_PATTERN, ""), lit(_CONTENT_AFTER_ROOT_PATTERN)
    )
    document = when(
        ~has_trailing,
        from_xml(
            regexp_replace(text, _NAMESPACED_COORDINATE_PATTERN, "$1foreign-$2"),
            _SCHEMA,
            _OPTIONS,
        ),
    )
    segments_sql = "flatten(array_compact(coalesce(_gpx.trk.trkseg, array())))"
    points_sql = f"flatten(array_compact({segments_sql}.trkpt))"
    coordinates_sql = f"transform({points_sql}, p -> struct(nullif(p._lat, '') AS lat, nullif(p._lon, '') AS lon))"
    points_or_null = expr(
        f"if(_gpx IS NOT NULL AND _gpx.broken IS NULL, {coordinates_sql}, NULL)"
    )
    return (
        files_df.withColumn("_gpx", evaluate_once(document))
        .withColumn("points", points_or_null)
        .drop("_gpx")
    )


def explode_track_points(tracks_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_tracks` into one row per point, with a zero-based ``seq``."""
    exploded_df = tracks_df.select(
        "file_name", posexplode("points").alias("seq", "point")
    )
    return exploded_df.select("file_name", "seq", "point.*")
