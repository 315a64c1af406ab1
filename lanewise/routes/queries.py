"""Entry points for the route jobs and reports. Each runs on a directory of input tables.

Jobs that write output use a new subdirectory of the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.plans.workspace import new_folder
from lanewise.routes import checks, preparation, similarity, simplification, timing
from lanewise.sources import route_json
from lanewise.sources.gpx import parse_tracks, explode_track_points
from lanewise.sources.tables import read_table
from lanewise.sources.topics import FolderTopic


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gpx_tracks")


def _read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_files")


def gpx_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all track points from the well-formed GPX files, in document order."""
    return explode_track_points(parse_tracks(_read_tracks(spark, data_dir)))


def gpx_points_with_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all track points with their planned speeds."""
    return explode_track_points(
        preparation.with_planned_speeds(
            parse_tracks(_read_tracks(spark, data_dir)), seed=0
        )
    )


def stored_route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points from the parseable route files, in driving order."""
    return route_json.explode_route_points(
        route_json.parse_routes(_read_routes(spark, data_dir))
    )


def rewritten_route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one normalized JSON array per route and return the points read back from storage."""
    files = route_json.encode_routes(
        route_json.group_points_into_routes(stored_route_points(spark, data_dir))
    )
    return route_json.explode_route_points(
        route_json.parse_routes(
            route_json.write_routes(files, new_folder(spark, "routes"))
        )
    )


def fleet_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate timestamped fleet pings for every route."""
    return preparation.fleet_pings(stored_route_points(spark, data_dir))


def route_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the GPX tracks to JSON routes with speeds and return the stored points."""
    return preparation.prepare_routes(
        _read_tracks(spark, data_dir), new_folder(spark, "prepared-routes")
    )


def route_fleet_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fleet pings for every route to a file-backed topic and return them."""
    output_dir = new_folder(spark, "fleet")
    return preparation.publish_fleet(
        _read_routes(spark, data_dir),
        FolderTopic(f"{output_dir}/topic"),
        f"{output_dir}/quarantine",
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's length, driving time and stop count."""
    return checks.route_summary(_read_routes(spark, data_dir))


def route_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned speeding and stopped points per route and road."""
    return checks.limit_check(
        _read_routes(spark, data_dir), read_table(spark, data_dir, "road_segments")
    )


def route_accident_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical accidents along each route."""
    return checks.accident_exposure(
        _read_routes(spark, data_dir), read_table(spark, data_dir, "accidents_raw")
    )


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate routes by grid cell overlap."""
    return similarity.similar_routes(_read_routes(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the GPX tracks, write them as routes and return the retained points."""
    return simplification.write_simplified_tracks(
        _read_tracks(spark, data_dir), new_folder(spark, "thinned-routes")
    )


def route_observed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's travel time by hour of day from the speeds observed on its segments."""
    pings, segments = (
        read_table(spark, data_dir, name) for name in ("pings", "road_segments")
    )
    return timing.observed_times(_read_routes(spark, data_dir), pings, segments)
