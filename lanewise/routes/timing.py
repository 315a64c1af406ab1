"""Travel time estimates for planned routes by hour of day, based on observed speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hour, isnotnull, lead

from lanewise.functions.geo import distance_km
from lanewise.functions.traffic import is_plausible
from lanewise.operators.nearest import SegmentIndex
from lanewise.plans.joins import join_lookup
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import MaterializedResult, materialize
from lanewise.roads.network import LEGAL_SPEED
from lanewise.routes.checks import valid_route_points
from lanewise.vehicles.matching import match_pings
from lanewise.vehicles.tracks import POSITION_COLUMNS

MIN_READINGS = 10
SLOWEST_SPEED = 5


def _observed_speeds(matched: DataFrame) -> MaterializedResult:
    """Compute overall (``usual``) and ``hourly`` mean speeds per segment, each requiring ``MIN_READINGS`` readings."""
    hourly_totals = (
        matched.where(isnotnull("ts") & isnotnull("road_id") & is_plausible())
        .groupBy("road_id", hour("ts").alias("hour"))
        .agg(count("*").alias("readings"), F.sum("speed").alias("speeds"))
    )
    segment_speeds = hourly_totals.groupBy("road_id").agg(
        expr(
            f"if(sum(readings) >= {MIN_READINGS}, sum(speeds) / sum(readings), NULL) AS usual"
        ),
        expr(
            f"collect_list(if(readings >= {MIN_READINGS}, struct(hour, speeds / readings), NULL)) AS hourly"
        ),
    )
    return materialize(segment_speeds.where("usual IS NOT NULL"))


def _compute_segment_distances(
    files: DataFrame, index: SegmentIndex
) -> MaterializedResult:
    """Sum each route's ``km`` per segment.

    Each step is attributed to the segment of its start point. Each window partition holds one file's points.
    """
    window = Window.partitionBy("file_name").orderBy("seq")
    steps = valid_route_points(files).withColumns(
        {f"next_{axis}": lead(axis).over(window) for axis in POSITION_COLUMNS}
    )
    step_distances = steps.select(
        "file_name",
        "seq",
        *POSITION_COLUMNS,
        distance_km(*POSITION_COLUMNS, "next_latitude", "next_longitude").alias("km"),
    )
    valid_steps = materialize(step_distances.where("km IS NOT NULL")).frame
    matches = index.nearest(valid_steps, ["file_name", "seq"]).select(
        "file_name", "seq", "road_id", "speed_limit"
    )
    enriched_steps = valid_steps.join(matches, ["file_name", "seq"], "left")
    return materialize(
        enriched_steps.groupBy("file_name", "road_id", "speed_limit").agg(
            F.sum("km").alias("km")
        )
    )


def observed_times(
    files: DataFrame, pings: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute length, travel minutes and the distance covered by observed speeds per route and hour of day.

    Each step uses its segment's mean speed for that hour, falling back to the overall mean, then the speed limit.
    """
    index = SegmentIndex(segments)
    distances, speeds = run_concurrently(
        files.sparkSession,
        [
            lambda: _compute_segment_distances(files, index),
            lambda: _observed_speeds(match_pings(pings, index)),
        ],
    )
    by_hour = join_lookup(distances.frame, speeds, ["road_id"], "left").selectExpr(
        "*", "map_from_entries(hourly) AS by_hour", "explode(sequence(0, 23)) AS hour"
    )
    speed_sql = (
        f"greatest(coalesce(by_hour[hour], usual, {LEGAL_SPEED}), {SLOWEST_SPEED})"
    )
    return by_hour.groupBy("file_name", "hour").agg(
        F.sum("km").alias("distance_km"),
        expr(f"sum(60 * km / {speed_sql}) AS minutes"),
        expr("sum(if(usual IS NULL, 0, km)) AS observed_km"),
    )
