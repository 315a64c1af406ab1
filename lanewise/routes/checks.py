"""Summaries, speed limit checks and accident exposure for planned routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lag, when

from lanewise.accidents.duplicates import with_multi_location_id
from lanewise.accidents.enrich import filter_valid_positions
from lanewise.functions.geo import degrees, is_valid_position, located
from lanewise.functions.traffic import is_severe, is_speeding, is_stopped
from lanewise.operators.nearest import SegmentIndex
from lanewise.operators.proximity import join_nearby
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.sources.route_json import parse_routes, explode_route_points
from lanewise.vehicles.tracks import POSITION_COLUMNS, step_km


def valid_route_points(files: DataFrame) -> DataFrame:
    """Return the points with valid coordinates from all parseable route files."""
    return located(explode_route_points(parse_routes(files))).drop("lat", "lon")


def route_summary(files: DataFrame) -> DataFrame:
    """Compute each route's length, planned driving time and stop count. Metrics are null for malformed files.

    Each window partition is bounded by one file's points, which came from a single input row.
    """
    routes = parse_routes(files).withColumn("readable", isnotnull("elements"))
    points = explode_route_points(routes, keep_empty=["readable"]).withColumn(
        "valid", is_valid_position()
    )
    parsed_points = points.withColumns(
        {
            name: when(col("valid"), degrees(raw_col))
            for name, raw_col in zip(POSITION_COLUMNS, ("lat", "lon"))
        }
    )
    window = Window.partitionBy("file_name").orderBy("valid", "seq")
    lag_columns = {
        f"previous_{name}": lag(when(col("valid"), col(name))).over(window)
        for name in (*POSITION_COLUMNS, "speed")
    }
    legs = parsed_points.withColumns(lag_columns).withColumn("km", step_km())
    metrics = {
        "points": count("seq"),
        "valid_points": count_if("valid"),
        "length_km": expr("coalesce(sum(km), 0)"),
        "drive_minutes": expr(
            "coalesce(sum(if(previous_speed > 0, 60 * km / previous_speed, 0)), 0)"
        ),
        "halts": count_if(col("valid") & is_stopped() & ~is_stopped("previous_speed")),
    }
    return legs.groupBy("file_name", "readable").agg(
        *[when(col("readable"), metric).alias(name) for name, metric in metrics.items()]
    )


def limit_check(files: DataFrame, segments: DataFrame) -> DataFrame:
    """Count the planned speeding and stopped points per route and road."""
    matched = SegmentIndex(segments).nearest(
        materialize(valid_route_points(files)).frame, ["file_name", "seq"]
    )
    return matched.groupBy("file_name", "road_name").agg(
        count("*").alias("points"),
        F.min("seq").alias("first_seq"),
        count_if(is_speeding()).alias("speeding_points"),
        count_if(is_stopped()).alias("stopped_points"),
        F.max(when(is_speeding(), expr("speed - speed_limit"))).alias("max_excess"),
    )


def accident_exposure(
    files: DataFrame, accidents: DataFrame, radius_km: float = 0.1
) -> DataFrame:
    """Count distinct historical accidents within ``radius_km`` of any point on each parseable route."""
    reports = (
        filter_valid_positions(accidents)
        .where("accident_id IS NOT NULL")
        .groupBy("accident_id", *POSITION_COLUMNS)
        .agg(
            F.max(when(is_severe(), 1).otherwise(0)).alias("severe"),
            F.max("start_time").alias("last_accident"),
        )
    )
    routes = parse_routes(files).where("elements IS NOT NULL")
    points = located(explode_route_points(routes)).selectExpr(
        "file_name", "latitude AS site_lat", "longitude AS site_lon"
    )
    tagged_reports, sites = run_concurrently(
        files.sparkSession,
        [
            lambda: with_multi_location_id(materialize(reports).frame),
            lambda: materialize(points),
        ],
    )
    total_aggs = [
        F.sum("severe").alias("severe"),
        F.max("last_accident").alias("last_accident"),
    ]
    locations = tagged_reports.groupBy("own_id", *POSITION_COLUMNS).agg(
        count("*").alias("accidents"), *total_aggs
    )
    location_keys = [
        expr(f"if(own_id IS NULL, {axis}, NULL) AS {axis}") for axis in POSITION_COLUMNS
    ]
    dedup_aggs = [
        F.max(name).alias(name) for name in ("accidents", "severe", "last_accident")
    ]
    nearby = (
        join_nearby(locations, sites, radius_km)
        .groupBy("file_name", "own_id", *location_keys)
        .agg(*dedup_aggs)
    )
    zero_counts = routes.selectExpr("file_name", "0L AS accidents", "0L AS severe")
    return (
        nearby.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.sum("accidents").alias("accidents"), *total_aggs)
    )
