"""Detect secondary accidents: those that occur near and shortly after another accident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lanewise.accidents.duplicates import with_multi_location_id
from lanewise.accidents.enrich import filter_complete_accidents
from lanewise.functions.clock import MINUTE
from lanewise.functions.geo import KM_PER_DEGREE, distance_km
from lanewise.operators.proximity import POINT, SITE, join_nearby
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize

BLOCKS_PER_DEGREE = 1024


def secondary_accidents(
    accidents: DataFrame,
    radius_km: float = 1.0,
    gap_minutes: tuple[int, int] = (10, 120),
) -> DataFrame:
    """Return accidents that follow another accident within ``radius_km`` and the ``gap_minutes`` range.

    The range excludes its lower bound and includes its upper bound. Each row has the number of
    preceding accidents and the one closest in time. The proximity join runs on distinct
    (position, time) points, each with its accident count in ``ids``.
    """
    events = with_multi_location_id(
        materialize(
            filter_complete_accidents(accidents)
            .select("accident_id", *POINT)
            .distinct()
        ).frame
    )
    aggregations = [count("*").alias("ids"), F.min("accident_id").alias("first_id")]
    points = materialize(events.groupBy("own_id", *POINT).agg(*aggregations))
    preceding_counts = materialize(
        _count_preceding_accidents(
            _join_preceding_accidents(
                points, radius_km, gap_minutes[0] * MINUTE + 1, gap_minutes[1] * MINUTE
            )
        )
    )
    matched_by_point = join_lookup(
        events.where("own_id IS NULL").drop("own_id"), preceding_counts, POINT
    ).drop("own_id")
    matched_by_id = preceding_counts.frame.where(
        "own_id IS NOT NULL"
    ).withColumnRenamed("own_id", "accident_id")
    return matched_by_point.unionByName(matched_by_id).selectExpr(
        "accident_id",
        "earlier_accidents",
        "closest.primary_id",
        f"closest.gap / {MINUTE}D AS gap_minutes",
        "closest.distance_km",
    )


def _count_preceding_accidents(pairs: DataFrame) -> DataFrame:
    """Count distinct preceding accident IDs per point, or per ID for accidents with multiple points."""
    group_keys = [
        "own_id",
        *[expr(f"if(own_id IS NULL, {name}, NULL) AS {name}") for name in POINT],
    ]
    # Only IDs with multiple points can produce duplicate pairs. All other pairs are aggregated before the shuffle.
    dedup_key = expr(
        "if(own_id IS NULL AND earlier_own_id IS NULL, NULL, primary_id) AS repeatable"
    )
    partial_counts = pairs.groupBy(*group_keys, dedup_key).agg(
        F.sum("ids").alias("all_ids"),
        F.max("ids").alias("ids_once"),
        expr(
            "min(struct(micros - site_micros AS gap, primary_id, distance_km)) AS closest"
        ),
    )
    return partial_counts.groupBy("own_id", *POINT).agg(
        expr("sum(if(repeatable IS NULL, all_ids, ids_once)) AS earlier_accidents"),
        F.min("closest").alias("closest"),
    )


def _to_primary_sites(points: DataFrame) -> DataFrame:
    """Convert points to candidate primary sites, bucketed by ``block`` (one minute by about 100 metres)."""
    cell_sql = (
        f"floor(latitude * {BLOCKS_PER_DEGREE}), floor(longitude * {BLOCKS_PER_DEGREE})"
    )
    return points.selectExpr(
        f"struct({cell_sql}, micros div {MINUTE}, own_id) AS block",
        "own_id AS earlier_own_id",
        "ids",
        "first_id AS primary_id",
        *[f"{point_col} AS {site_col}" for point_col, site_col in zip(POINT, SITE)],
    )


def _aggregate_blocks(sites: DataFrame) -> DataFrame:
    """Aggregate each block to its latest point, accident count, earliest time and bounding radius."""
    extent_sql = "max(site_lat) - min(site_lat) + max(site_lon) - min(site_lon)"
    summaries = sites.groupBy("block", "earlier_own_id").agg(
        expr("sum(ids) AS ids"),
        expr("min(site_micros) AS first_micros"),
        expr(f"({extent_sql}) * {KM_PER_DEGREE}D AS radius"),
        expr(
            "min(struct(-site_micros, primary_id, site_lat, site_lon, site_micros)) AS latest"
        ),
    )
    return summaries.select(
        "*", *[f"latest.{name}" for name in ("primary_id", *SITE)]
    ).drop("latest")


def _join_preceding_accidents(
    points: MaterializedResult, radius_km: float, min_gap: int, max_gap: int
) -> DataFrame:
    """Join each point to points within ``radius_km`` that are ``min_gap`` to ``max_gap`` microseconds earlier.

    A block entirely in range matches as one aggregated row, and a block entirely out of range is dropped.
    Only boundary blocks are expanded to points, which avoids a quadratic self-join on a burst of reports.
    """
    sites = _to_primary_sites(points.frame)
    later_points = points.frame.select("own_id", *POINT)
    search_radius_km = radius_km + 2 * KM_PER_DEGREE / BLOCKS_PER_DEGREE
    nearby = join_nearby(
        later_points,
        materialize(_aggregate_blocks(sites)),
        search_radius_km,
        (min_gap - 2 * MINUTE, max_gap),
    )
    is_other_accident = "coalesce(own_id != earlier_own_id, true)"
    overlaps_range = (
        f"distance_km - radius <= {radius_km}D AND micros - first_micros >= {min_gap}L"
    )
    fully_in_range = f"distance_km + radius <= {radius_km}D AND micros - site_micros >= {min_gap}L AND micros - first_micros <= {max_gap}L"
    # An ID with multiple points can match the same IDs more than once, so it is joined point by point.
    can_aggregate = "(coalesce(own_id, earlier_own_id) IS NULL OR radius = 0 AND first_micros = site_micros)"
    candidates = materialize(
        nearby.where(f"{is_other_accident} AND {overlaps_range}").withColumn(
            "whole", expr(f"{fully_in_range} AND {can_aggregate}")
        ),
        on_edge=expr("count_if(NOT whole)"),
    )
    if not candidates.metrics["on_edge"]:
        return candidates.frame
    boundary_matches = candidates.frame.where("NOT whole").select(
        *later_points.columns, "block"
    )
    point_matches = (
        join_lookup(boundary_matches, points.reshaped(sites, growth=2), ["block"])
        .where(f"micros - site_micros BETWEEN {min_gap}L AND {max_gap}L")
        .withColumn(
            "distance_km", distance_km("latitude", "longitude", "site_lat", "site_lon")
        )
        .where(f"distance_km <= {radius_km}D")
    )
    return (
        candidates.frame.where("whole")
        .select(point_matches.columns)
        .union(point_matches)
    )
