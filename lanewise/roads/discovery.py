"""Detect roads that appear in vehicle pings but are missing from the road list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, to_date

from lanewise.functions.geo import distance_km, located
from lanewise.functions.traffic import is_moving
from lanewise.operators.clusters import cluster_by_proximity
from lanewise.operators.ranking import first_per_group
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.vehicles.matching import ON_ROAD_METRES, with_nearby_lines
from lanewise.vehicles.tracks import POSITION_COLUMNS, filter_timestamped_pings

LINK_KM = 0.05
MIN_PINGS, MIN_CARS = 10, 3


def get_unmatched_pings(pings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the first ping per car and timestamp if it is moving, is not at (0, 0) and matches no listed road."""
    deduplicated = first_per_group(
        filter_timestamped_pings(located(pings)).select(
            "ping_id", "car_id", "ts", *POSITION_COLUMNS, "speed"
        ),
        ["car_id", "ts"],
        ["ping_id"],
    )
    moving_pings = materialize(
        deduplicated.where(is_moving()).where("latitude != 0 OR longitude != 0")
    ).frame
    matched_ids = with_nearby_lines(
        moving_pings.select("ping_id", *POSITION_COLUMNS), segments, ON_ROAD_METRES
    ).select("ping_id")
    return moving_pings.join(matched_ids, "ping_id", "left_anti")


def find_missing_roads(
    pings: DataFrame, segments: DataFrame, link_km: float = LINK_KM
) -> DataFrame:
    """Cluster unmatched pings within ``link_km`` of a neighbour and return the clusters with enough pings and cars.

    Each cluster takes its id and position from the ping with the lowest id. ``reach_km`` is the maximum distance
    from that ping to any other in the cluster.
    """
    unmatched_pings = materialize(get_unmatched_pings(pings, segments)).frame
    members = cluster_by_proximity(
        unmatched_pings.selectExpr(
            "string(ping_id) AS member", *POSITION_COLUMNS, "0L AS micros"
        ),
        link_km,
        1,
    )
    clustered_pings = materialize(
        unmatched_pings.join(
            members.selectExpr("bigint(member) AS ping_id", "component"), "ping_id"
        )
    ).frame
    clusters = materialize(
        clustered_pings.groupBy("component")
        .agg(
            expr(
                "min(struct(ping_id AS stretch_id, latitude AS lat, longitude AS lon)) AS first"
            ),
            count("*").alias("pings"),
            count_distinct("car_id").alias("cars"),
            count_distinct(to_date("ts")).alias("days"),
            avg("speed").alias("avg_speed"),
        )
        .where(f"pings >= {MIN_PINGS} AND cars >= {MIN_CARS}")
        .select("component", "first.*", "pings", "cars", "days", "avg_speed")
    )
    extents = (
        join_lookup(clustered_pings, clusters, ["component"])
        .groupBy("stretch_id")
        .agg(F.max(distance_km("lat", "lon", *POSITION_COLUMNS)).alias("reach_km"))
    )
    return clusters.frame.join(extents, "stretch_id").select(
        "stretch_id", "lat", "lon", "reach_km", "pings", "cars", "days", "avg_speed"
    )
