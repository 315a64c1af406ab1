"""Detect traffic jams from matched pings. A segment is jammed in any clock minute with several cars stopped on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, row_number

from lanewise.functions.clock import MINUTE, from_epoch_micros, interval_index
from lanewise.operators.graphs import with_component
from lanewise.plans.joins import join_lookup
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.roads.network import road_links
from lanewise.vehicles.tracks import filter_timestamped_pings

MIN_STOPPED_CARS = 2


def _stopped_cars(matched_pings: DataFrame) -> DataFrame:
    stopped_pings = filter_timestamped_pings(matched_pings).where(
        "stopping AND road_id IS NOT NULL"
    )
    return stopped_pings.select(
        "road_id", interval_index("micros", MINUTE).alias("minute"), "car_id"
    ).distinct()


def _jammed_minutes(stopped_cars: DataFrame) -> DataFrame:
    return (
        stopped_cars.groupBy("road_id", "minute")
        .agg(count("*").alias("stopped"))
        .where(f"stopped >= {MIN_STOPPED_CARS}")
    )


def _minute_start(minute_col: str, output_col: str) -> Column:
    return from_epoch_micros(f"{minute_col} * {MINUTE}L").alias(output_col)


def jam_episodes(matched_pings: DataFrame) -> DataFrame:
    """Return each segment's runs of consecutive jammed minutes, with their duration and car counts."""
    stopped_cars = materialize(_stopped_cars(matched_pings)).frame
    # Gaps and islands: minute - row_number is constant within a run. A segment has at most one row per minute.
    episode_id = col("minute") - row_number().over(
        Window.partitionBy("road_id").orderBy("minute")
    )
    jammed_minutes = materialize(
        _jammed_minutes(stopped_cars).withColumn("episode", episode_id)
    )
    episodes = (
        join_lookup(stopped_cars, jammed_minutes, ["road_id", "minute"])
        .groupBy("road_id", "episode")
        .agg(
            F.min("minute").alias("earliest"),
            F.max("minute").alias("latest"),
            F.max("stopped").alias("peak_cars"),
            count_distinct("car_id").alias("cars"),
        )
    )
    time_range_cols = [
        _minute_start("earliest", "first_minute"),
        _minute_start("latest", "last_minute"),
    ]
    return episodes.select(
        "road_id",
        *time_range_cols,
        expr("latest - earliest + 1 AS minutes"),
        "peak_cars",
        "cars",
    )


def _get_side_roads(segments: DataFrame) -> DataFrame:
    """Return the roads at each ``junction`` except its ``main_road``, the road with the most junctions."""
    links = road_links(segments).where("road_id IS NOT NULL")
    junctions = links.selectExpr(
        "road_id", "explode(array(src, dst)) AS junction"
    ).distinct()
    junctions_with_counts = junctions.join(
        junctions.groupBy("road_id").count(), "road_id"
    )
    main_roads = junctions_with_counts.groupBy("junction").agg(
        expr("max(struct(count, road_id)).road_id AS main_road")
    )
    return junctions.join(main_roads, "junction").where("road_id != main_road")


def _build_jam_edges(jam_nodes: DataFrame, side_roads: DataFrame) -> DataFrame:
    """Build edges between jammed minutes that give the same connected components as linking every adjacent pair.

    Each jammed minute joins to the adjacent minutes of its own road and of its junctions' main roads.
    Side roads connect through hub nodes keyed by junction and minute, linking to the hubs for their own minute
    and the next. This avoids an edge explosion at high-degree junctions and for ids with very many segments.
    """
    side_road_nodes = jam_nodes.join(side_roads, "road_id")
    hub_edges = side_road_nodes.selectExpr(
        "node AS src",
        "explode(array(junction || '@' || minute, junction || '@' || (minute + 1))) AS dst",
    )
    lookups = jam_nodes.select("node", "road_id", "minute").union(
        side_road_nodes.select("node", "main_road", "minute")
    )
    neighbour_keys = lookups.selectExpr(
        "node AS src", "road_id", "explode(sequence(minute - 1, minute + 1)) AS minute"
    )
    return hub_edges.union(
        neighbour_keys.join(jam_nodes, ["road_id", "minute"]).selectExpr(
            "src", "node AS dst"
        )
    )


def jam_clusters(matched_pings: DataFrame, segments: DataFrame) -> DataFrame:
    """Track how jams spread by clustering jammed minutes on the same or adjacent segments, at most a minute apart."""
    jammed_minutes = _jammed_minutes(_stopped_cars(matched_pings))
    jam_nodes, side_roads = run_concurrently(
        segments.sparkSession,
        [
            lambda: materialize(
                jammed_minutes.selectExpr(
                    "road_id", "minute", "concat_ws('@', road_id, minute) AS node"
                )
            ).frame,
            lambda: materialize(_get_side_roads(segments)).frame,
        ],
    )
    clusters = (
        with_component(jam_nodes, _build_jam_edges(jam_nodes, side_roads))
        .groupBy("component")
        .agg(
            expr("min(struct(minute, road_id)) AS origin"),
            F.max("minute").alias("latest"),
            count_distinct("road_id").alias("segments"),
            count("*").alias("cells"),
        )
    )
    return clusters.select(
        _minute_start("origin.minute", "first_minute"),
        col("origin.road_id").alias("first_road_id"),
        _minute_start("latest", "last_minute"),
        "segments",
        "cells",
    )
