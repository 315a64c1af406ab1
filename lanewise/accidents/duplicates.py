"""Detect duplicate reports of the same accident filed under different IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lanewise.accidents.enrich import filter_complete_accidents
from lanewise.functions.clock import MINUTE
from lanewise.operators.clusters import cluster_by_proximity
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize


def with_multi_location_id(reports_df: DataFrame) -> DataFrame:
    """Add ``own_id``: the accident ID if it has multiple locations, otherwise null.

    Input rows must be unique by ID and location. IDs reported only at the same single location are interchangeable
    in a spatial join, so grouping by location and ``own_id`` collapses any number of them into one weighted row.
    """
    multi_location_df = (
        reports_df.groupBy("accident_id")
        .count()
        .where("count > 1")
        .selectExpr("accident_id", "accident_id AS own_id")
    )
    return join_lookup(
        reports_df, materialize(multi_location_df), ["accident_id"], "left"
    )


def duplicate_groups(
    accidents: DataFrame, radius_km: float = 0.2, window_minutes: int = 10
) -> DataFrame:
    """Group accident IDs into connected components, linking reports within ``radius_km`` and ``window_minutes``."""
    reports_df = filter_complete_accidents(accidents).withColumnRenamed(
        "accident_id", "member"
    )
    members_df = cluster_by_proximity(
        reports_df, radius_km, window_minutes * MINUTE
    ).withColumnRenamed("member", "accident_id")
    groups_df = members_df.groupBy("component").agg(
        F.min("accident_id").alias("group_id"), count("*").alias("group_size")
    )
    ids_df = accidents.select("accident_id").where("accident_id IS NOT NULL").distinct()
    return ids_df.join(
        join_lookup(members_df, materialize(groups_df), ["component"]),
        "accident_id",
        "left",
    ).selectExpr(
        "accident_id",
        "coalesce(group_id, accident_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
