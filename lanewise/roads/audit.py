"""Data quality checks for data entry errors in the manually maintained road list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    when,
)

from lanewise.functions.geo import degrees, distance_km
from lanewise.operators.nearest import ENDS, has_valid_ends
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.schemas import SEGMENT_TYPES

MAX_SEGMENT_KM = 20.0


def audit_road_list(segments: DataFrame) -> DataFrame:
    """Return one row for each ``problem`` found in each distinct row of the road list.

    An overly long segment is wrongly matched to pings anywhere between its endpoints. If flipping the sign of
    one coordinate brings it within ``MAX_SEGMENT_KM``, it is reported as ``lost_sign`` rather than ``too_long``.
    """
    deduped_df = segments.distinct()
    duplicate_ids_df = (
        deduped_df.where("road_id IS NOT NULL")
        .groupBy("road_id")
        .count()
        .where("count > 1")
    )
    raw_cols = ("start_lat", "start_lon", "end_lat", "end_lon")
    endpoint_cols = {
        name: when(has_valid_ends(), degrees(raw_col))
        for name, raw_col in zip(ENDS, raw_cols)
    }
    enriched_df = join_lookup(
        deduped_df, materialize(duplicate_ids_df), ["road_id"], "left"
    ).withColumns(endpoint_cols)
    length = col("length_km")
    sign_flipped_length = least(
        distance_km("-a_lat", *ENDS[1:]), distance_km("a_lat", "-a_lon", *ENDS[2:])
    )
    problems = array(
        when(isnull("road_id"), "no_id").when(isnotnull("count"), "reused_id"),
        when(expr("speed_limit IS NULL OR speed_limit <= 0"), "no_limit"),
        when(length.isNull(), "invalid_end")
        .when(length == 0, "zero_length")
        .when(
            length > MAX_SEGMENT_KM,
            when(sign_flipped_length <= MAX_SEGMENT_KM, "lost_sign").otherwise(
                "too_long"
            ),
        ),
    )
    problems_df = enriched_df.withColumn("length_km", distance_km(*ENDS)).withColumn(
        "problem", explode(problems)
    )
    return problems_df.where("problem IS NOT NULL").select(
        *SEGMENT_TYPES, "length_km", "problem"
    )
