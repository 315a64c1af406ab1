"""Match accidents to road segments and compute per-segment counts and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lanewise.accidents.breakdowns import accident_counts
from lanewise.functions.clock import HOUR, interval_index
from lanewise.functions.geo import is_in_coordinate_range
from lanewise.operators.nearest import SegmentIndex
from lanewise.operators.ranking import value_distribution
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.vehicles.tracks import POSITION_COLUMNS, filter_timestamped_pings

ON_SEGMENT_KM = 1.0
MIN_CAR_HOURS = 3


def _count_accidents_by_position(accidents: DataFrame) -> DataFrame:
    """Pre-aggregate accidents by position so that each distinct position is matched only once."""
    by_position = accidents.groupBy(
        expr("start_lat + 0D AS latitude"), expr("start_lng + 0D AS longitude")
    )
    return by_position.agg(
        *accident_counts(), F.max("start_time").alias("last_accident")
    )


def _match_to_segments(positions: DataFrame, segments: DataFrame) -> DataFrame:
    return SegmentIndex(segments, max_km=ON_SEGMENT_KM).nearest(
        positions.where(is_in_coordinate_range(*POSITION_COLUMNS)), POSITION_COLUMNS
    )


def accidents_per_segment(accidents: DataFrame, segments: DataFrame) -> DataFrame:
    """Count the accidents on every listed segment. Unmatched accidents are grouped under a null ``road_id``."""
    position_counts = materialize(_count_accidents_by_position(accidents)).frame
    counts_with_road_id = position_counts.join(
        _match_to_segments(position_counts.select(*POSITION_COLUMNS), segments).select(
            *POSITION_COLUMNS, "road_id"
        ),
        list(POSITION_COLUMNS),
        "left",
    )
    zero_counts = segments.where("road_id IS NOT NULL").selectExpr(
        "road_id", "0L AS accidents", "0L AS severe"
    )
    return (
        counts_with_road_id.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("road_id")
        .agg(
            F.sum("accidents").alias("accidents"),
            F.sum("severe").alias("severe"),
            F.max("last_accident").alias("last_accident"),
        )
    )


def count_matched_accidents(accidents: DataFrame, segments: DataFrame) -> DataFrame:
    """Count ``accidents`` per segment, omitting segments that have none."""
    return (
        _match_to_segments(_count_accidents_by_position(accidents), segments)
        .groupBy("road_id")
        .agg(F.sum("accidents").alias("accidents"))
    )


def accident_rates(
    segment_accident_counts: DataFrame, matched_pings: DataFrame
) -> DataFrame:
    """Rank segments by :func:`count_matched_accidents` per car-hour, to normalize for traffic volume."""
    on_road_pings = filter_timestamped_pings(matched_pings).where(
        f"road_id IS NOT NULL AND avg_distance <= {ON_SEGMENT_KM}"
    )
    car_hours = (
        on_road_pings.select("road_id", "car_id", interval_index("micros", HOUR))
        .distinct()
        .groupBy("road_id")
        .count()
    )
    exposure = car_hours.toDF("road_id", "car_hours").where(
        f"car_hours >= {MIN_CAR_HOURS}"
    )
    rates = materialize(
        exposure.join(segment_accident_counts, "road_id", "left")
        .selectExpr("road_id", "coalesce(accidents, 0) AS accidents", "car_hours")
        .withColumn("rate", expr("accidents / car_hours"))
    ).frame
    ranks = value_distribution(rates, [], "rate").selectExpr(
        "rate", "int(total - below - weight + 1) AS rank_no"
    )
    return join_lookup(rates, materialize(ranks), ["rate"]).select(
        "road_id", "accidents", "car_hours", "rate", "rank_no"
    )
