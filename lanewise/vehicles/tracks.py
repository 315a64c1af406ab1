"""Derive car movements from time-ordered pings. Vehicles that share a tracker id are treated as one car."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    when,
)

from lanewise.functions.clock import MINUTE, SECOND, epoch_micros, from_epoch_micros
from lanewise.functions.geo import distance_km, located, map_cell
from lanewise.functions.ratios import percentage
from lanewise.functions.traffic import (
    is_plausible,
    is_stopped,
    exceeds_max_implied_speed,
)
from lanewise.operators.sequences import collapse_runs, with_previous

TRIP_GAP = 300 * SECOND
MAX_CONSECUTIVE_GAP = 30 * SECOND
HARSH_DECELERATION = 12.36
POSITION_COLUMNS = ("latitude", "longitude")


def filter_timestamped_pings(pings: DataFrame) -> DataFrame:
    """Keep pings with a non-null ``car_id`` and ``ts``, and add the timestamp in epoch microseconds as ``micros``."""
    return pings.where("car_id IS NOT NULL AND ts IS NOT NULL").withColumn(
        "micros", epoch_micros("ts")
    )


def build_car_tracks(pings: DataFrame) -> DataFrame:
    """Return pings with a valid position, deduplicated by car and timestamp to the lowest ``ping_id``."""
    first_ping_aggs = [
        min_by(name, "ping_id").alias(name) for name in (*POSITION_COLUMNS, "speed")
    ]
    return (
        filter_timestamped_pings(located(pings))
        .groupBy("car_id", "micros")
        .agg(*first_ping_aggs)
        .withColumn("ts", from_epoch_micros("micros"))
    )


def step_km() -> Column:
    """Return the distance in km from the previous position, for rows produced by ``with_previous``."""
    return distance_km("previous_latitude", "previous_longitude", *POSITION_COLUMNS)


def run_time_columns() -> list[Column]:
    """Return the ``start_ts`` and ``end_ts`` columns for rows produced by ``collapse_runs``."""
    return [
        from_epoch_micros("start_micros").alias("start_ts"),
        from_epoch_micros("end_micros").alias("end_ts"),
    ]


def trips(pings: DataFrame) -> DataFrame:
    """Sessionize each car's pings into trips, splitting at gaps of over five minutes.

    Steps that exceed the maximum implied speed are excluded from the trip distance.
    """
    steps = with_previous(
        build_car_tracks(pings), "car_id", POSITION_COLUMNS, TRIP_GAP
    ).withColumn("km", step_km())
    valid_km = when(
        ~exceeds_max_implied_speed("km", "gap_seconds"), col("km")
    ).otherwise(0.0)
    aggs = {
        "pings": ("sum", lit(1)),
        "distance_km": ("sum", valid_km),
        "top_speed": ("max", "speed"),
    }
    return collapse_runs(steps, "car_id", isnull("gap_seconds"), aggs).select(
        "car_id", *run_time_columns(), *aggs
    )


def build_origin_destination_matrix(pings: DataFrame) -> DataFrame:
    """Build a travel demand matrix by aggregating trips of at least two pings by origin and destination map cell."""
    endpoint_aggs = {
        "from_lat": ("first", map_cell("latitude")),
        "from_lon": ("first", map_cell("longitude")),
        "to_lat": ("last", map_cell("latitude")),
        "to_lon": ("last", map_cell("longitude")),
    }
    steps = with_previous(build_car_tracks(pings), "car_id", (), TRIP_GAP)
    trip_endpoints = collapse_runs(
        steps, "car_id", isnull("gap_seconds"), endpoint_aggs
    ).where("end_micros > start_micros")
    od_pairs = trip_endpoints.groupBy(*endpoint_aggs).agg(
        count("*").alias("trips"),
        count_distinct("car_id").alias("cars"),
        expr(f"avg(end_micros - start_micros) / {MINUTE}D AS avg_minutes"),
    )
    origin_total = F.sum("trips").over(Window.partitionBy("from_lat", "from_lon"))
    return od_pairs.withColumn("pct_of_origin", percentage("trips", origin_total))


def detect_stop_episodes(pings: DataFrame, min_seconds: float = 15) -> DataFrame:
    """Return the location and duration of each car's consecutive zero-speed runs lasting at least ``min_seconds``."""
    stopped_pings = with_previous(
        build_car_tracks(pings), "car_id", ["speed"], MAX_CONSECUTIVE_GAP
    ).where(is_stopped())
    aggs = {
        "pings": ("sum", lit(1)),
        "lat": ("first", "latitude"),
        "lon": ("first", "longitude"),
    }
    stops = collapse_runs(stopped_pings, "car_id", ~is_stopped("previous_speed"), aggs)
    duration = expr(f"(end_micros - start_micros) / {SECOND}D AS seconds")
    return stops.select("car_id", *run_time_columns(), duration, *aggs).where(
        col("seconds") >= min_seconds
    )


def detect_harsh_braking(
    pings: DataFrame, deceleration_threshold: float = HARSH_DECELERATION
) -> DataFrame:
    """Return pings whose deceleration exceeds ``deceleration_threshold`` km/h per second (0.35 g by default).

    Only pings one to five seconds after the previous ping are considered.
    """
    steps = with_previous(
        build_car_tracks(pings).where(is_plausible()), "car_id", ["speed"], 5 * SECOND
    )
    return (
        steps.where("gap_seconds >= 1")
        .selectExpr(
            "car_id",
            "ts",
            "previous_speed AS speed_before",
            "speed AS speed_after",
            "(previous_speed - speed) / gap_seconds AS deceleration",
            "latitude AS lat",
            "longitude AS lon",
        )
        .where(col("deceleration") > deceleration_threshold)
    )


def detect_position_jumps(pings: DataFrame, min_km: float = 1.0) -> DataFrame:
    """Find trackers with impossible jumps between consecutive positions, which indicate a fault or a shared id."""
    steps = (
        with_previous(build_car_tracks(pings), "car_id", POSITION_COLUMNS)
        .where("gap_seconds IS NOT NULL")
        .withColumn("km", step_km())
    )
    flagged_steps = steps.withColumn(
        "is_jump", (col("km") > min_km) & exceeds_max_implied_speed("km", "gap_seconds")
    )
    car_stats = flagged_steps.groupBy("car_id").agg(
        count("*").alias("steps"),
        count_if("is_jump").alias("jumps"),
        expr("max(if(is_jump, km, NULL)) AS longest_jump_km"),
        expr("min(if(is_jump, ts, NULL)) AS first_jump_ts"),
    )
    jump_pct = percentage("jumps", "steps").alias("jump_pct")
    return car_stats.where("jumps > 0").select(
        "car_id", "steps", "jumps", jump_pct, "longest_jump_km", "first_jump_ts"
    )
