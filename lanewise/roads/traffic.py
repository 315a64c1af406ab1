"""Traffic metrics per segment and road, computed from matched pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    hour,
    percentile_approx,
    to_date,
)

from lanewise.functions.ratios import percentage
from lanewise.functions.traffic import is_moving, is_plausible
from lanewise.operators.graphs import page_rank
from lanewise.operators.ranking import value_at, value_distribution, weighted_mean
from lanewise.operators.sequences import with_previous
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.roads.safety import ON_SEGMENT_KM
from lanewise.sources.tables import Table
from lanewise.vehicles.tracks import MAX_CONSECUTIVE_GAP, filter_timestamped_pings

# 2**14 registers give a standard error of 0.8% in at most 8 KB; small sets are counted exactly.
SKETCH_BITS = 14
PERCENTILE_ACCURACY = 1000
NEAREST_RANK_85 = "(85 * total + 99) div 100 - 1"


def speed_profile(matched: DataFrame) -> DataFrame:
    """Compute mean and 85th-percentile speed per segment and hour of day, the usual basis for speed limit reviews."""
    valid_pings = (
        matched.where("ts IS NOT NULL")
        .where(is_plausible())
        .withColumn("hours", hour("ts"))
    )
    speeds = value_distribution(
        valid_pings,
        ["road_id", "hours"],
        "speed",
        speeding=count_if("speed_limit_exceeded"),
    )
    ping_count = F.sum("weight")
    return speeds.groupBy("road_id", "hours").agg(
        ping_count.alias("pings"),
        weighted_mean("speed").alias("avg_speed"),
        value_at("speed", NEAREST_RANK_85).alias("p85_speed"),
        percentage(F.sum("speeding"), ping_count).alias("speeding_pct"),
        percentage(expr("sum(if(speed = 0, weight, 0))"), ping_count).alias(
            "stopped_pct"
        ),
    )


def congestion_index(matched: DataFrame) -> DataFrame:
    """Compute the travel time index (actual / free-flow travel time) per road and hour of day.

    Pings are sampled at a constant rate, so each represents the same duration and a distance proportional
    to its speed. A segment's free-flow speed is the 85th-percentile speed of its moving pings.
    """
    valid_pings = matched.where(
        f"ts IS NOT NULL AND road_id IS NOT NULL AND avg_distance <= {ON_SEGMENT_KM}"
    )
    by_speed = valid_pings.where(is_plausible()).groupBy(
        "road_id", "road_name", hour("ts").alias("hours"), "speed"
    )
    counts = materialize(by_speed.agg(count("*").alias("pings"))).frame
    moving_speeds = value_distribution(
        counts.where("speed > 0"), ["road_id"], "speed", weight="pings"
    )
    free_flow = moving_speeds.groupBy("road_id").agg(
        value_at("speed", NEAREST_RANK_85).alias("free_speed")
    )
    by_road_hour = join_lookup(counts, materialize(free_flow), ["road_id"]).groupBy(
        "road_name", "hours"
    )
    return by_road_hour.agg(
        F.sum("pings").alias("pings"),
        expr("sum(speed * pings) / sum(pings) AS avg_speed"),
        expr(
            "try_divide(sum(pings), sum(pings * speed / free_speed)) AS travel_time_index"
        ),
    )


def turns(matched: DataFrame) -> DataFrame:
    """Return one row per segment change between a car's consecutive pings at most 30 seconds apart."""
    steps = with_previous(
        filter_timestamped_pings(matched).where("road_id IS NOT NULL"),
        "car_id",
        ["road_id"],
        MAX_CONSECUTIVE_GAP,
    )
    return steps.where("previous_road_id != road_id").selectExpr(
        "previous_road_id AS from_road_id", "road_id AS to_road_id", "car_id"
    )


def turn_counts(matched: DataFrame) -> DataFrame:
    """Count turns and distinct cars per segment pair, with each pair's share of the source segment's exits."""
    pair_counts = (
        turns(matched)
        .groupBy("from_road_id", "to_road_id")
        .agg(count("*").alias("turns"), count_distinct("car_id").alias("cars"))
    )
    return pair_counts.withColumn(
        "pct_of_exits",
        percentage("turns", F.sum("turns").over(Window.partitionBy("from_road_id"))),
    )


def score_segment_importance(matched: DataFrame) -> DataFrame:
    """Score segments with PageRank on the turn graph, weighted by observed turn counts."""
    edges = (
        turns(matched)
        .groupBy("from_road_id", "to_road_id")
        .count()
        .toDF("src", "dst", "weight")
    )
    return page_rank(edges).withColumnRenamed("node", "road_id")


def daily_car_sketches(matched: DataFrame) -> DataFrame:
    """Compute the ping count and a mergeable HyperLogLog sketch of car IDs per road and date."""
    by_road_date = filter_timestamped_pings(matched).groupBy(
        "road_name", to_date("ts").alias("date")
    )
    return by_road_date.agg(
        count("*").alias("pings"),
        hll_sketch_agg("car_id", SKETCH_BITS).alias("car_sketch"),
    )


def cars_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cars per road and date, plus a rollup over all dates marked by a null date."""
    overall = sketches.groupBy("road_name").agg(
        F.sum("pings").alias("pings"), hll_union_agg("car_sketch").alias("car_sketch")
    )
    car_estimate = expr(
        "greatest(1, least(pings, hll_sketch_estimate(car_sketch))) AS cars"
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "road_name", "date", "pings", car_estimate
    )


def approximate_cars(matched: DataFrame, sketch_table: Table) -> DataFrame:
    """Store daily sketches and estimate distinct cars from them, so any period can be counted without the pings."""
    return cars_from_sketches(sketch_table.replace(daily_car_sketches(matched)))


def approximate_speed_percentiles(matched: DataFrame) -> DataFrame:
    """Estimate p50, p85 and p95 moving speed per road and speed limit, with a rank error of at most 0.1%."""
    percentiles = percentile_approx("speed", [0.5, 0.85, 0.95], PERCENTILE_ACCURACY)
    road_stats = (
        matched.where(is_moving())
        .groupBy("road_name", "speed_limit")
        .agg(count("*").alias("pings"), percentiles.alias("p"))
    )
    return road_stats.selectExpr(
        "road_name", "speed_limit", "pings", "p[0] AS p50", "p[1] AS p85", "p[2] AS p95"
    )
