"""Detect traffic slowdowns that may indicate unreported accidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
)

from lanewise.accidents.enrich import filter_complete_accidents
from lanewise.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    from_epoch_micros,
    interval_index,
)
from lanewise.functions.traffic import is_plausible
from lanewise.operators.proximity import join_nearby
from lanewise.plans.workspace import materialize
from lanewise.roads.safety import ON_SEGMENT_KM
from lanewise.vehicles.tracks import filter_timestamped_pings

PERIOD = 5 * MINUTE
MIN_HISTORY_PERIODS, MIN_HISTORY_DAYS = 3, 4
MIN_CARS = 2
# A period is anomalous if speed is below SLOW_SHARE of the baseline and crawl time exceeds the baseline by at least
# EXTRA_CRAWL_SECONDS. A red light alone meets the first condition but not the second.
SLOW_SHARE = 0.6
EXTRA_CRAWL_SECONDS = 30
CRAWL_SPEED = 10
REPORT_KM = 0.5
REPORT_LEAD = (-30 * MINUTE, 120 * MINUTE)


def _aggregate_by_period(matched_df: DataFrame) -> DataFrame:
    """Aggregate traffic by segment and five-minute period, weighting cars equally regardless of ping count."""
    valid_df = (
        filter_timestamped_pings(matched_df)
        .where(f"road_id IS NOT NULL AND avg_distance <= {ON_SEGMENT_KM}")
        .where(is_plausible())
    )
    car_stats = valid_df.groupBy(
        "road_id", interval_index("micros", PERIOD).alias("period"), "car_id"
    ).agg(
        avg("speed").alias("speed"),
        expr(
            f"avg(double(speed < {CRAWL_SPEED})) * (max(micros) - min(micros)) / {SECOND} AS crawl_seconds"
        ),
        expr("min(struct(speed, micros, latitude, longitude)) AS slowest"),
    )
    return car_stats.groupBy("road_id", "period").agg(
        count("*").alias("cars"),
        avg("speed").alias("speed"),
        avg("crawl_seconds").alias("crawl_seconds"),
        F.min("slowest").alias("slowest"),
    )


def _compute_medians(
    periods: DataFrame, keys: list[str], count_expr: Column, min_count: int
) -> DataFrame:
    medians = [
        percentile_approx(name, 0.5).alias(f"normal_{name}")
        for name in ("speed", "crawl_seconds")
    ]
    return (
        periods.groupBy(*keys)
        .agg(count_expr.alias("history"), *medians)
        .where(f"history >= {min_count}")
        .drop("history")
    )


def with_baseline_traffic(periods: DataFrame) -> DataFrame:
    """Add each segment's baseline speed and crawl time, using medians for robustness to rare incidents.

    The hour-of-day baseline is used where it is slower and has enough days of history, so that recurring rush-hour
    congestion is not flagged as an incident.
    """
    hourly = periods.withColumn(
        "hour", pmod(floor(col("period") / (HOUR // PERIOD)), lit(24))
    )
    num_days = count_distinct(floor(col("period") / (DAY // PERIOD)))
    hourly_baseline = _compute_medians(
        hourly, ["road_id", "hour"], num_days, MIN_HISTORY_DAYS
    ).toDF("road_id", "hour", "hour_speed", "hour_crawl")
    with_baseline = hourly.join(
        _compute_medians(periods, ["road_id"], count("*"), MIN_HISTORY_PERIODS),
        "road_id",
    )
    return with_baseline.join(hourly_baseline, ["road_id", "hour"], "left").withColumns(
        {
            "normal_speed": least("normal_speed", "hour_speed"),
            "normal_crawl_seconds": greatest("normal_crawl_seconds", "hour_crawl"),
        }
    )


def detect_incidents(matched_df: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return one row per segment and run of consecutive abnormally slow periods, with any matching accident report.

    A report matches an incident if it is within half a kilometre of the slowest ping and starts at most
    two hours before or half an hour after it. Unmatched incidents are flagged as ``unreported``.
    """
    periods = materialize(_aggregate_by_period(matched_df)).frame
    slow_periods = (
        with_baseline_traffic(periods)
        .withColumn("delay_seconds", expr("crawl_seconds - normal_crawl_seconds"))
        .where(
            f"cars >= {MIN_CARS} AND speed < {SLOW_SHARE} * normal_speed AND delay_seconds >= {EXTRA_CRAWL_SECONDS}"
        )
    )
    run_id = col("period") - row_number().over(
        Window.partitionBy("road_id").orderBy("period")
    )
    incidents = materialize(
        slow_periods.withColumn("run", run_id)
        .groupBy("road_id", "run")
        .agg(
            F.min("period").alias("earliest"),
            F.max("period").alias("latest"),
            F.max("cars").alias("peak_cars"),
            avg("speed").alias("speed"),
            F.max("normal_speed").alias("normal_speed"),
            F.max("delay_seconds").alias("delay_seconds"),
            F.min("slowest").alias("slowest"),
        )
    )
    sites = incidents.frame.selectExpr(
        "road_id",
        "run",
        "slowest.latitude AS site_lat",
        "slowest.longitude AS site_lon",
        "slowest.micros AS site_micros",
    )
    reports = filter_complete_accidents(accidents).select(
        "accident_id", "latitude", "longitude", "micros"
    )
    nearest_reports = (
        join_nearby(
            reports,
            incidents.reshaped(sites),
            REPORT_KM,
            (-REPORT_LEAD[1], -REPORT_LEAD[0]),
        )
        .groupBy("road_id", "run")
        .agg(expr("min(struct(distance_km, accident_id)).accident_id AS accident_id"))
    )
    return incidents.frame.join(nearest_reports, ["road_id", "run"], "left").select(
        "road_id",
        from_epoch_micros(f"earliest * {PERIOD}L").alias("start_time"),
        from_epoch_micros(f"(latest + 1) * {PERIOD}L").alias("end_time"),
        col("slowest.latitude").alias("lat"),
        col("slowest.longitude").alias("lon"),
        "peak_cars",
        "speed",
        "normal_speed",
        "delay_seconds",
        "accident_id",
        isnull("accident_id").alias("unreported"),
    )
