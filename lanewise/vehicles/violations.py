"""Detect speeding and stopped cars from pings matched to road segments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from lanewise.functions.clock import (
    DAY,
    HOUR,
    epoch_micros,
    interval_index,
    time_literal,
)
from lanewise.functions.traffic import is_speeding, exceeds_max_implied_speed
from lanewise.operators.sequences import collapse_runs, with_previous
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize
from lanewise.sources.tables import Table, append_new_rows
from lanewise.vehicles.tracks import (
    MAX_CONSECUTIVE_GAP,
    POSITION_COLUMNS,
    run_time_columns,
    step_km,
    filter_timestamped_pings,
)

PENALTY_KEY = ("batch_start", "car_id", "road_name", "speed_limit")


def filter_flagged_pings(matched_pings: DataFrame, flag_col: str) -> DataFrame:
    """Keep pings where ``flag_col`` (``speed_limit_exceeded`` or ``stopping``) is true."""
    return matched_pings.where(col(flag_col))


def get_flagged_cars(matched_pings: DataFrame, flag_col: str) -> DataFrame:
    """Return the distinct flagged cars per batch and road name."""
    return (
        filter_flagged_pings(matched_pings, flag_col)
        .select("batch_start", "road_name", "car_id")
        .distinct()
    )


def _count_cars_per_road(
    matched_pings: DataFrame, flag_col: str, name: str
) -> DataFrame:
    """Count the distinct flagged cars per batch and road.

    Pings with a null ``car_id`` count as one car. A null ``road_name`` produces a row with a count of zero.
    """
    return (
        get_flagged_cars(matched_pings, flag_col)
        .groupBy("batch_start", "road_name")
        .agg(count("road_name").alias(name))
    )


def count_speeding_cars(matched_pings: DataFrame) -> DataFrame:
    """Count speeding cars per batch and road."""
    return _count_cars_per_road(
        matched_pings, "speed_limit_exceeded", "speed_limit_exceeded_count"
    )


def count_stopped_cars(matched_pings: DataFrame) -> DataFrame:
    """Count stopped cars per batch and road, as an indicator of congestion."""
    return _count_cars_per_road(matched_pings, "stopping", "stopping_count")


def penalties(matched_pings: DataFrame, issued_at: datetime | Column) -> DataFrame:
    """Return one penalty per batch, car, road and speed limit, with the highest offending speed.

    A car that keeps speeding is fined in each batch. ``issued_at`` is either a fixed timestamp for all penalties or an
    aggregate expression over each penalty's pings.
    """
    issued_at_col = (
        time_literal(issued_at) if isinstance(issued_at, datetime) else issued_at
    )
    offences = filter_flagged_pings(matched_pings, "speed_limit_exceeded").groupBy(
        *PENALTY_KEY
    )
    return offences.agg(F.max("speed").alias("speed"), issued_at_col.alias("issued_at"))


def record_penalties(issued: DataFrame, table: Table) -> int:
    """Append the penalties not already in ``table`` and return the number issued."""
    return append_new_rows(table, issued, PENALTY_KEY, "batch_start")


def repeat_offenders(
    matched_pings: DataFrame, top: int = 100, min_days: int = 2
) -> DataFrame:
    """Return the ``top`` cars ranked by distinct days with a speeding offence, requiring at least ``min_days``."""
    offenders = (
        filter_flagged_pings(
            filter_timestamped_pings(matched_pings), "speed_limit_exceeded"
        )
        .groupBy("car_id")
        .agg(
            expr("count(DISTINCT date(ts)) AS offence_days"),
            count("*").alias("offences"),
            count_distinct("road_name").alias("roads"),
            expr("max(speed - speed_limit) AS worst_excess"),
            F.max("ts").alias("last_offence"),
        )
        .where(col("offence_days") >= min_days)
    )
    sort_cols = [desc("offence_days"), desc("offences"), asc("car_id")]
    return (
        offenders.orderBy(*sort_cols)
        .limit(top)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*")
    )


def detect_section_violations(
    matched_pings: DataFrame, min_km: float = 0.5, max_offset_km: float = 1.0
) -> DataFrame:
    """Detect average-speed violations over sections of one road and limit, using only positions and timestamps."""
    on_road_pings = filter_timestamped_pings(matched_pings).where(
        col("avg_distance") <= max_offset_km
    )
    steps = with_previous(
        on_road_pings,
        "car_id",
        [*POSITION_COLUMNS, "road_name", "speed_limit"],
        MAX_CONSECUTIVE_GAP,
    ).withColumn("km", step_km())
    same_road_and_limit = expr(
        "road_name <=> previous_road_name AND speed_limit <=> previous_speed_limit"
    )
    continues_section = (
        isnotnull("gap_seconds")
        & same_road_and_limit
        & ~exceeds_max_implied_speed("km", "gap_seconds")
    )
    aggs = {
        "road_name": ("max", "road_name"),
        "speed_limit": ("max", "speed_limit"),
        "distance_km": ("sum", expr("if(continues, km, 0)")),
    }
    sections = collapse_runs(
        steps.withColumn("continues", continues_section),
        "car_id",
        ~col("continues"),
        aggs,
    )
    avg_speed = expr(
        f"try_divide(distance_km, (end_micros - start_micros) / {HOUR}D) AS avg_speed"
    )
    section_speeds = sections.select("car_id", *run_time_columns(), *aggs, avg_speed)
    return section_speeds.where(col("distance_km") >= min_km).where(
        is_speeding("avg_speed")
    )


def explode_limits_by_day(revisions: DataFrame) -> MaterializedResult:
    """Explode the validity period of each revised ``speed_limit`` into one row per day that it overlaps.

    Limits are constant after the last revision, so the following day (the ``settled_day`` metric) represents all later
    days. A placeholder period with a null ``revised`` covers the start of the day of each road's first revision.
    """
    bounds = [
        epoch_micros("valid_from").alias("since"),
        epoch_micros("valid_to").alias("until"),
    ]
    periods = materialize(
        revisions.select(
            "road_id",
            col("speed_limit").alias("revised_limit"),
            *bounds,
            lit(True).alias("revised"),
        ),
        last_day=F.max(interval_index("since", DAY)),
    )
    initial_periods = periods.frame.groupBy("road_id").agg(
        F.min("since").alias("until")
    )
    end_day = coalesce(
        interval_index("until", DAY), lit((periods.metrics["last_day"] or 0) + 1)
    )
    days = sequence(coalesce(interval_index("since", DAY), end_day), end_day)
    daily_limits = periods.frame.unionByName(
        initial_periods, allowMissingColumns=True
    ).withColumn("day", explode(days))
    return materialize(daily_limits, settled_day=F.max("day"))


def speeding_by_limit_in_force(
    matched_pings: DataFrame, daily_limits: MaterializedResult
) -> DataFrame:
    """Return pings that violate the listed limit or the limit in force at their timestamp, with a ``verdict``.

    ``daily_limits`` comes from :func:`explode_limits_by_day`, so each ping joins only to the revisions for its road
    and day. Pings that violate none of their road's listed or revised limits are filtered out before that join.
    """
    min_limits = materialize(
        daily_limits.frame.groupBy("road_id").agg(
            F.min("revised_limit").alias("lowest_limit")
        )
    )
    valid_pings = matched_pings.where("ts IS NOT NULL AND road_id IS NOT NULL")
    pings_with_min_limit = join_lookup(
        valid_pings.select("car_id", "ts", "road_id", "speed", "speed_limit"),
        min_limits,
        ["road_id"],
        "left",
    )
    candidates = materialize(
        pings_with_min_limit.where(
            is_speeding() | is_speeding("speed", "lowest_limit")
        ).drop("lowest_limit")
    )
    pings = candidates.frame.withColumn("micros", epoch_micros("ts"))
    day_key = least(
        interval_index("micros", DAY), lit(daily_limits.metrics["settled_day"])
    )
    pings_with_limits = (
        join_lookup(
            pings.withColumn("day", day_key), daily_limits, ["road_id", "day"], "left"
        )
        .where("coalesce(since <= micros, true) AND coalesce(micros < until, true)")
        .selectExpr(
            "car_id",
            "ts",
            "road_id",
            "speed",
            "speed_limit AS listed_limit",
            "if(revised, revised_limit, speed_limit) AS limit_in_force",
        )
    )
    exceeds_listed = is_speeding("speed", "listed_limit")
    exceeds_in_force = is_speeding("speed", "limit_in_force")
    verdict = (
        when(exceeds_listed & exceeds_in_force, "upheld")
        .when(exceeds_listed, "wrong")
        .otherwise("missed")
    )
    return pings_with_limits.where(exceeds_listed | exceeds_in_force).withColumn(
        "verdict", verdict
    )
