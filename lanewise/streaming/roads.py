"""Streaming metrics per road segment, windowed by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from lanewise.functions.clock import MINUTE, SECOND, floor_time, from_epoch_micros
from lanewise.operators.nearest import SegmentIndex
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.streaming.jobs import BatchTable, MicroBatch, StreamJob
from lanewise.streaming.memory import BatchStateTable
from lanewise.streaming.pings import ARRIVAL_ORDER_COLUMNS, create_minute_window_job
from lanewise.vehicles.matching import with_flags
from lanewise.vehicles.tracks import filter_timestamped_pings

SPEEDS_SCHEMA = "window_start timestamp_ntz, road_id bigint, pings bigint, cars bigint, avg_speed double, speeding_pings bigint"
ALERTS_SCHEMA = (
    "window_start timestamp_ntz, road_id bigint, stopped_cars bigint, cars bigint"
)
ALERT_WINDOW, ALERT_SLIDE = MINUTE, 10 * SECOND
MIN_STOPPED_CARS = 3


def match_finalized_pings(finalized_pings: DataFrame, index: SegmentIndex) -> DataFrame:
    """Keep the earliest arrival per car and timestamp, match it to its nearest segment and add the traffic flags.

    A single ranking selects both the ping and the segment. Deduplicating first would cause repeated shuffles when
    joining a large road table: to find skewed cells, to join the roads, and to regroup by car and timestamp.
    """
    return with_flags(
        filter_timestamped_pings(
            index.nearest(
                finalized_pings, ["car_id", "ts"], prefer=ARRIVAL_ORDER_COLUMNS
            )
        ).drop(*ARRIVAL_ORDER_COLUMNS)
    )


def speeds_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/segment_speeds", SPEEDS_SCHEMA)


def segment_speeds(
    pings: DataFrame, segments: DataFrame, folder: str, checkpoint: str
) -> StreamJob:
    """Write traffic volume and speed per segment for each one-minute tumbling window once it is complete."""
    index = SegmentIndex(segments).freeze()

    def write_batch(batch: MicroBatch) -> None:
        grouped = match_finalized_pings(batch.rows, index).groupBy(
            floor_time("ts", MINUTE).alias("window_start"), "road_id"
        )
        metrics = grouped.agg(
            count("*").alias("pings"),
            count_distinct("car_id").alias("cars"),
            avg("speed").alias("avg_speed"),
            count_if("speed_limit_exceeded").alias("speeding_pings"),
        )
        speeds_table(folder).write(metrics, batch.number)

    return create_minute_window_job(pings, write_batch, checkpoint)


def alerts_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/jam_alerts", ALERTS_SCHEMA)


def assign_sliding_windows(matched_pings: DataFrame) -> DataFrame:
    """Assign cars to sliding windows, with a ``stopped`` flag and at most two rows per window ``start``, road and car.

    Pings are pre-aggregated to one row per car, road and minute, with a bitmask of the slides in which the car was
    seen, so that these rows are exploded into windows rather than the individual pings.
    """
    num_slides = ALERT_WINDOW // ALERT_SLIDE
    offset_expr = f"pmod(micros, {ALERT_WINDOW})"
    slide_bit = f"shiftleft(1, int({offset_expr} div {ALERT_SLIDE}))"
    minute_masks = matched_pings.groupBy(
        expr(f"micros - {offset_expr} AS minute"), "road_id", "car_id"
    ).agg(
        expr(f"bit_or({slide_bit}) AS seen"),
        expr(f"bit_or(if(stopping, {slide_bit}, 0)) AS stood"),
    )
    window_mask = f"shiftright(shiftleft({2**num_slides - 1}, shift + {num_slides}), {num_slides})"
    windows = minute_masks.selectExpr(
        "*", f"explode(sequence({1 - num_slides}, {num_slides - 1})) AS shift"
    )
    return windows.where(f"seen & {window_mask} > 0").selectExpr(
        f"minute + shift * {ALERT_SLIDE}L AS start",
        "road_id",
        "car_id",
        f"stood & {window_mask} > 0 AS stopped",
    )


def jam_alerts(
    pings: DataFrame, segments: DataFrame, folder: str, checkpoint: str
) -> StreamJob:
    """Append an alert for each one-minute sliding window with at least three stopped cars on the same segment.

    Windows that extend past the last complete minute are kept in state for the next micro-batch.
    """
    spark = segments.sparkSession
    index = SegmentIndex(segments).freeze()
    state_table = BatchStateTable(
        f"{checkpoint}/open_windows",
        "start bigint, road_id bigint, car_id bigint, stopped boolean",
    )

    def write_batch(batch: MicroBatch) -> None:
        batch_windows = assign_sliding_windows(
            match_finalized_pings(batch.rows, index).where("road_id IS NOT NULL")
        )
        grouped = batch_windows.unionByName(
            state_table.read(spark, batch.number)
        ).groupBy("start", "road_id", "car_id")
        car_windows = materialize(
            grouped.agg(bool_or("stopped").alias("stopped")), newest=F.max("start")
        )
        last_minute = (car_windows.metrics["newest"] or 0) // MINUTE * MINUTE
        is_complete = lit(True) if batch.is_last else col("start") <= last_minute
        alerts = (
            car_windows.frame.where(is_complete)
            .groupBy(from_epoch_micros("start").alias("window_start"), "road_id")
            .agg(count_if("stopped").alias("stopped_cars"), count("*").alias("cars"))
            .where(col("stopped_cars") >= MIN_STOPPED_CARS)
        )
        open_windows = car_windows.frame.where(~is_complete)
        run_concurrently(
            spark,
            [
                lambda: alerts_table(folder).write(alerts, batch.number),
                lambda: state_table.write(open_windows, batch.number),
            ],
        )

    return create_minute_window_job(pings, write_batch, checkpoint)
