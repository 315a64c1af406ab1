"""Validation and deduplication for a stream of decoded pings that arrives in ``received_at`` order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from lanewise import schemas
from lanewise.functions.clock import MINUTE, SECOND
from lanewise.functions.geo import degrees, is_valid_position
from lanewise.functions.parsing import evaluate_once
from lanewise.operators.ranking import first_per_group
from lanewise.streaming.jobs import (
    BatchTable,
    BatchHandler,
    BufferedStreamJob,
    MicroBatch,
    StreamJob,
    with_event_time,
)
from lanewise.vehicles.tracks import filter_timestamped_pings

CLOCK_TOLERANCE = "10 minutes"
# Allow twice the tolerance: the maximum event time may lead arrival time by it, and a later ping may lag by it.
FINALIZATION_DELAY = 20 * MINUTE + SECOND
WATERMARK_DELAY = f"{FINALIZATION_DELAY // SECOND} seconds"
FINALIZATION_PERIOD = "1 minute"
ARRIVAL_ORDER_COLUMNS = ("received_at", "ping_id")
_CLAIM_EXCLUDED_COLUMNS = ("ping_id", "received_at", "lat", "lon", "speed", "defect")


def defect() -> Column:
    """Return a ping's row-level rejection reason (``invalid``, ``late`` or ``future``), or null if it is valid."""
    return (
        when(expr("car_id IS NULL OR ts IS NULL") | ~is_valid_position(), "invalid")
        .when(expr(f"ts < received_at - INTERVAL {CLOCK_TOLERANCE}"), "late")
        .when(expr(f"ts > received_at + INTERVAL {CLOCK_TOLERANCE}"), "future")
    )


def _select_valid_pings(pings: DataFrame) -> DataFrame:
    position_cols = [
        degrees("lat").alias("latitude"),
        degrees("lon").alias("longitude"),
    ]
    return pings.where(defect().isNull()).select(
        "ping_id", "received_at", "car_id", "ts", *position_cols, "speed"
    )


def watermark_valid_pings(pings: DataFrame) -> DataFrame:
    """Return valid pings with numeric coordinates and a watermark delay long enough that none is dropped as late."""
    return with_event_time(_select_valid_pings(pings), "ts", WATERMARK_DELAY)


def create_minute_window_job(
    pings: DataFrame, handler: BatchHandler, checkpoint: str
) -> StreamJob:
    """Create a job that passes each one-minute window's valid pings to ``handler`` once no more can arrive."""
    return BufferedStreamJob(
        _select_valid_pings(pings),
        "ts",
        MINUTE,
        FINALIZATION_DELAY,
        handler,
        checkpoint,
    )


def deduplicate_by_arrival(finalized_pings: DataFrame) -> DataFrame:
    """Deduplicate valid pings by car and timestamp, keeping the earliest arrival."""
    return filter_timestamped_pings(
        first_per_group(finalized_pings, ["car_id", "ts"], ARRIVAL_ORDER_COLUMNS)
    ).drop(*ARRIVAL_ORDER_COLUMNS)


class PingCleaner:
    """Routes each ping once, on arrival, to the ``clean`` table or, with a ``status``, to the ``diverted`` table.

    A single streaming aggregation keeps two kinds of state for twenty minutes of event time: every ping, to drop
    exact duplicates, and the ``(car_id, ts)`` key of every valid ping (a *claim*), to detect resends.
    Unlike ``dropDuplicates``, it combines rows before the shuffle and lets us choose which ping to keep.
    """

    def __init__(self, folder: str):
        self._clean = BatchTable(f"{folder}/clean", schemas.PINGS_SCHEMA)
        self._diverted = BatchTable(
            f"{folder}/diverted", f"{schemas.PINGS_SCHEMA}, status string"
        )

    def job(self, pings: DataFrame, checkpoint: str) -> StreamJob:
        flagged_pings = pings.withColumn("defect", evaluate_once(defect()))
        is_claim_expr = (
            "explode(if(defect IS NULL, array(false, true), array(false))) AS is_claim"
        )
        entries = flagged_pings.selectExpr("*", is_claim_expr).selectExpr(
            "car_id",
            "ts",
            *[
                f"if(is_claim, NULL, {name}) AS {name}"
                for name in _CLAIM_EXCLUDED_COLUMNS
            ],
            "if(is_claim, ts, received_at) AS time",
            "current_timestamp() AS batch_time",
        )
        dedup_state = (
            with_event_time(entries, "time", WATERMARK_DELAY)
            .groupBy("event_time", "car_id", "ts", *_CLAIM_EXCLUDED_COLUMNS)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )
        new_pings_and_old_claims = dedup_state.where(
            "is_new = (ping_id IS NOT NULL)"
        ).drop("event_time", "is_new")
        return StreamJob(
            new_pings_and_old_claims, self._route, checkpoint, output_mode="update"
        )

    def read_clean(self, spark: SparkSession) -> DataFrame:
        return self._clean.read(spark)

    def read_diverted(self, spark: SparkSession) -> DataFrame:
        return self._diverted.read(spark)

    def _route(self, batch: MicroBatch) -> None:
        """Write both tables. An earlier batch's claim sorts first (null arrival), so pings with its key are resends."""
        spark = batch.rows.sparkSession
        valid_df = batch.rows.where("defect IS NULL")
        first_arrivals = first_per_group(
            valid_df, ["car_id", "ts"], ["received_at NULLS FIRST", "ping_id"]
        )
        self._clean.write(first_arrivals.where("ping_id IS NOT NULL"), batch.number)
        clean_df = self._clean.read_latest(spark, batch.number + 1)
        diverted_df = batch.rows.where("ping_id IS NOT NULL").join(
            clean_df, "ping_id", "left_anti"
        )
        self._diverted.write(
            diverted_df.withColumn("status", expr("coalesce(defect, 'resend')")),
            batch.number,
        )
