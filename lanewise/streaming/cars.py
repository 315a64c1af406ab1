"""Streaming sessionization of each car's pings into trips and speeding episodes.

``session_window`` would cause skew by sending all pings with a shared tracker ID to one task. These jobs use
the sliced batch operators instead, and carry each open session into the next micro-batch as a single row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, try_divide

from lanewise.functions.clock import from_epoch_micros
from lanewise.functions.traffic import is_stopped
from lanewise.operators.nearest import SegmentIndex
from lanewise.operators.sequences import collapse_runs, with_previous
from lanewise.plans.workspace import materialize
from lanewise.streaming.jobs import BatchTable, MicroBatch, StreamJob
from lanewise.streaming.memory import BatchStateTable
from lanewise.streaming.pings import deduplicate_by_arrival, create_minute_window_job
from lanewise.streaming.roads import match_finalized_pings
from lanewise.vehicles.tracks import MAX_CONSECUTIVE_GAP, TRIP_GAP

_SESSION_SCHEMA = (
    "car_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, pings bigint"
)
TRIPS_SCHEMA = (
    f"{_SESSION_SCHEMA}, stopped_pings bigint, avg_speed double, top_speed double"
)
EPISODES_SCHEMA = f"{_SESSION_SCHEMA}, max_excess double, road_name string"


class PingSessionizer:
    """Groups each car's finalized pings into sessions: consecutive pings of one ``kind``, at most ``max_gap`` apart.

    ``aggregations`` maps each column name to its data type and aggregate function. Each ping starts as its
    own session, and an open session is carried into the next micro-batch in place of its last ping.
    """

    def __init__(
        self, checkpoint: str, max_gap: int, aggregations: Mapping[str, tuple[str, str]]
    ):
        self._max_gap = max_gap
        self._totals = {
            "kind": ("boolean", "max"),
            "start_ts": ("timestamp_ntz", "min"),
            "pings": ("bigint", "sum"),
            **aggregations,
        }
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, (data_type, _) in self._totals.items()
        )
        self._open = BatchStateTable(
            f"{checkpoint}/open_runs", f"car_id bigint, micros bigint, {columns_ddl}"
        )

    def finished_runs(
        self, batch: MicroBatch, pings: DataFrame, ping_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Return the sessions closed by this batch. ``ping_exprs`` gives each ping's ``kind`` and aggregate inputs."""
        exprs = {"start_ts": col("ts"), "pings": lit(1), **ping_exprs}
        ping_sessions = pings.select(
            "car_id",
            "micros",
            *[
                exprs[name].cast(dtype).alias(name)
                for name, (dtype, _) in self._totals.items()
            ],
        )
        lagged = with_previous(
            ping_sessions.union(self._open.read(pings.sparkSession, batch.number)),
            "car_id",
            ["kind"],
            self._max_gap,
        )
        aggregations = {
            name: (agg_func, name) for name, (_, agg_func) in self._totals.items()
        }
        collapsed = collapse_runs(
            lagged, "car_id", expr("NOT kind <=> previous_kind"), aggregations
        )
        sessions = materialize(
            collapsed.withColumnRenamed("end_micros", "micros"), newest=F.max("micros")
        )
        # Future pings are always later than the latest one seen, so only sessions within max_gap of it stay open.
        is_open = (
            lit(False)
            if batch.is_last
            else col("micros") >= (sessions.metrics["newest"] or 0) - self._max_gap
        )
        self._open.write(sessions.frame.where(is_open), batch.number)
        return sessions.frame.where(~is_open).withColumn(
            "end_ts", from_epoch_micros("micros")
        )


def trips_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/trips", TRIPS_SCHEMA)


def live_trips(pings: DataFrame, folder: str, checkpoint: str) -> StreamJob:
    """Create a job that writes each trip once, after five minutes without a ping from its car."""
    aggregations = {
        "stopped_pings": ("bigint", "sum"),
        "speed_sum": ("double", "sum"),
        "speed_count": ("bigint", "sum"),
        "top_speed": ("double", "max"),
    }
    sessionizer = PingSessionizer(checkpoint, TRIP_GAP, aggregations)

    def write_batch(batch: MicroBatch) -> None:
        speed = col("speed")
        ping_exprs = {
            "kind": lit(True),
            "stopped_pings": is_stopped(),
            "speed_sum": speed,
            "speed_count": isnotnull(speed),
            "top_speed": speed,
        }
        trips = sessionizer.finished_runs(
            batch, deduplicate_by_arrival(batch.rows), ping_exprs
        )
        trips_table(folder).write(
            trips.withColumn("avg_speed", try_divide("speed_sum", "speed_count")),
            batch.number,
        )

    return create_minute_window_job(pings, write_batch, checkpoint)


def episodes_table(folder: str) -> BatchTable:
    return BatchTable(f"{folder}/speeding_episodes", EPISODES_SCHEMA)


def speeding_episodes(
    pings: DataFrame, segments: DataFrame, folder: str, checkpoint: str
) -> StreamJob:
    """Create a job that appends one penalty per continuous speeding episode, even if it spans several batches."""
    index = SegmentIndex(segments).freeze()
    sessionizer = PingSessionizer(
        checkpoint,
        MAX_CONSECUTIVE_GAP,
        {"max_excess": ("double", "max"), "road_name": ("string", "first")},
    )

    def write_batch(batch: MicroBatch) -> None:
        ping_exprs = {
            "kind": col("speed_limit_exceeded"),
            "max_excess": expr("speed - speed_limit"),
            "road_name": col("road_name"),
        }
        sessions = sessionizer.finished_runs(
            batch, match_finalized_pings(batch.rows, index), ping_exprs
        )
        episodes_table(folder).write(sessions.where("kind"), batch.number)

    return create_minute_window_job(pings, write_batch, checkpoint)
