"""Streaming road status tracking: transitions between ``silent``, ``standing``, ``speeding`` and ``flowing``."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from lanewise.functions.clock import (
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    datetime_to_micros,
)
from lanewise.functions.traffic import is_plausible, is_speeding, is_stopped
from lanewise.operators.nearest import (
    SEGMENT_ORDER,
    SegmentIndex,
    StoredSegmentIndex,
    ensure_stored_index,
)
from lanewise.operators.ranking import first_per_group
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.streaming.jobs import BatchTable, MicroBatch, TickingStreamJob
from lanewise.streaming.memory import BatchMetadataStore, BatchStateTable
from lanewise.streaming.topic import IS_VALID, decode_for_storage
from lanewise.vehicles.matching import (
    BATCH_INTERVAL,
    PING_TIEBREAKERS,
    match_in_batches,
)

TICK, MEMORY = BATCH_INTERVAL, MINUTE
SILENT, TOO_LATE = "silent", "too_late"
_RECENT_PINGS_SCHEMA = (
    "start bigint, first_tick bigint, car_id bigint, ts timestamp_ntz, ping_id bigint, speed double, "
    "avg_distance double, road_id bigint, speed_limit double, road_name string"
)


def detect_status_changes(recent_pings: DataFrame) -> DataFrame:
    """Return each ``tick`` at which a road's status differs from the previous tick.

    A ping is counted from its ``first_tick`` until one minute after the ``start`` of its interval.
    """
    interval_counts = (
        recent_pings.where(isnotnull("road_id") & is_plausible())
        .groupBy("road_id", "start", "first_tick")
        .agg(
            count("*").alias("pings"),
            count_if(is_stopped()).alias("standing"),
            count_if(is_speeding()).alias("speeding"),
        )
    )
    tick_counts = (
        interval_counts.withColumn(
            "tick", explode(expr(f"sequence(first_tick, start + {MEMORY}L, {TICK}L)"))
        )
        .groupBy("road_id", "tick")
        .agg(*[F.sum(name).alias(name) for name in ("pings", "standing", "speeding")])
    )
    status_expr = "if(2 * standing > pings, 'standing', if(2 * speeding > pings, 'speeding', 'flowing'))"
    current_and_next_expr = f"stack(2, tick, {status_expr}, NULL, pings, tick + {TICK}L, NULL, {status_expr}, 0L)"
    return (
        tick_counts.selectExpr(
            "road_id",
            f"{current_and_next_expr} AS (tick, status, previous_status, pings)",
        )
        .groupBy("road_id", "tick")
        .agg(
            *[
                coalesce(F.max(name), lit(SILENT)).alias(name)
                for name in ("status", "previous_status")
            ],
            F.sum("pings").alias("pings"),
        )
        .where("status != previous_status")
    )


@dataclass(frozen=True)
class _BoardState:
    """State passed from one micro-batch to the next.

    ``newest`` is the latest arrival time, ``settled`` the last finalized tick, ``shown`` the last published tick,
    and ``page`` the number of the output batch that holds the provisional changes.
    """

    newest: int | None = None
    settled: int | None = None
    shown: int | None = None
    page: int = 0


def _floor_to_tick(micros: int) -> int:
    return micros - micros % TICK


def _last_publishable_tick(latest_arrival: int, batch: MicroBatch) -> int:
    """Return the last tick that can be published. Only an empty trigger proves that there is no backlog."""
    if batch.is_last:
        return _floor_to_tick(latest_arrival) + MEMORY + TICK
    if batch.now is None:
        return _floor_to_tick(latest_arrival)
    return _floor_to_tick(
        min(
            max(datetime_to_micros(batch.now), latest_arrival),
            latest_arrival + TICK + (MEMORY if batch.is_empty else 0),
        )
    )


class RoadStatusBoard:
    """Tracks each road's status over its last minute of pings, writing ``changes`` and ``quarantine`` tables.

    In live mode, a change is written as soon as the clock passes its tick, so roads become ``silent`` on time. It
    stays provisional until a message arrives ``grace`` microseconds after that tick. The final output is therefore
    independent of processing delays.

    A message that is out of order by more than the grace period counts only towards ticks that are not yet
    finalized. If there are none, it is quarantined.
    """

    def __init__(self, folder: str, grace: int = 0):
        self._grace = grace
        self._changes = BatchTable(
            f"{folder}/changes",
            "road_id bigint, changed_at timestamp_ntz, status string, previous_status string, pings bigint",
        )
        self._quarantine = BatchTable(
            f"{folder}/quarantine",
            "message_id bigint, received_at timestamp_ntz, status string, payload string",
        )

    def job(
        self,
        messages: DataFrame,
        segments: DataFrame | StoredSegmentIndex,
        checkpoint: str,
    ) -> TickingStreamJob:
        stores = BatchMetadataStore(messages.sparkSession, checkpoint), BatchStateTable(
            f"{checkpoint}/recent", _RECENT_PINGS_SCHEMA
        )
        handler = partial(self._handle, ensure_stored_index(segments), *stores)
        return TickingStreamJob(decode_for_storage(messages), handler, checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._changes.read(spark)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self._quarantine.read(spark)

    def _handle(
        self,
        index: SegmentIndex,
        metadata_store: BatchMetadataStore,
        state_table: BatchStateTable,
        batch: MicroBatch,
    ) -> None:
        if metadata_store.read(batch.number) is None:
            prev_state = _BoardState(**metadata_store.read(batch.number - 1) or {})
            metadata_store.write(
                batch.number,
                asdict(self._advance(index, state_table, batch, prev_state)),
            )

    def _advance(
        self,
        index: SegmentIndex,
        state_table: BatchStateTable,
        batch: MicroBatch,
        prev_state: _BoardState,
    ) -> _BoardState:
        """On new messages, overwrite the open output batch with finalized changes and write the rest to the next."""
        spark = batch.rows.sparkSession
        state = prev_state
        jobs = []
        if batch.is_empty and (
            prev_state.newest is None
            or _last_publishable_tick(prev_state.newest, batch) <= prev_state.shown
        ):
            return prev_state
        recent_pings = state_table.read(spark, batch.number)
        if not batch.is_empty:
            latest_arrival = batch.rows.agg(
                greatest(F.max(epoch_micros("received_at")), lit(prev_state.newest))
            ).first()[0]
            finalized_tick = max(
                tick
                for tick in (
                    prev_state.settled,
                    _floor_to_tick(latest_arrival - self._grace),
                )
                if tick is not None
            )
            state = _BoardState(
                latest_arrival, finalized_tick, finalized_tick, prev_state.page + 1
            )
            is_too_late = expr(IS_VALID) & (
                epoch_micros("received_at") + MEMORY - TICK < lit(prev_state.settled)
            )
            flagged_messages = batch.rows.withColumn(
                "status", when(is_too_late, TOO_LATE).otherwise(col("status"))
            )
            recent_pings = materialize(
                self._with_arrivals(
                    recent_pings,
                    flagged_messages.where(IS_VALID),
                    index,
                    prev_state.settled,
                )
            ).frame
            jobs += [
                partial(
                    self._quarantine.write_any,
                    flagged_messages.where(f"NOT {IS_VALID}"),
                    batch.number,
                ),
                partial(
                    state_table.write,
                    recent_pings.where(col("start") >= finalized_tick - MEMORY),
                    batch.number,
                ),
                partial(self._write_page, recent_pings, prev_state, finalized_tick),
            ]
        if (
            publishable_tick := _last_publishable_tick(state.newest, batch)
        ) > state.shown:
            jobs.append(
                partial(self._write_page, recent_pings, state, publishable_tick)
            )
        run_concurrently(spark, jobs)
        return replace(state, shown=publishable_tick)

    def _write_page(
        self, recent_pings: DataFrame, state: _BoardState, last_tick: int
    ) -> None:
        changes = detect_status_changes(recent_pings).where(col("tick") <= last_tick)
        changes = (
            changes
            if state.settled is None
            else changes.where(col("tick") > state.settled)
        )
        self._changes.write(
            changes.withColumn("changed_at", from_epoch_micros("tick")), state.page
        )

    @staticmethod
    def _with_arrivals(
        recent_pings: DataFrame,
        new_pings: DataFrame,
        index: SegmentIndex,
        finalized_tick: int | None,
    ) -> DataFrame:
        """Merge new pings into the recent ones, deduplicating by interval, car and timestamp.

        Splitting an interval across micro-batches does not change which ping is kept, unless one was already finalized.
        """
        matched_pings = match_in_batches(
            new_pings.withColumnRenamed("message_id", "ping_id"), index
        )
        start = epoch_micros("batch_start")
        pings_with_ticks = matched_pings.withColumns(
            {"start": start, "first_tick": greatest(start, lit(finalized_tick)) + TICK}
        )
        order_by = ["first_tick", "avg_distance", *SEGMENT_ORDER, *PING_TIEBREAKERS]
        return first_per_group(
            recent_pings.union(pings_with_ticks.select(recent_pings.columns)),
            ["start", "car_id", "ts"],
            order_by,
        )
