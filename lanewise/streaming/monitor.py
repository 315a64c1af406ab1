"""Streaming vehicle monitor. Each trigger writes everything it reads, and late messages are never dropped.

All other outputs can be derived from the stored traffic points, so these serve as the monitor's only state store.
A message for an interval that is already written, however long ago, is merged with the points in that interval's
part, and the part is recomputed in all four tables. The outputs are therefore independent of message order and
micro-batch boundaries, and the checkpoint does not grow.

Overwriting parts is not atomic, so each micro-batch first writes their new pings to a write-ahead *journal* in its
checkpoint. After a restart, the journal is replayed to complete the write.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, astuple, dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    expr,
    lit,
    pmod,
    to_date,
    when,
)

from lanewise.functions.clock import DAY, epoch_micros, utc_now
from lanewise.operators.nearest import StoredSegmentIndex, ensure_stored_index
from lanewise.plans.parallel import run_concurrently
from lanewise.roads.editions import RoadEditions
from lanewise.sources.tables import ParquetTable
from lanewise.streaming.jobs import MicroBatch, TickingStreamJob
from lanewise.streaming.memory import BatchMetadataStore, BatchStateTable
from lanewise.streaming.topic import IS_VALID, decode_for_storage
from lanewise.vehicles import monitor, points
from lanewise.vehicles.matching import with_batch_start
from lanewise.vehicles.store import (
    PENALTIES,
    REJECTED_MESSAGES,
    SETTLED,
    Part,
    day_of,
    part_name,
    place,
)
from lanewise.vehicles.violations import PENALTY_KEY

BACKFILLED = "backfilled"
# Predicates selecting the matched pings that contribute to each output table.
_OUTPUT_PREDICATES = {
    points.TRAFFIC: "true",
    points.SPEEDING: "speed_limit_exceeded",
    points.STOPPING: "stopping",
    PENALTIES: "speed_limit_exceeded",
}
_MESSAGES_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, status string, payload string, "
    "car_id bigint, ts timestamp_ntz, lat string, lon string, speed double"
)
_PING_COLUMNS = (
    "message_id AS ping_id",
    "received_at",
    "car_id",
    "ts",
    "lat",
    "lon",
    "speed",
)


@dataclass(frozen=True)
class _MonitorState:
    """State passed from one micro-batch to the next.

    Database rows cannot be rewritten, so penalties for the ``newest`` interval stay pending (``owed``) while it may
    still receive pings. Messages are ``postponed`` while the retention job rewrites their date.
    """

    newest: int | None = None
    owed: bool = False
    postponed: bool = False


@dataclass(frozen=True)
class _PublishPlan:
    """Plan for publishing the journal: the affected intervals, their parts, and the non-empty intervals per table."""

    touched: list[int]
    revised: list[tuple[int, int]]
    added: list[tuple[int, int]]
    filled: dict[str, list[int]]


def _batch_start_in(starts: Collection[int]) -> Column:
    return epoch_micros("batch_start").isin(*starts)


class _MonitorBatchHandler:
    """Journals each micro-batch and publishes it to the monitor's targets."""

    def __init__(
        self,
        get_index: Callable[[], StoredSegmentIndex],
        targets: monitor.MonitorTargets,
        checkpoint: str,
        clock: Callable,
    ):
        self._spark = get_index().spark
        self._roads = get_index
        self._targets = targets
        self._clock = clock
        self._store, self._schemas = targets.store(self._spark), monitor.output_schemas(
            self._spark
        )
        self._notes = BatchMetadataStore(self._spark, checkpoint)
        self._journal = ParquetTable(f"{checkpoint}/journal")
        self._postponed = BatchStateTable(f"{checkpoint}/postponed", _MESSAGES_SCHEMA)

    def __call__(self, batch: MicroBatch) -> None:
        if self._notes.read(batch.number) is None:
            state = self._advance(
                batch, _MonitorState(**self._notes.read(batch.number - 1) or {})
            )
            self._notes.write(batch.number, asdict(state))
        self._store.monitor.release()

    def _advance(self, batch: MicroBatch, prev_state: _MonitorState) -> _MonitorState:
        recovery = self._store.monitor.recovery()
        if recovery.get("journal") == [self._journal.path, batch.number]:
            plan, state = _PublishPlan(**recovery["plan"]), _MonitorState(
                **recovery["note"]
            )
        elif batch.is_empty and not prev_state.postponed:
            plan, state = None, self._settled(prev_state)
        else:
            plan, state = self._prepare(batch, prev_state)
        if plan is not None:
            outputs = self._journaled_outputs().items()
            run_concurrently(
                self._spark,
                [partial(self._publish, name, df, plan, state) for name, df in outputs],
            )
        return state

    def _prepare(
        self, batch: MicroBatch, prev_state: _MonitorState
    ) -> tuple[_PublishPlan | None, _MonitorState]:
        """Lock the messages' dates, quarantine invalid messages and write the pings to the journal.

        Only interval start times are collected to the driver, at most 8,640 for each day that the batch spans.
        """
        messages = self._messages(batch, prev_state)
        is_valid = expr(IS_VALID)
        interval_start = epoch_micros("batch_start")
        start_aggs = [
            collect_set(when(condition, interval_start))
            for condition in (is_valid, ~is_valid)
        ]
        valid_starts, rejected_starts = messages.agg(*start_aggs).first()
        self._store.monitor.take(
            days := {day_of(start) for start in (*valid_starts, *rejected_starts)}
        )
        if locked_days := days & self._store.retention.dates():
            messages = self._without_dates(messages, locked_days, batch)
        affected_starts = sorted(
            start for start in valid_starts if day_of(start) not in locked_days
        )
        state = replace(
            (
                prev_state
                if prev_state.newest in affected_starts
                else self._settled(prev_state)
            ),
            postponed=bool(locked_days),
        )

        jobs = [
            partial(
                self._write_journal,
                messages.where(IS_VALID).selectExpr(*_PING_COLUMNS),
                affected_starts,
            )
        ]
        if any(day_of(start) not in locked_days for start in rejected_starts):
            rejected_df = messages.where(f"NOT {IS_VALID}").select(
                "message_id", "received_at", "status", "payload"
            )
            part = lit(f"batch-{batch.number}")
            jobs.append(
                partial(
                    self._store.write,
                    REJECTED_MESSAGES,
                    rejected_df,
                    "received_at",
                    part,
                )
            )
        if (plan := run_concurrently(self._spark, jobs)[0]) is None:
            return None, state
        if state.newest is None or affected_starts[-1] >= state.newest:
            state = replace(
                state,
                newest=affected_starts[-1],
                owed=self._targets.penalty_table is not None and not batch.is_last,
            )
        journal_id = [self._journal.path, batch.number]
        self._store.monitor.take(
            days - locked_days,
            journal=journal_id,
            plan=asdict(plan),
            note=asdict(state),
        )
        return plan, state

    def _messages(self, batch: MicroBatch, prev_state: _MonitorState) -> DataFrame:
        """Return the new and postponed messages, flagging those in backfilled intervals as already counted."""
        messages = batch.rows.select(self._postponed.columns)
        if prev_state.postponed:
            messages = messages.union(self._postponed.read(self._spark, batch.number))
        start = epoch_micros("batch_start")
        backfill_ends = expr(
            f"cast(array({', '.join(map(str, self._store.backfilled_through()))}) AS array<long>)"
        )
        is_backfilled = exists(
            backfill_ends, lambda end: start.between(end - pmod(end, lit(DAY)), end)
        )
        status = when(expr(IS_VALID) & is_backfilled, BACKFILLED).otherwise(
            col("status")
        )
        return with_batch_start(messages).withColumn("status", status)

    def _without_dates(
        self, messages: DataFrame, locked_days: set[date], batch: MicroBatch
    ) -> DataFrame:
        """Postpone messages received on ``locked_days`` to the next trigger and return the rest."""
        if batch.is_last:
            raise RuntimeError(
                f"the retention job is rewriting {min(locked_days)}; finish the stream when it is done"
            )
        is_locked = to_date("received_at").cast("string").isin(*map(str, locked_days))
        self._postponed.write(messages.where(is_locked), batch.number)
        return messages.where(~is_locked)

    def _write_journal(
        self, pings: DataFrame, affected_starts: list[int]
    ) -> _PublishPlan | None:
        """Journal the full contents of the affected parts, both new and stored pings, and return the publish plan."""
        if not affected_starts:
            return None
        revised, added = place(
            affected_starts,
            self._store.parts(points.TRAFFIC, set(map(day_of, affected_starts))),
        )
        journal_df = monitor.build_monitor_rows(pings, self._roads(), self._clock())
        observation = Observation()
        if revised:
            partitions = [(part.day, part.name) for part in revised]
            stored_df = self._store.read_parts(
                points.TRAFFIC, self._schemas[points.TRAFFIC], partitions
            )
            journal_df = monitor.merge_with_stored(journal_df, stored_df)
        start_aggs = [
            collect_set(when(expr(predicate), epoch_micros("batch_start")))
            for predicate in _OUTPUT_PREDICATES.values()
        ]
        self._journal.replace(
            journal_df.observe(
                observation,
                *(agg.alias(name) for name, agg in zip(_OUTPUT_PREDICATES, start_aggs)),
            )
        )
        starts_by_table = {
            name: sorted(observation.get[name]) for name in _OUTPUT_PREDICATES
        }
        return _PublishPlan(
            affected_starts,
            list(map(astuple, revised)),
            list(map(astuple, added)),
            starts_by_table,
        )

    def _journaled_outputs(self) -> dict[str, DataFrame]:
        return monitor.derive_outputs(
            self._journal.read(self._spark, monitor.MATCHED_SCHEMA)
        )

    def _publish(
        self, table_name: str, df: DataFrame, plan: _PublishPlan, state: _MonitorState
    ) -> None:
        """Overwrite the plan's parts in one table and forward the affected intervals to the external sink."""
        revised, added = (
            [Part(*bounds) for bounds in parts] for parts in (plan.revised, plan.added)
        )
        # A resend can leave a part empty. Writing zero rows overwrites nothing, so clear the part explicitly.
        for part in revised:
            if not part.holds_any(plan.filled[table_name]):
                self._store.clear_part(table_name, df, part)
        if not plan.filled[table_name]:
            return
        starts_to_forward = set(plan.touched)
        if table_name == PENALTIES:
            df = self._not_yet_fined(df, set(map(day_of, plan.touched)))
            starts_to_forward -= {state.newest} if state.owed else set()
        self._store.write(table_name, df, "batch_start", part_name([*revised, *added]))
        if self._targets.takes(table_name) and starts_to_forward.intersection(
            plan.filled[table_name]
        ):
            self._targets.forward(
                table_name, df.where(_batch_start_in(starts_to_forward))
            )

    def _not_yet_fined(self, penalties: DataFrame, days: set[date]) -> DataFrame:
        """Drop penalties that are already settled, since a summarised date has no pings left to deduplicate against."""
        settled = self._store.read_parts(
            PENALTIES, penalties.schema, [(day, SETTLED) for day in days]
        )
        return penalties.join(
            settled,
            [penalties[key].eqNullSafe(settled[key]) for key in PENALTY_KEY],
            "left_anti",
        )

    def _settled(self, state: _MonitorState) -> _MonitorState:
        """Flush pending penalties to the database from the journal, which still holds their interval."""
        if state.owed:
            self._targets.forward(
                PENALTIES,
                self._journaled_outputs()[PENALTIES].where(
                    _batch_start_in([state.newest])
                ),
            )
        return replace(state, owed=False)


def vehicle_monitor(
    messages: DataFrame,
    segments: DataFrame | StoredSegmentIndex | RoadEditions,
    targets: monitor.MonitorTargets,
    checkpoint: str,
    clock: Callable[[], datetime] = utc_now,
) -> TickingStreamJob:
    """Match pings to roads and write points, counts and penalties for each ten-second arrival interval.

    A late message updates its interval: the tables keep one count and one penalty per key, and the sender receives
    the full counts again. An interval's penalties are written to the database once a later message or an idle
    trigger closes it; after that, only penalties for cars not yet fined are inserted. On a summarised date, a late
    ping can no longer be deduplicated against earlier pings, so it is counted independently.

    The road segments are indexed once, when the job is created, unless a stored index is passed. A versioned index
    can change without a restart: each trigger matches new pings against the current version, and previously matched
    pings keep their road and speed limit.
    """
    if isinstance(segments, RoadEditions):
        handler = _MonitorBatchHandler(segments.current, targets, checkpoint, clock)
    else:
        index = ensure_stored_index(segments)
        handler = _MonitorBatchHandler(lambda: index, targets, checkpoint, clock)
    return TickingStreamJob(decode_for_storage(messages), handler, checkpoint)
