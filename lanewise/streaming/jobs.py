"""Streaming job lifecycle: execution, recovery and shutdown.

Each job passes its micro-batches to regular batch code. A micro-batch retried after a failure has the
same batch ID and rows, and all output is keyed by that ID, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, window
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.clock import epoch_micros, utc_now
from lanewise.plans.parallel import SHUFFLE_PARTITIONS, task_count
from lanewise.plans.workspace import materialize, scratch_scope
from lanewise.sources.storage import HadoopPath
from lanewise.sources.tables import ParquetTable, create_empty_df
from lanewise.streaming.memory import BatchStateTable
from lanewise.streaming.progress import BatchProgressListener

TRIGGER_INTERVAL = "10 seconds"
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_CONF_LOCK = RLock()


@dataclass(frozen=True)
class MicroBatch:
    """A materialized micro-batch that is safe to read multiple times.

    ``is_last`` marks the final batch of the stream. ``now`` is the trigger time, set only when the job runs live.
    """

    number: int
    rows: DataFrame
    is_empty: bool
    is_last: bool = False
    now: datetime | None = None


BatchHandler = Callable[[MicroBatch], None]


class StreamJob:
    """A streaming job that passes non-empty micro-batches to ``handler`` and tracks progress in ``checkpoint``."""

    _handles_empty_batches = False

    def __init__(
        self,
        rows: DataFrame,
        handler: BatchHandler,
        checkpoint: str,
        output_mode: str = "append",
    ):
        self._rows = rows
        self._handler = handler
        self._checkpoint = checkpoint
        self._output_mode = output_mode
        self._spark = rows.sparkSession
        self._is_live = False
        self._ended = HadoopPath(self._spark, f"{checkpoint}/_ended")

    def start(self, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
        """Start a live query that triggers one micro-batch per ``interval`` until it is stopped.

        Batch timing and lag are logged in the checkpoint; see :func:`lanewise.streaming.progress.batch_log`.
        """
        listener = BatchProgressListener(self._spark, self._checkpoint, interval)
        self._spark.streams.addListener(listener)
        try:
            return self._start(listener, processingTime=interval)
        except BaseException:
            self._spark.streams.removeListener(listener)
            raise

    def catch_up(self) -> None:
        """Process all available data and stop. A later run resumes from the checkpoint."""
        self._start(availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Process the remaining data once the stream has ended."""
        self.catch_up()

    def _start(
        self, listener: BatchProgressListener | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        if self._ended.exists():
            raise RuntimeError(
                f"the stream with the checkpoint {self._checkpoint} was finished and cannot go on"
            )
        self._is_live = "processingTime" in trigger
        writer = listener.writer_for(self._rows) if listener else self._rows.writeStream
        writer = writer.outputMode(self._output_mode).option(
            "checkpointLocation", self._checkpoint
        )
        # A query copies the session config at startup, which permanently fixes its number of state partitions.
        with _override_conf(
            self._spark, SHUFFLE_PARTITIONS, str(task_count(self._spark))
        ):
            return writer.foreachBatch(self._handle).trigger(**trigger).start()

    def _handle(self, rows: DataFrame, batch_id: int, is_last: bool = False) -> None:
        now = utc_now() if self._is_live and not is_last else None
        with scratch_scope():
            staged = materialize(rows)
            if staged.rows or is_last or self._handles_empty_batches:
                # Read with the job's session, since adaptive query execution is disabled in the streaming session.
                batch_df = self._spark.read.schema(rows.schema).parquet(
                    staged.folder.path
                )
                self._handler(
                    MicroBatch(batch_id, batch_df, not staged.rows, is_last, now)
                )

    def _next_number(self) -> int:
        return (
            max(
                map(
                    int, HadoopPath(self._spark, f"{self._checkpoint}/commits").names()
                ),
                default=-1,
            )
            + 1
        )


class TickingStreamJob(StreamJob):
    """A job that calls its handler on every trigger, even without new data, and once more when the stream ends."""

    _handles_empty_batches = True

    def __init__(self, rows: DataFrame, handler: BatchHandler, checkpoint: str):
        # Spark skips triggers with no new data. The rate source always emits a heartbeat row, which is filtered out.
        heartbeats = (
            rows.sparkSession.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        empty_stream = heartbeats.where("value < 0").select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in rows.schema]
        )
        super().__init__(rows.union(empty_stream), handler, checkpoint)

    def finish(self) -> None:
        """Process the remaining data once the stream has ended. The checkpoint cannot be resumed afterwards."""
        if not self._ended.exists():
            self.catch_up()
            self._ended.create_text("")
        self._handle(
            create_empty_df(self._spark, self._rows.schema),
            self._next_number(),
            is_last=True,
        )


def with_event_time(rows: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Add a watermarked ``event_time`` column, interpreting the wall-clock timestamps in ``time_col`` as UTC."""
    return rows.withColumn(
        "event_time", timestamp_micros(epoch_micros(time_col))
    ).withWatermark("event_time", delay)


class WatermarkedStreamJob(StreamJob):
    """A job that emits each event-time window once, complete and in order, regardless of micro-batch boundaries.

    Rows from :func:`with_event_time` are buffered in Spark's state store until the watermark passes their window
    of length ``period``. They are grouped by all columns, so exact duplicates are merged before the shuffle and
    a hot car or road key is spread across all partitions. Rows from the ``passing`` stream bypass the buffer.
    """

    def __init__(
        self,
        rows: DataFrame,
        period: str,
        handler: BatchHandler,
        checkpoint: str,
        passing: DataFrame | None = None,
    ):
        self._columns = [name for name in rows.columns if name != "event_time"]
        finalized = (
            rows.groupBy(window("event_time", period), *self._columns)
            .count()
            .select(*self._columns)
        )
        super().__init__(
            finalized if passing is None else finalized.unionByName(passing, True),
            handler,
            checkpoint,
        )

    def finish(self) -> None:
        """Process the remaining data once the stream has ended, and flush all open windows.

        Flushed windows are final, so the checkpoint cannot be resumed afterwards. Use
        :meth:`catch_up` if the stream is only paused.
        """
        if not self._ended.exists():
            # Skip the no-data batch for the final watermark, since all remaining state is flushed below.
            with _override_conf(self._spark, _NO_DATA_BATCHES_CONF, "false"):
                query = self._start(availableNow=True)
            query.awaitTermination()
            self._ended.create_text("")
        if batch_id := self._next_number():
            state = self._spark.read.format("statestore").load(self._checkpoint)
            buffered = state.select(*[f"key.{name}" for name in self._columns])
            self._handle(
                create_empty_df(self._spark, self._rows.schema).unionByName(
                    buffered, True
                ),
                batch_id,
                is_last=True,
            )


class BufferedStreamJob(StreamJob):
    """A job that emits each window over ``time_col`` once, complete and in order, buffering only open windows.

    A window of length ``period`` closes once a row ``delay`` past its end arrives; both are in microseconds. Closed
    windows go directly to the handler, duplicates included, while open ones are buffered in a table in the checkpoint.
    This makes processing a backlog much cheaper than in :class:`WatermarkedStreamJob`, which routes every row through
    the state store. Both jobs drop late rows whose window has already been emitted.
    """

    def __init__(
        self,
        rows: DataFrame,
        time_col: str,
        period: int,
        delay: int,
        handler: BatchHandler,
        checkpoint: str,
    ):
        super().__init__(rows, handler, checkpoint)
        self._micros = epoch_micros(time_col)
        self._period = period
        self._delay = delay
        self._waiting = BatchStateTable(
            f"{checkpoint}/waiting", ", ".join(map(" ".join, rows.dtypes))
        )

    def finish(self) -> None:
        """Drain a stream that has ended and flush all open windows. The checkpoint cannot be resumed afterwards."""
        if not self._ended.exists():
            self.catch_up()
            self._ended.create_text("")
        if batch_id := self._next_number():
            buffered = self._waiting.read(self._spark, batch_id)
            with scratch_scope():
                self._handler(
                    MicroBatch(batch_id, buffered, buffered.isEmpty(), is_last=True)
                )

    def _open_from(self, max_micros: int) -> int:
        return (max_micros - self._delay) // self._period * self._period

    def _handle(self, rows: DataFrame, batch_id: int, is_last: bool = False) -> None:
        now = utc_now() if self._is_live else None
        buffered = self._waiting.read(rows.sparkSession, batch_id)
        # The buffer always contains the row with the latest event time seen so far.
        if (max_micros := buffered.agg(F.max(self._micros)).first()[0]) is not None:
            rows = rows.where(self._micros >= self._open_from(max_micros))
        with scratch_scope():
            staged = materialize(
                rows.unionByName(buffered),
                oldest=F.min(self._micros),
                newest=F.max(self._micros),
            )
            if not staged.rows:
                return
            batch_df = self._spark.read.schema(rows.schema).parquet(staged.folder.path)
            cutoff_micros = self._open_from(staged.metrics["newest"])
            if staged.metrics["oldest"] < cutoff_micros:
                self._handler(
                    MicroBatch(
                        batch_id,
                        batch_df.where(self._micros < cutoff_micros),
                        False,
                        is_last,
                        now,
                    )
                )
            self._waiting.write(batch_df.where(self._micros >= cutoff_micros), batch_id)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _CONF_LOCK:
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table partitioned by micro-batch. A retried batch overwrites its own partition."""

    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        column_names = [column.split()[0] for column in self.schema.split(", ")]
        rows.select(*column_names).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def write_any(self, rows: DataFrame, batch_id: int) -> None:
        """Call :meth:`write` only if ``rows`` is non-empty, to avoid creating an empty partition."""
        if not rows.isEmpty():
            self.write(rows, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return ParquetTable(self.path).read(spark, self.schema).drop("micro_batch")

    def read_latest(self, spark: SparkSession, before_batch_id: int) -> DataFrame:
        """Read the latest batch written before ``before_batch_id``."""
        candidate_paths = (
            self._folder(batch_id) for batch_id in reversed(range(before_batch_id))
        )
        latest_path = next(
            (path for path in candidate_paths if HadoopPath(spark, path).exists()),
            self._folder(-1),
        )
        return ParquetTable(latest_path).read(spark, self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/micro_batch={batch_id}"
