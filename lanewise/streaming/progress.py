"""Progress monitoring for streaming jobs: the duration and lag of each micro-batch."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    lit,
    median,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from lanewise.functions.clock import (
    HOUR,
    SECOND,
    epoch_micros,
    floor_time,
    from_epoch_micros,
    datetime_to_micros,
)
from lanewise.sources.storage import HadoopPath
from lanewise.sources.tables import create_empty_df

# Log files are rotated. With a ten-second trigger, they retain one week of history.
BATCHES_PER_FILE, FILES = 360, 168
_LOG_ENTRY_SCHEMA = "micro_batch bigint, started bigint, took bigint, trigger bigint, rows bigint, oldest bigint"
_INPUT_OBSERVATION_NAME = "lanewise_intake"


def _log_folder(spark: SparkSession, checkpoint: str) -> HadoopPath:
    return HadoopPath(spark, f"{checkpoint}/batch_log")


class BatchProgressListener(StreamingQueryListener):
    """Logs every micro-batch of the query started from :meth:`writer_for`, and unregisters when it terminates."""

    def __init__(self, spark: SparkSession, checkpoint: str, trigger_interval: str):
        self._name = f"lanewise-{uuid.uuid4().hex}"
        self._run_id = None
        self._streams = spark.streams
        self._folder = _log_folder(spark, checkpoint)
        epoch_plus_interval = lit(trigger_interval).cast("interval") + timestamp_micros(
            lit(0)
        )
        self._trigger = (
            spark.range(1).select(unix_micros(epoch_plus_interval)).first()[0]
        )

    def writer_for(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer whose query reports each micro-batch's row count and earliest arrival time."""
        arrival_micros = (
            epoch_micros("received_at")
            if "received_at" in df.columns
            else lit(None).cast("long")
        )
        observed_df = df.observe(
            _INPUT_OBSERVATION_NAME,
            count("*").alias("rows"),
            F.min(arrival_micros).alias("oldest"),
        )
        return observed_df.writeStream.queryName(self._name)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if (
            event.progress.runId == self._run_id
            and "addBatch" in event.progress.durationMs
        ):
            self._record(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)

    def _record(self, progress: StreamingQueryProgress) -> None:
        started_at = datetime.strptime(progress.timestamp, "%Y-%m-%dT%H:%M:%S.%f%z")
        entry = {
            "micro_batch": progress.batchId,
            "started": datetime_to_micros(started_at),
            "took": progress.batchDuration * 1000,
            "trigger": self._trigger,
            **(
                progress.observedMetrics[_INPUT_OBSERVATION_NAME].asDict()
                if _INPUT_OBSERVATION_NAME in progress.observedMetrics
                else {}
            ),
        }
        file_number = progress.batchId // BATCHES_PER_FILE
        log_file = self._folder.child(f"{file_number % FILES}.json")
        prev_batch_ids = range(file_number * BATCHES_PER_FILE, progress.batchId)
        log_file.write_text(
            json.dumps(
                [
                    *(
                        prev
                        for prev in log_file.read_json() or ()
                        if prev["micro_batch"] in prev_batch_ids
                    ),
                    entry,
                ]
            )
        )


def batch_log(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each recent live micro-batch with its duration, its lag, and whether it ``overran`` the trigger interval.

    ``lag_seconds`` is the time from the arrival of its oldest message until its outputs were written.
    """
    folder = _log_folder(spark, checkpoint)
    # Read on the driver: a Spark scan would fail on a file being rewritten. The log has at most 60,480 entries.
    entries = [
        entry
        for name in folder.names()
        for entry in folder.child(name).read_json() or ()
    ]
    return (
        spark.createDataFrame(entries, _LOG_ENTRY_SCHEMA)
        if entries
        else create_empty_df(spark, _LOG_ENTRY_SCHEMA)
    ).select(
        "micro_batch",
        from_epoch_micros("started").alias("started_at"),
        "rows",
        expr(f"took / {SECOND}D AS seconds"),
        expr("took > trigger AS overran"),
        expr(f"(started + took - oldest) / {SECOND}D AS lag_seconds"),
    )


def compute_hourly_health(log_df: DataFrame) -> DataFrame:
    """Aggregate the :func:`batch_log` by hour. Overruns with a growing lag mean that the job is falling behind."""
    return log_df.groupBy(floor_time("started_at", HOUR).alias("hour_start")).agg(
        count("*").alias("batches"),
        count_if("overran").alias("overruns"),
        F.sum("rows").alias("rows"),
        median("seconds").alias("median_seconds"),
        F.max("seconds").alias("longest_seconds"),
        F.max("lag_seconds").alias("worst_lag_seconds"),
    )
