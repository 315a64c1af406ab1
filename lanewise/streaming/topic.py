"""Streaming jobs on the raw ping topic: the archive and the latest position table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, to_date

from lanewise.functions.geo import located
from lanewise.functions.messages import OK, decode_messages
from lanewise.operators.nearest import (
    SegmentIndex,
    StoredSegmentIndex,
    ensure_stored_index,
)
from lanewise.operators.ranking import first_per_group
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.sources.changelog import ChangeLog
from lanewise.sources.tables import ParquetTable
from lanewise.streaming.jobs import MicroBatch, StreamJob
from lanewise.streaming.pings import CLOCK_TOLERANCE

IS_VALID = f"status = '{OK}'"
ARCHIVE_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, status string, car_id bigint, ts timestamp_ntz, "
    "lat string, lon string, speed double, arrival_date date"
)


def decode_for_storage(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping the raw payload only for invalid ones so that they can be inspected."""
    return decode_messages(messages).withColumn(
        "payload", expr(f"if({IS_VALID}, NULL, payload)")
    )


class TopicArchive:
    """Stores valid pings in ``archive`` and all other messages in ``quarantine``, both partitioned by arrival date."""

    def __init__(self, folder: str):
        partition_columns = ("arrival_date", "micro_batch")
        self._archive = ParquetTable(f"{folder}/archive", partition_columns)
        self._quarantine = ParquetTable(f"{folder}/quarantine", partition_columns)

    def job(self, messages: DataFrame, checkpoint: str) -> StreamJob:
        return StreamJob(
            decode_for_storage(messages).withColumn(
                "arrival_date", to_date("received_at")
            ),
            self._store,
            checkpoint,
        )

    def read_archive(self, spark: SparkSession) -> DataFrame:
        return self._archive.read(spark, ARCHIVE_SCHEMA).drop("micro_batch")

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self._quarantine.read(spark, f"payload string, {ARCHIVE_SCHEMA}").drop(
            "micro_batch"
        )

    def _store(self, batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn("micro_batch", lit(batch.number))
        jobs = [
            lambda: self._archive.replace_partitions(
                batch_df.where(IS_VALID).drop("payload")
            ),
            lambda: self._quarantine.replace_partitions(
                batch_df.where(f"NOT {IS_VALID}")
            ),
        ]
        run_concurrently(batch_df.sparkSession, jobs)


class LatestPositionTable:
    """A table with each car's latest position and road. A late message never overwrites a newer one."""

    SCHEMA = "car_id bigint, ts timestamp_ntz, lat double, lon double, speed double, road_id bigint, road_name string"

    def __init__(self, spark: SparkSession, path: str):
        self._table = ChangeLog(spark, path, self._latest)

    def job(
        self,
        messages: DataFrame,
        segments: DataFrame | StoredSegmentIndex,
        checkpoint: str,
    ) -> StreamJob:
        """Build the streaming job, skipping invalid messages and future timestamps that would block a car's updates."""
        valid_messages = decode_messages(messages).where(
            f"car_id IS NOT NULL AND ts <= received_at + INTERVAL {CLOCK_TOLERANCE}"
        )
        pings = located(valid_messages).select(
            "car_id", "ts", "message_id", "latitude", "longitude", "speed"
        )
        return StreamJob(
            pings, partial(self._update, ensure_stored_index(segments)), checkpoint
        )

    def read(self) -> DataFrame:
        return self._table.read(self.SCHEMA).drop("message_id")

    def _update(self, index: SegmentIndex, batch: MicroBatch) -> None:
        latest_pings = materialize(self._latest(batch.rows)).frame
        roads = index.nearest(
            latest_pings.select("car_id", "latitude", "longitude"), ["car_id"]
        ).select("car_id", "road_id", "road_name")
        changes = latest_pings.withColumnsRenamed(
            {"latitude": "lat", "longitude": "lon"}
        ).join(roads, "car_id", "left")
        self._table.append(changes, batch.number)

    @staticmethod
    def _latest(pings: DataFrame) -> DataFrame:
        return first_per_group(pings, ["car_id"], ["ts DESC", "message_id DESC"])
