"""Source and sink for ping messages, backed by a Kafka topic or a directory of text files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from lanewise.functions.clock import from_epoch_micros

PARTITION_BITS = 16
# Default rate limit per trigger, and the approximate size of a ping message in bytes.
MESSAGES_PER_TRIGGER = 2_000_000
MESSAGE_BYTES = 128


class Topic(Protocol):
    """Interface for a topic of unkeyed text messages."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of ``message_id``, ``received_at`` and ``payload``."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``payload`` of each row as a message."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. IDs are unique per topic and increase within each partition."""
    return records.select(
        expr(f"shiftleft(offset, {PARTITION_BITS}) + partition AS message_id"),
        from_epoch_micros("unix_micros(timestamp)").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector and broker-assigned timestamps (``LogAppendTime``).

    Each trigger reads at most ``intake`` messages, so a backlog is processed in batches the cluster can handle.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    intake: int = MESSAGES_PER_TRIGGER

    def reader_options(self) -> dict[str, str]:
        return {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.intake),
            **self.options,
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            **self.options,
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select(col("payload").alias("value")).write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by text files, one message per line. File modification time is used as the arrival time.

    Each trigger reads the oldest files, up to the size of about ``intake`` messages, and always at least one file.
    """

    path: str
    intake: int = MESSAGES_PER_TRIGGER

    def subscribe(self, spark: SparkSession) -> DataFrame:
        lines = spark.readStream.option(
            "maxBytesPerTrigger", self.intake * MESSAGE_BYTES
        ).text(self.path)
        # Lines have no offset that is stable across restarts, so identical lines in a file share a message ID.
        return lines.select(
            xxhash64("_metadata.file_path", "value").alias("message_id"),
            from_epoch_micros("unix_micros(_metadata.file_modification_time)").alias(
                "received_at"
            ),
            col("value").alias("payload"),
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select("payload").write.mode("append").text(self.path)
