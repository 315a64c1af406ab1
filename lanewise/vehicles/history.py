"""A single deduplicated history of all pings, from both storage and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, to_date

from lanewise.functions.geo import is_valid_position
from lanewise.functions.messages import decode_messages
from lanewise.operators.ranking import first_per_group
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.sources.quarantine import quarantine
from lanewise.sources.versioned import VersionedTable

STORED, TOPIC = "stored", "topic"
_FIRST_ARRIVAL_ORDER = ("received_at", f"source != '{STORED}'", "ping_id")


class PingHistory:
    """Stores the first arrival per car and timestamp, in a few files per event date. Invalid rows are quarantined.

    Merges are idempotent and order-independent, so pings may be merged late, incrementally or more than once.
    A run rewrites only the event dates of its pings, and commits atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, f"{path}/pings", "unix_date(ping_date)")
        self._quarantine = f"{path}/quarantine"

    def read(self) -> DataFrame:
        return self._table.read()

    def fold_pings(self, pings: DataFrame) -> None:
        """Merge decoded pings into the history."""
        self._fold(pings, STORED)

    def fold_messages(self, messages: DataFrame) -> None:
        """Decode raw topic messages and merge them into the history, using message ids as ping ids."""
        decoded = materialize(
            decode_messages(messages).withColumnRenamed("message_id", "ping_id")
        )
        self._fold(decoded.frame, TOPIC)
        decoded.discard()

    def _fold(self, pings: DataFrame, source: str) -> None:
        is_valid = isnotnull("car_id") & isnotnull("ts") & is_valid_position()
        valid_pings = pings.where(is_valid).select(
            "car_id",
            "ts",
            to_date("ts").alias("ping_date"),
            lit(source).alias("source"),
            "ping_id",
            "received_at",
            "lat",
            "lon",
            "speed",
        )
        jobs = [
            lambda: self._table.merge(valid_pings, self._first_arrivals),
            lambda: quarantine(pings.where(~is_valid), f"{self._quarantine}/{source}"),
        ]
        run_concurrently(pings.sparkSession, jobs)

    @staticmethod
    def _first_arrivals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return first_per_group(
            stored.unionByName(incoming), ["car_id", "ts"], _FIRST_ARRIVAL_ORDER
        )
