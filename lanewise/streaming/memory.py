"""State persisted between micro-batches, using a fixed number of files regardless of how long the job runs.

Spark retries only the latest micro-batch after a failure, so double buffering is sufficient: each batch reads
from one slot and writes to the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources.storage import DoubleBufferedJsonStore
from lanewise.sources.tables import ParquetTable, create_empty_df


class BatchMetadataStore:
    """Stores a small JSON metadata record for the last completed micro-batch."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._register = DoubleBufferedJsonStore(spark, f"{checkpoint}/notes")

    def read(self, batch_id: int) -> dict[str, Any] | None:
        """Return the stored metadata if it belongs to ``batch_id``, otherwise ``None``."""
        latest_batch_id, metadata = self._register.read() or (None, None)
        return metadata if latest_batch_id == batch_id else None

    def write(self, batch_id: int, metadata: dict[str, Any]) -> None:
        self._register.write([batch_id, metadata])


@dataclass(frozen=True)
class BatchStateTable:
    """A double-buffered state table. Each micro-batch reads the previous state and replaces it for the next batch."""

    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the latest state written before ``batch_id``, even if that batch is being retried."""
        slot = self._slot_before(spark, batch_id)
        return (
            create_empty_df(spark, self.schema)
            if slot is None
            else self._table(slot).read(spark, self.schema)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        previous_slot = self._slot_before(df.sparkSession, batch_id)
        slot = 1 if previous_slot == 0 else 0
        self._table(slot).replace(df.select(self.columns))
        self._turn(df.sparkSession).write(
            {"batch": batch_id, "slot": slot, "previous": previous_slot}
        )

    def _slot_before(self, spark: SparkSession, batch_id: int) -> int | None:
        slot_pointer = self._turn(spark).read()
        return (
            slot_pointer
            and slot_pointer["slot" if slot_pointer["batch"] < batch_id else "previous"]
        )

    def _turn(self, spark: SparkSession) -> DoubleBufferedJsonStore:
        return DoubleBufferedJsonStore(spark, f"{self.path}/turn")

    def _table(self, slot: int) -> ParquetTable:
        return ParquetTable(f"{self.path}/slot-{slot}")
