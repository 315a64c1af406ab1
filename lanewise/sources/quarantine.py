"""Quarantine rows that a job cannot process, for later inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from lanewise.plans.workspace import materialize


def quarantine(df: DataFrame, folder: str) -> int:
    """Write the rows to a subfolder named after their checksum, and return the row count.

    Idempotent: rerunning a job on the same input overwrites the same subfolder instead of adding duplicates.
    Nothing is written if there are no rows.
    """
    checksum = F.sum(xxhash64(struct("*")).cast("decimal(38, 0)")).cast("string")
    materialized = materialize(df, checksum=checksum)
    if materialized.rows:
        materialized.frame.write.parquet(
            f"{folder}/content=c{int(materialized.metrics['checksum']) % 2**64:016x}",
            mode="overwrite",
        )
    materialized.discard()
    return materialized.rows
