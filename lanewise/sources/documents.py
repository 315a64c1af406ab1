"""Read folders of input files as DataFrames with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, ltrim

from lanewise.functions.clock import from_epoch_micros
from lanewise.functions.parsing import BYTE_ORDER_MARK

BYTES_PER_TRIGGER = 1 << 30


def read_documents(
    spark: SparkSession, folder: str, text_column: str, streaming: bool = False
) -> DataFrame:
    """Read the ``file_name``, ``delivered_at`` (UTC modification time) and text of each file in a folder.

    In streaming mode each file is read once, so files must be fully written before they are moved into the folder.
    A backlog is processed in micro-batches of ``BYTES_PER_TRIGGER``.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
        if streaming
        else spark.read
    )
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        expr("url_decode(replace(_metadata.file_name, '+', '%2B'))").alias("file_name"),
        from_epoch_micros("unix_micros(_metadata.file_modification_time)").alias(
            "delivered_at"
        ),
        ltrim("value", lit(BYTE_ORDER_MARK)).alias(text_column),
    )
