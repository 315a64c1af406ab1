"""Replay a stored table as a stream, to run a streaming job on historical data."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.plans.workspace import scratch_folder
from lanewise.sources.storage import HadoopPath
from lanewise.sources.tables import read_table, table_path

MIN_BATCHES = 2
MIN_FILE_BYTES = 64 << 10
MAX_FILE_BYTES = 16 << 20


def replay_as_stream(
    df: DataFrame, order_by: Sequence[str], batches: int, files_per_batch: int = 1
) -> DataFrame:
    """Stream the rows unchanged, in micro-batches covering ascending, non-overlapping ranges of ``order_by``.

    The rows are range-partitioned and written to a scratch folder. Spark's file source processes files by
    modification time, so the modification times are set in partition order.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.repartitionByRange(batches * files_per_batch, *order_by).write.parquet(
        folder.path, mode="append"
    )
    now = int(time.time())
    file_names = sorted(folder.names(), key=lambda name: int(name.split("-")[1]))
    for index, name in enumerate(file_names):
        folder.child(name).set_modified((now - len(file_names) + index) * 1000)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder.path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Replay an input table in micro-batches of at most one moderately sized file per core."""
    size_bytes = HadoopPath(spark, table_path(data_dir, name)).size()
    cores = spark.sparkContext.defaultParallelism
    batches = max(MIN_BATCHES, math.ceil(size_bytes / (cores * MAX_FILE_BYTES)))
    files_per_batch = max(1, min(cores, size_bytes // (batches * MIN_FILE_BYTES)))
    return replay_as_stream(
        read_table(spark, data_dir, name), order_by, batches, files_per_batch
    )
