"""Helpers for choosing partition counts and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def task_count(spark: SparkSession) -> int:
    """Return an explicit partition count that AQE cannot coalesce, capped at the default parallelism in local mode."""
    sc = spark.sparkContext
    num_partitions = shuffle_partitions(spark)
    return (
        min(num_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else num_partitions
    )


def rebalance_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to reduce the number of output files. AQE, if enabled, splits skewed partitions."""
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", *keys) if aqe_enabled else df.repartition(*keys)


def run_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the jobs concurrently, so that short ones share the cluster, and return their results in input order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers or max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(job)) for job in jobs
        ]
        return [future.result() for future in futures]
