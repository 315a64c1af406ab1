"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts the lineage, survives the loss of executors and tells us its true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lanewise.functions.parsing import quoted
from lanewise.sources.storage import ManagedFolder

# Scratch tables are read only once or twice by this process, so skip the _SUCCESS marker and dictionary encoding.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.enable.dictionary": "false",
}
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "lanewise_scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanewise-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/lanewise/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new folder that is deleted when the enclosing :func:`scratch_scope` exits, or else at process exit."""
    folder = ManagedFolder(spark, new_folder(spark, "scratch"))
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame with its row count, uncompressed size in bytes and any requested metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]
    folder: ManagedFolder

    def reshaped(self, frame: DataFrame, growth: float = 1) -> MaterializedResult:
        """Return a copy that wraps a derived ``frame``, known to be at most about ``growth`` times as large."""
        return replace(self, frame=frame, size=int(self.size * growth))

    def discard(self) -> None:
        """Free the storage early; ``frame`` cannot be used afterwards."""
        self.folder.discard()


def _size_sql(value_expr: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in bytes in Spark's uncompressed row format."""
    if isinstance(data_type, StructType):
        prefix = f"{value_expr}." if value_expr else ""
        return " + ".join(
            [
                "8",
                *(
                    _size_sql(prefix + quoted(field.name), field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size_expr = _size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value_expr}, 24L, (total, item) -> total + {element_size_expr}), 8)"
    return "8"


def materialize(frame: DataFrame, **metrics: Column) -> MaterializedResult:
    """Write ``frame`` to scratch storage, collecting its row count, size and ``metrics`` in the same pass."""
    spark = frame.sparkSession
    folder = scratch_folder(spark)
    observation = Observation()
    frame.observe(
        observation,
        expr("count(*) AS _rows"),
        expr(f"coalesce(sum({_size_sql('', frame.schema)}), 0) AS _size"),
        *[metric.alias(name) for name, metric in metrics.items()],
    ).write.options(**_WRITE_OPTIONS).parquet(folder.path, mode="append")
    observed = dict(observation.get)
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    return MaterializedResult(
        materialized_df, observed.pop("_rows"), observed.pop("_size"), observed, folder
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized inside the block on exit. Every micro-batch needs this cleanup."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()
