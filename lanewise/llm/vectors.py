"""Helpers for validating embeddings and converting them from Arrow to NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, forall, lit, size


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and contains no null, NaN or infinity. Spark orders NaN above infinity."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def most_common_length(df: DataFrame, vector: Column) -> int | None:
    """Return the most common vector length, preferring the larger on ties, or None if there are no rows."""
    length_counts = df.groupBy(size(vector).alias("length")).count()
    mode_row = length_counts.orderBy(desc("count"), desc("length")).first()
    return mode_row["length"] if mode_row else None


def as_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list, skipping null lists."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, length)
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
