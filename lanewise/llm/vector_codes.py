"""Product quantisation of embeddings, with a grid cache to speed up nearest-centroid search.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
subspace's codebook (Jégou et al., 2011). Subvectors are bucketed into the cells of a coarse grid. A centroid is pruned
if its *minimum* distance to a cell's bounding box exceeds another centroid's *maximum* distance, since it cannot be
nearest to any point in that cell. The remaining candidates are cached per cell, and only they need exact distances.

Integer arithmetic makes the result independent of partitioning and summation order. Each training iteration is a
single scan that shuffles one codebook-sized set of partial sums per task; the vectors are never shuffled.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    greatest,
    size,
    when,
)

from lanewise.llm.corpus import run_start_mask, with_struct_fields
from lanewise.llm.vectors import as_matrix, split_batches, is_finite, most_common_length
from lanewise.sources.storage import HadoopPath

SCALE = 256
CELL_CACHE_SIZE = 1 << 15
_VECTORS_AT_ONCE, _BOX_VALUES = 4096, 1 << 20


class NearestCentroidCache:
    """Nearest-centroid search for one codebook. The candidate cache is cleared once it exceeds ``capacity`` cells."""

    def __init__(self, entries: np.ndarray, capacity: int = CELL_CACHE_SIZE):
        self._entries, self._capacity = entries, capacity
        # A cell width of about half the centroid spacing gives few candidates per cell and a high cache hit rate.
        spacing = (
            4 * entries.std(axis=0).mean() / len(entries) ** (1 / entries.shape[1])
        )
        self._shift = int(math.log2(max(spacing / 2, 1)))
        self._candidates: dict[bytes, bytes] = {}
        self.boxes_examined = self.distances_measured = 0

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and squared distance. Ties go to the lowest index."""
        row_idx, centroid_idx = self._candidates_of(parts >> self._shift).nonzero()
        residuals = parts[row_idx] - self._entries[centroid_idx]
        distances = np.einsum("ij,ij->i", residuals, residuals)
        self.distances_measured += len(distances)
        min_distances = np.minimum.reduceat(
            distances, run_start_mask(row_idx).nonzero()[0]
        )
        nearest_idx = (distances == min_distances[row_idx]).nonzero()[0]
        return (
            centroid_idx[nearest_idx[run_start_mask(row_idx[nearest_idx])]],
            min_distances,
        )

    def _candidates_of(self, cells: np.ndarray) -> np.ndarray:
        """Return a candidate centroid mask per cell. Cache keys are the full cell coordinates, so cannot collide."""
        keys = _row_bytes(cells)
        if len(self._candidates) > self._capacity:
            self._candidates.clear()
        misses = list(set(keys).difference(self._candidates))
        batch_size = max(1, _BOX_VALUES // self._entries.size)
        for start in range(0, len(misses), batch_size):
            batch_keys = misses[start : start + batch_size]
            batch_cells = np.frombuffer(b"".join(batch_keys), cells.dtype).reshape(
                len(batch_keys), -1
            )
            self._candidates.update(
                zip(
                    batch_keys,
                    _row_bytes(np.packbits(self._undominated(batch_cells), axis=1)),
                )
            )
        packed_masks = np.frombuffer(
            b"".join(map(self._candidates.__getitem__, keys)), np.uint8
        )
        return np.unpackbits(packed_masks.reshape(len(keys), -1), axis=1).view(bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask per cell of the centroids that cannot be pruned by their distance bounds.

        Both bounds are sums over the axes. Each axis has few distinct cell coordinates, so each is computed only once.
        """
        self.boxes_examined += len(cells)
        bounds = np.zeros((len(cells), 2, len(self._entries)), np.int64)
        for cell_coords, centroid_coords in zip(cells.T, self._entries.T):
            unique_coords, inverse_idx = np.unique(cell_coords, return_inverse=True)
            above_low = centroid_coords - (unique_coords << self._shift)[:, None]
            below_high = (1 << self._shift) - 1 - above_low
            near = np.minimum(np.minimum(above_low, below_high), 0)
            far = np.maximum(above_low, below_high)
            bounds += np.stack([near * near, far * far], axis=1).take(
                inverse_idx, axis=0
            )
        return bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)


def _row_bytes(matrix: np.ndarray) -> list[bytes]:
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
        .tolist()
    )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of ``1 / scale``. ``entries`` is indexed by subspace, centroid and component."""

    entries: np.ndarray
    scale: int = SCALE

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the digest of the comma-separated decimal components, which links stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new JSON file. Never overwrites, since existing codes cannot be decoded without their codebooks."""
        content = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        HadoopPath(spark, path).create_text(
            json.dumps({**content, "sha256": self.sha256()})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by :meth:`save` and verify their digest."""
        content = json.loads(HadoopPath(spark, path).read_text())
        books = cls(
            np.array(content["entries"], np.int64).reshape(content["shape"]),
            content["scale"],
        )
        if books.sha256() != content["sha256"]:
            raise ValueError(f"the codebooks in {path} do not match their digest")
        return books

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale vectors to integers and split them into subvectors, indexed by subspace, vector and component."""
        scaled = np.floor(as_matrix(vectors, self.length) * self.scale).astype(np.int64)
        return scaled.reshape(
            len(scaled), len(self.entries), self.entries.shape[2]
        ).swapaxes(0, 1)


def _is_encodable(vector: Column, length: int, scale: int) -> Column:
    """Check that a vector has the given length and is small enough that squared distances cannot overflow int64."""
    max_magnitude = (math.isqrt((1 << 61) // max(length, 1)) - 1) / scale
    return (size(vector) == length) & (
        greatest(array_max(vector), -array_min(vector)) < max_magnitude
    )


def _partial_centroid_sums(
    batches: Iterator[pa.RecordBatch], books: Codebooks
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's sum and count of assigned subvectors for each centroid component."""
    caches = [NearestCentroidCache(centroids) for centroids in books.entries]
    totals = np.zeros_like(books.entries)
    counts = np.zeros_like(books.entries)
    for batch in split_batches(batches, _VECTORS_AT_ONCE):
        for cache, subvectors, total, count in zip(
            caches, books.cut(batch.column(0)), totals, counts
        ):
            assignments = cache.nearest(subvectors)[0]
            np.add.at(total, assignments, subvectors)
            count += np.bincount(assignments, minlength=len(count))[:, None]
    used = counts.ravel().nonzero()[0]
    yield pa.record_batch(
        {
            "component": used,
            "total": totals.ravel()[used],
            "members": counts.ravel()[used],
        }
    )


def _update_codebooks(vectors: DataFrame, books: Codebooks) -> Codebooks:
    sums = vectors.mapInArrow(
        partial(_partial_centroid_sums, books=books),
        "component long, total long, members long",
    )
    merged = sums.groupBy("component").agg(
        F.sum(col("total").cast("decimal(38, 0)")), F.sum("members")
    )
    centroids = books.entries.copy()
    for component, total, count in merged.collect():
        centroids.flat[component] = int(total) // count
    return replace(books, entries=centroids)


def fit(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    num_iter: int = 2,
    scale: int = SCALE,
) -> Codebooks:
    """Train k-means codebooks on all ``vec_id`` and ``embedding`` rows, scaling components to ``floor(scale * x)``.

    Centroids are initialised from the first ``entries`` vectors by id (nulls last, ties broken by vector), or from
    all vectors if there are fewer. Each iteration updates a centroid to the floored mean of its assigned subvectors;
    centroids with no assignments are unchanged. Rows are not deduplicated. The vector length is the most common one
    divisible by ``parts``, and vectors that :func:`encode` cannot encode are excluded. If there are no valid vectors,
    the codebooks are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError(
            "a code has one byte per part, so a codebook has 1 to 256 entries"
        )
    vector = col("embedding")
    finite_df = embeddings.select("vec_id", vector).where(is_finite(vector))
    length = (
        most_common_length(
            finite_df.where((size(vector) > 0) & (size(vector) % parts == 0)), vector
        )
        or 0
    )
    valid_df = finite_df.where(_is_encodable(vector, length, scale))
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), vector)
        .limit(entries)
        .toArrow()["embedding"]
    )
    books = Codebooks(
        np.zeros((parts, 0, length // parts if len(seeds) else 0), np.int64), scale
    )
    if len(seeds):
        books = replace(books, entries=np.ascontiguousarray(books.cut(seeds)))
        for _ in range(num_iter):
            books = _update_codebooks(valid_df.select(vector), books)
    return books


def encode(embeddings: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``code`` (a one-byte nearest centroid index per subvector) and ``error`` (the sum of squared distances).

    Rows are dropped if the vector is null or has a null or non-finite component. Code and error are null if the
    vector is empty, does not match the codebooks' length, or is large enough that the error could overflow. Rows are
    encoded independently, so duplicates and null ids are allowed, and empty input gives empty output. Existing
    ``code`` and ``error`` columns are overwritten; other columns pass through.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        caches = [
            NearestCentroidCache(centroids)
            for centroids in books.entries
            if centroids.size
        ]
        for vectors in batches:
            valid_idx = np.flatnonzero(vectors.is_valid())
            codes = np.zeros((len(vectors), len(books.entries)), np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            for start in range(0, len(valid_idx), _VECTORS_AT_ONCE):
                row_idx = valid_idx[start : start + _VECTORS_AT_ONCE]
                for subspace, (cache, subvectors) in enumerate(
                    zip(caches, books.cut(vectors.take(row_idx)))
                ):
                    codes[row_idx, subspace], distances = cache.nearest(subvectors)
                    errors[row_idx] += distances
            fields = [pa.array(_row_bytes(codes), pa.binary()), pa.array(errors)]
            yield pa.StructArray.from_arrays(
                fields, ["code", "error"], mask=vectors.is_null()
            )

    vector = col("embedding")
    encode_udf = arrow_udf(
        encode_batches, "code binary, error long"
    ).asNondeterministic()
    encoded = encode_udf(when(_is_encodable(vector, books.length, books.scale), vector))
    return with_struct_fields(
        embeddings.where(is_finite(vector)), encoded, ["code", "error"]
    )


def decode(code: Column, books: Codebooks) -> Column:
    """Reconstruct the approximate vector from its code, in the original units. Null codes decode to null."""

    def decode_batch(codes: pa.Array) -> pa.Array:
        num_subspaces = len(books.entries)
        centroid_idx = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, num_subspaces)
        values = (
            books.entries[np.arange(num_subspaces), centroid_idx].ravel() + 0.5
        ) / books.scale
        offsets = np.append(0, np.cumsum(codes.is_valid())) * books.length
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values, mask=codes.is_null()
        )

    return arrow_udf(decode_batch, "array<double>")(code)
