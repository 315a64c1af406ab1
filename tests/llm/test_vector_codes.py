"""Test product quantization against a brute-force nearest-centroid search, using synthetic vectors."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lanewise.llm import queries, vector_codes
from lanewise.llm.corpus import TABLES
from tests.llm.support import stored_rows
from tests.support import assert_rows, data_folder


def brute_force_codes(rows: list[tuple]) -> list[tuple]:
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    subvectors = np.array(
        [[math.floor(256 * x) for x in row[1]] for row in valid_rows]
    ).reshape(len(valid_rows), 16, -1)
    codebooks = subvectors[:64].swapaxes(0, 1).copy()
    for is_training in (True, True, False):
        distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid in np.ndindex(*codebooks.shape[:2]):
            if is_training and len(
                members := subvectors[codes[:, subspace] == centroid, subspace]
            ):
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    errors = distances.min(axis=2).sum(axis=1).tolist()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.flat).encode()
    ).hexdigest()
    return [
        (row[0], bytes(code.tolist()).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    ]


def run_compressed_vectors(spark, data_dir, rows):
    spark.createDataFrame(rows, TABLES["embeddings"]).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return queries.compressed_vectors(spark, str(data_dir))


def test_stored_embedding_codes_match_brute_force(spark):
    rows = [tuple(row.values()) for row in stored_rows("embeddings")]
    assert_rows(
        queries.compressed_vectors(spark, data_folder("sf0.001")),
        brute_force_codes(rows),
    )


@pytest.mark.parametrize("count", [5, 300])
def test_handles_ties_duplicates_null_labels_and_invalid_vectors(
    shuffling_spark, tmp_path, count
):
    coarse_vectors = np.random.default_rng(count).integers(-3, 3, (count, 32)) / 512
    rows = [
        (n - 3, vector.tolist(), n % 3 or None)
        for n, vector in enumerate(coarse_vectors)
    ]
    rows += [
        rows[1],
        *((1000 + n, rows[0][1], 7) for n in range(count // 2)),
        (-9, None, 1),
    ]
    rows += [
        (-20 - n, [invalid, *[0.0] * 31], 1)
        for n, invalid in enumerate((None, math.nan, math.inf, -math.inf))
    ]
    assert_rows(
        run_compressed_vectors(shuffling_spark, tmp_path, rows), brute_force_codes(rows)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_compressed_vectors(spark, tmp_path, []).count() == 0


def test_invalid_vectors_get_null_codes_and_other_columns_pass_through(spark):
    rows = [
        (1, [0.5, -1.0]),
        (None, [2.0, 0.25]),
        (3, []),
        (4, [1.0, 2.0, 3.0]),
        (5, [1e30, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumns({"code": lit("in the way"), "_described": lit("mine")})
    codebooks = vector_codes.fit(df, parts=2)
    encoded_df = vector_codes.encode(df, codebooks).withColumn(
        "decoded", vector_codes.decode(col("code"), codebooks)
    )
    half_step = 1 / 512
    assert_rows(
        encoded_df.select("vec_id", "code", "error", "decoded", "_described"),
        [
            (1, b"\0\0", 0, [0.5 + half_step, -1 + half_step], "mine"),
            (None, b"\1\1", 0, [2 + half_step, 0.25 + half_step], "mine"),
            *((vec_id, None, None, None, "mine") for vec_id in (3, 4, 5)),
        ],
    )


@pytest.mark.parametrize("capacity", [1, vector_codes.CELL_CACHE_SIZE])
def test_centroid_cache_prunes_distance_computations_and_reuses_cells(capacity):
    rng = np.random.default_rng(0)
    centroids, subvectors = (
        rng.normal(0, 32, (count, 4)).astype(np.int64) for count in (64, 4000)
    )
    cache = vector_codes.NearestCentroidCache(centroids, capacity)
    distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    examined_counts = []
    for _ in range(2):
        codes, min_distances = cache.nearest(subvectors)
        assert (codes == distances.argmin(axis=1)).all() and (
            min_distances == distances.min(axis=1)
        ).all()
        examined_counts.append(cache.boxes_examined)
    assert cache.distances_measured < 2 * distances.size / 3
    assert examined_counts[1] == examined_counts[0] * (2 if capacity == 1 else 1)


@pytest.mark.parametrize("shape", [(2, 3, 4), (16, 0, 0)])
def test_codebooks_round_trip_and_reject_overwrite_or_digest_mismatch(
    spark, tmp_path, shape
):
    codebooks = vector_codes.Codebooks(
        np.random.default_rng(0).integers(-(2**40), 2**40, shape), scale=100
    )
    codebooks.save(spark, f"{tmp_path}/books.json")
    loaded = vector_codes.Codebooks.load(spark, f"{tmp_path}/books.json")
    assert loaded.scale == 100 and np.array_equal(loaded.entries, codebooks.entries)
    with pytest.raises(FileExistsError):
        codebooks.save(spark, f"{tmp_path}/books.json")
    (tmp_path / "edited.json").write_text(
        (tmp_path / "books.json").read_text().replace(codebooks.sha256(), "0" * 64)
    )
    with pytest.raises(ValueError, match="digest"):
        vector_codes.Codebooks.load(spark, f"{tmp_path}/edited.json")
