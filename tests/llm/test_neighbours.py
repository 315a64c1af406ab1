"""Test the posting-list search against brute force, using synthetic vectors."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from lanewise.llm import queries
from lanewise.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalize
from lanewise.llm.neighbours import (
    IndexConfig,
    PostingIndex,
    _top_k_pairs,
    _lists_to_refit,
    build_index,
)
from tests.llm.support import stored_rows
from tests.support import data_folder, sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        scores = reduce(add, (matrix * vectors[query_id]).T).tolist()
        top_k = sorted(
            (-score, neighbour_id)
            for neighbour_id, score in zip(vectors, scores)
            if neighbour_id != query_id
        )[:k]
        rows += [
            (query_id, rank, neighbour_id, -score)
            for rank, (score, neighbour_id) in enumerate(top_k, 1)
        ]
    return rows


def check_and_compute_recall(
    results: list[tuple], vectors: dict[int, list], k: int = 20
) -> float:
    """Assert that every query has ``k`` rows, in order and with exact scores, and return recall@k."""
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    ground_truth = {
        (row[0], row[2]): row
        for row in brute_force_neighbours(vectors, query_ids, len(vectors))
    }
    assert [row[:2] for row in sorted(results)] == [
        (query_id, rank + 1) for query_id in sorted(query_ids) for rank in range(k)
    ]
    exact_rows = [
        ground_truth[query_id, neighbour_id]
        for query_id, _, neighbour_id, _ in sorted(results)
    ]
    assert exact_rows == sorted(set(exact_rows)) and [row[3] for row in exact_rows] == [
        row[3] for row in sorted(results)
    ]
    return sum(row[1] <= k for row in exact_rows) / len(exact_rows)


def make_clustered_vectors(count: int, length: int = 16) -> np.ndarray:
    """Generate vectors in clusters with heavily skewed sizes."""
    rng = np.random.default_rng(1)
    return rng.normal(size=(30, length))[rng.zipf(1.5, count) % 30] + rng.normal(
        0, 0.3, (count, length)
    )


def test_recall_on_stored_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored_rows("embeddings", "sf0.1")
    }
    assert (
        check_and_compute_recall(
            sorted_rows(queries.nearest_vectors(spark, data_folder("sf0.1"))), vectors
        )
        >= 0.9
    )


def test_recall_with_varying_norms_many_duplicates_and_split_lists(shuffling_spark):
    matrix = make_clustered_vectors(2400) * np.random.default_rng(2).uniform(
        0.5, 2, (2400, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = shuffling_spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_index(vectors_df, layout=IndexConfig(list_size=25, page=30, block=20))
    query_df = vectors_df.where("vec_id % 20 = 0")
    result_df = index.search(query_df)
    recall = check_and_compute_recall(sorted_rows(result_df), vectors)
    assert recall >= 0.9 and index.measure_recall(query_df, result_df) == pytest.approx(
        recall
    )
    assert index.vectors.selectExpr(
        "count(*)", "min(size(lists))", "max(size(lists))"
    ).first() == (1621, 1, 4)


def test_search_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    vectors = {
        vec_id: [math.cos(vec_id), math.sin(vec_id)] for vec_id in range(-2, 9)
    } | {20: [1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 40),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(0) for name in ("lists", "score", "rank")}
    )
    result_df = build_index(vectors_df, layout=IndexConfig(list_size=2)).search(
        vectors_df, ratio=1.0
    )
    assert sorted(sorted_rows(result_df)) == sorted(
        brute_force_neighbours(vectors, list(vectors), 20)
    )


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    single_row_df = spark.createDataFrame([(1, [1.0, 2.0])], SCHEMA)
    assert build_index(single_row_df.limit(0)).search(single_row_df).count() == 0
    index = build_index(single_row_df)
    assert (
        index.search(single_row_df).count()
        == index.search(single_row_df.limit(0)).count()
        == 0
    )


def test_lists_are_balanced_and_graph_finds_centroids_within_ratio():
    points = l2_normalize(make_clustered_vectors(8000))
    centroids = fit_balanced_centroids(points, 200)
    distances = np.sqrt(np.maximum(2 - 2 * points @ centroids.T, 0))
    assert np.bincount(distances.argmin(axis=1)).max() <= 2.5 * len(points) / len(
        centroids
    )
    actual_pairs = set(
        zip(*CentroidGraph.over(centroids, 16).within(points[:500], 1.3, 8)[:2])
    )
    expected_pairs = set(
        zip(
            *(
                distances[:500] <= 1.3 * distances[:500].min(axis=1, keepdims=True)
            ).nonzero()
        )
    )
    assert (
        len(actual_pairs & expected_pairs) >= 0.97 * len(expected_pairs)
        and len(actual_pairs) < 500 * len(centroids) / 5
    )


@pytest.mark.parametrize("scale", [1e-100, 1.0, 1e100])
@pytest.mark.parametrize("spread", [1e-12, 1e-7, 1.0])
def test_float32_scoring_keeps_neighbours_distinguishable_only_in_float64(
    scale, spread
):
    rng = np.random.default_rng(4)
    matrix = scale * (rng.normal(size=48) + spread * rng.normal(size=(300, 48)))
    matrix[7] *= 1e45
    vectors = dict(enumerate(matrix.tolist()))
    query_ids = list(range(12))
    table = pa.table({"vec_id": list(vectors), "embedding": matrix.tolist()})
    expected = brute_force_neighbours(vectors, query_ids, 5)
    min_scores = pa.array(
        [
            score if query_id % 2 else None
            for query_id, rank, _, score in expected
            if rank == 5
        ]
    )
    actual = _top_k_pairs(
        table.take(query_ids).append_column("floor", min_scores), table, 48, 5
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (row[0], *row[2:]) for row in expected
    ]


def test_saved_index_round_trips_and_is_never_overwritten(spark, tmp_path):
    vectors_df = spark.createDataFrame(
        list(enumerate(make_clustered_vectors(200).tolist())), SCHEMA
    )
    index = build_index(vectors_df, k=3, layout=IndexConfig(list_size=50))
    query_df = vectors_df.where("vec_id % 20 = 0")
    index.save(f"{tmp_path}/index")
    loaded = PostingIndex.load(spark, f"{tmp_path}/index")
    assert loaded.router.value.layout == index.router.value.layout
    assert sorted_rows(loaded.search(query_df, 1.1)) == sorted_rows(
        index.search(query_df, 1.1)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(f"{tmp_path}/index")
    build_index(vectors_df.limit(0)).save(f"{tmp_path}/empty")
    assert PostingIndex.load(spark, f"{tmp_path}/empty").search(query_df).count() == 0


def test_index_accepts_out_of_distribution_vectors_and_splits_oversized_lists(spark):
    rng = np.random.default_rng(5)
    initial_vectors = rng.normal(size=(400, 8))
    new_vectors = np.eye(8)[0] * 6 + rng.normal(size=(600, 8))
    vectors = dict(enumerate(np.vstack([initial_vectors, new_vectors]).tolist()))
    vectors_df = spark.createDataFrame(
        [*vectors.items(), (1001, None), (1002, [1.0]), (None, [1.0] * 8)], SCHEMA
    )
    initial_index = build_index(
        vectors_df.where("vec_id < 400"), layout=IndexConfig(list_size=40)
    )
    extended = initial_index.extended(vectors_df)
    balanced = extended.rebalanced()
    sizes = extended.list_sizes()
    assert sizes.sum() == balanced.list_sizes().sum() == len(vectors)
    assert sizes.max() > 200 and balanced.list_sizes().max() <= 100
    unchanged_lists, (old_centroids, new_centroids) = np.flatnonzero(sizes <= 80), (
        index.router.value.graph.centroids for index in (extended, balanced)
    )
    assert (
        len(unchanged_lists)
        and (old_centroids[unchanged_lists] == new_centroids[unchanged_lists]).all()
    )
    assert (
        check_and_compute_recall(
            sorted_rows(balanced.search(vectors_df.where("vec_id % 20 = 0"))), vectors
        )
        >= 0.9
    )
    assert balanced.extended(vectors_df) is balanced


def test_empty_index_can_be_rebalanced_and_extended(spark):
    vectors_df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], SCHEMA)
    empty_index = build_index(vectors_df.limit(0)).rebalanced()
    assert empty_index.list_sizes().tolist() == [] and empty_index.extended(
        vectors_df
    ).rebalanced().list_sizes().tolist() == [2]


def test_smallest_lists_are_refitted_only_at_list_count_limit():
    sizes = np.array([100, 0, 900, 5, 95, 100])
    assert _lists_to_refit(sizes, list_size=100, most_lists=99) == ([2], 9)
    assert _lists_to_refit(sizes, list_size=100, most_lists=6) == ([2, 1, 3, 4], 4)
    assert _lists_to_refit(sizes, list_size=500, most_lists=99) == ([], 0)
