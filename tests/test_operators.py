"""Tests for join, ranking, sequence and graph operators, using brute-force references and skewed data."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from lanewise.operators import graphs, ranking, sequences
from lanewise.plans.joins import salted_join
from lanewise.plans.workspace import materialize, scratch_scope, shared_root
from tests.support import assert_rows, frame, sorted_rows


def test_salted_join_distributes_hot_keys_and_preserves_rows(shuffling_spark):
    session = shuffling_spark.newSession()
    for key, value in {
        "shuffle.partitions": "32",
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    skewed_df = session.range(0, 30_000, numPartitions=40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(0, 20_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "left")
    assert_rows(joined_df, sorted_rows(skewed_df.join(lookup_df, "key", "left")))
    hot_key_counts = Counter(
        partition_id
        for partition_id, _ in sorted_rows(
            joined_df.where("key = 0").select(spark_partition_id(), "value")
        )
    )
    max_partition_rows = max(
        Counter(
            partition_id
            for partition_id, _ in sorted_rows(
                joined_df.select(spark_partition_id(), "key")
            )
        ).values()
    )
    assert sum(hot_key_counts.values()) == 10_000
    assert max_partition_rows < 6_000


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        materialized = materialize(
            spark.range(10).selectExpr("id", "repeat('x', 1000) AS text"),
            top=F.max("id"),
        )
        assert (
            materialized.rows,
            materialized.metrics,
            materialized.frame.count(),
        ) == (10, {"top": 9}, 10)
        assert materialized.size > 10_000
        assert (
            materialized.folder.path.startswith(shared_root(spark))
            and materialized.folder.exists()
        )
    assert not materialized.folder.exists()


def test_percentiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        None: [0.0],
        "pair": [1.0, 2.0],
        "mixed": [
            rng.choice((0.0, -1e9, 5.0, rng.gauss(0, 50), 1e-9)) for _ in range(999)
        ],
    }
    df = frame(
        spark,
        [(key, value) for key, values in groups.items() for value in [*values, None]],
        "key string, value double",
    )
    agg_exprs = [
        ranking.percentile("value", 0.5),
        ranking.percentile("value", 0.9),
        ranking.weighted_mean("value"),
    ]
    result_df = (
        ranking.value_distribution(df, ["key"], "value").groupBy("key").agg(*agg_exprs)
    )
    assert_rows(
        result_df,
        [
            (key, *map(float, (*np.percentile(values, [50, 90]), np.mean(values))))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize(("max_gap", "slice_width"), [(7, 3), (7, 50), (None, 5)])
def test_runs_are_independent_of_slice_width(spark, max_gap, slice_width):
    rng = random.Random(4)
    times_by_key = {
        key: list(
            itertools.accumulate(
                rng.choice((1, 1, 1, 2, 7, 8, 60)) for _ in range(count)
            )
        )
        for key, count in ((1, 300), (2, 1), (3, 40))
    }
    df = frame(
        spark,
        [
            (key, time - 500, time)
            for key, series in times_by_key.items()
            for time in series
        ],
        "key int, micros bigint, value int",
    )
    expected_runs, expected_starts = [], []
    for key, series in times_by_key.items():
        for prev_time, time in zip([-math.inf, *series], series):
            if time - prev_time > 7:
                expected_runs.append([key, time - 500, 0, 0, time, 0])
            expected_runs[-1][2:] = [
                time - 500,
                expected_runs[-1][3] + 1,
                expected_runs[-1][4],
                time,
            ]
            expected_starts.append((key, time, expected_runs[-1][1]))
    lagged_df = sequences.with_previous(df, "key", ["value"], max_gap, slice_width)
    is_run_start = expr("coalesce(value - previous_value > 7, true)")
    aggregations = {
        "rows": ("sum", lit(1)),
        "first": ("first", "value"),
        "last": ("last", "value"),
    }
    assert_rows(
        sequences.collapse_runs(lagged_df, "key", is_run_start, aggregations),
        expected_runs,
    )
    assert_rows(
        sequences.with_run_start(lagged_df, "key", is_run_start).select(
            "key", "value", "start_micros"
        ),
        expected_starts,
    )


@pytest.mark.parametrize("block_edges", [10_000, 150])
def test_connected_components_of_chain_star_and_disjoint_pairs(spark, block_edges):
    chain = list(range(400))
    random.Random(5).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((n, n + 1) for n in range(2000, 2100, 2)),
    ]
    edges_df = frame(
        spark,
        [*edges, (3000, 3000), edges[0][::-1], (None, 5)],
        "src bigint, dst bigint",
    )
    components_df = (
        graphs.connected_components(edges_df, block_edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_rows(
        components_df.drop("component"),
        [
            (0, 399, 400),
            (1000, 1299, 300),
            *((n, n + 1, 2) for n in range(2000, 2100, 2)),
        ],
    )


@pytest.mark.parametrize("block_edges", [10_000, 90])
def test_shortest_path_costs_match_bellman_ford(spark, block_edges):
    rng = random.Random(6)
    edges = [
        (node, node + step, rng.choice((0.0, 1.0, rng.uniform(0, 9))))
        for node in range(120)
        for step in (1, 7)
    ] + [(500, 501, 1.0)]
    min_costs = {3: 0.0, 60: 0.0}
    for _ in range(130):
        for u, v, cost in edges:
            for src, dst in ((u, v), (v, u)):
                if src in min_costs:
                    min_costs[dst] = min(
                        min_costs.get(dst, math.inf), min_costs[src] + cost
                    )
    sources_df = frame(spark, [(3,), (60,), (60,)], "node bigint")
    assert_rows(
        graphs.shortest_path_costs(
            frame(spark, edges, "src bigint, dst bigint, cost double"),
            sources_df,
            block_edges,
        ),
        min_costs.items(),
    )


@pytest.mark.parametrize("block_edges", [10_000, 100])
def test_page_rank_matches_linear_system_solution(spark, block_edges):
    rng = random.Random(7)
    edges = {
        (node, node // 30 * 30 + rng.randrange(30)): rng.randint(20, 90)
        for node in range(60)
        if node % 9
        for _ in range(3)
    }
    edges.update({(29, 31): 1, (58, 2): 1})
    nodes = sorted({node for pair in edges for node in pair})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in edges.items():
        transitions[nodes.index(dst), nodes.index(src)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    edges_df = frame(
        spark,
        [(*pair, weight) for pair, weight in edges.items()],
        "src bigint, dst bigint, weight bigint",
    )
    assert_rows(
        graphs.page_rank(edges_df, precision=1e-7, block_edges=block_edges),
        zip(nodes, expected.tolist()),
    )


def test_page_rank_uses_all_cores_and_few_supersteps_without_id_locality(
    spark, monkeypatch
):
    rng, num_nodes = np.random.default_rng(3), 2000
    src = rng.integers(num_nodes, size=8000)
    dst = rng.integers(num_nodes, size=8000)
    weights = rng.integers(1, 9, 8000)
    dst[::3] = 0
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    damped_weights = 0.85 * weights / np.bincount(endpoints[0], weights)[endpoints[0]]
    expected = np.ones(len(nodes))
    for _ in range(300):
        expected = 1 + np.bincount(
            endpoints[1], expected[endpoints[0]] * damped_weights, len(nodes)
        )

    superstep_dfs = []

    def materialize_spy(df, **metrics):
        materialized = materialize(df, **metrics)
        if "pending" in metrics:
            superstep_dfs.append(materialized.frame)
        return materialized

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    edges_df = frame(
        spark,
        zip(src.tolist(), dst.tolist(), weights.tolist()),
        "src bigint, dst bigint, weight bigint",
    )
    scores = dict(sorted_rows(graphs.page_rank(edges_df)))
    assert scores == pytest.approx(
        dict(zip(nodes.tolist(), expected / expected.sum())), rel=1e-9, abs=0
    )
    assert (
        superstep_dfs[-1].select("block").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert len(superstep_dfs) < 40


def test_page_rank_handles_self_loop_and_empty_graph(spark):
    self_loop_df = frame(spark, [(1, 1, 5)], "src bigint, dst bigint, weight bigint")
    assert_rows(graphs.page_rank(self_loop_df), [(1, 1.0)])
    assert_rows(graphs.page_rank(self_loop_df.limit(0)), [])
