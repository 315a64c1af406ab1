"""Test risk patterns, camera placement, graph bridges and greedy matching against brute force on synthetic data."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest

from lanewise import schemas
from lanewise.accidents.risk import risk_patterns
from lanewise.operators.bridges import find_bridges
from lanewise.roads import cameras
from lanewise.roads import queries as road_queries
from lanewise.vehicles import sql, untangle
from tests.support import assert_rows, data_folder, frame, sorted_rows, run_sql


def test_risk_pattern_must_have_higher_lift_than_all_subpatterns(spark):
    def make_accidents(count: int, n_severe: int, **factors) -> list[dict]:
        return [{"severity": 3 if n < n_severe else 2, **factors} for n in range(count)]

    rows = [
        *make_accidents(20, 16, state="North", junction=True),
        *make_accidents(20, 8, state="North", junction=False),
        *make_accidents(20, 8, state="north", junction=True),
        *make_accidents(19, 19, state="Rare"),
        *make_accidents(41, 0),
        {"severity": 9, "state": "Rare"},
    ]
    patterns_df = risk_patterns(frame(spark, rows, schemas.ACCIDENTS_SCHEMA))
    assert_rows(
        patterns_df.select(
            "state", "junction", "part_of_day", "accidents", "severe", "lift"
        ),
        [
            ("North", None, None, 40, 24, 0.6 * 120 / 51),
            (None, True, None, 40, 24, 0.6 * 120 / 51),
            ("North", True, None, 20, 16, 0.8 * 120 / 51),
        ],
    )


def greedy_max_coverage(
    pairs: list[tuple], target_count: int
) -> tuple[dict[int, set], list[int], set]:
    offences_by_road, selected_roads, covered = defaultdict(set), [], set()
    for road, *offence in pairs:
        offences_by_road[road].add(tuple(offence))
    while len(covered) < target_count:
        selected_roads.append(
            min(
                offences_by_road,
                key=lambda road: (-len(offences_by_road[road] - covered), road),
            )
        )
        covered |= offences_by_road[selected_roads[-1]]
    return offences_by_road, selected_roads, covered


def test_camera_sites_match_reference_greedy_cover(spark, empty_dir):
    speeding_filter = "speed_limit_exceeded AND speed <= 250 AND road_id IS NOT NULL"
    offences_sql = f"SELECT road_id, car_id, ts::DATE FROM ({sql.TIMED_MATCHED}) WHERE {speeding_filter}"
    pairs = sorted_rows(run_sql(offences_sql, data_folder("sf0.01")))
    offences_by_road, selected_roads, covered = greedy_max_coverage(
        pairs, -(-9 * len({pair[1:] for pair in pairs}) // 10)
    )
    assert_rows(
        road_queries.speed_camera_sites(spark, data_folder("sf0.01")),
        [
            (road, len(offences), road in selected_roads, len(offences - covered))
            for road, offences in offences_by_road.items()
        ],
    )
    assert road_queries.speed_camera_sites(spark, empty_dir).isEmpty()


def test_greedy_cover_matches_reference_when_offences_span_multiple_blocks(
    shuffling_spark,
):
    rng = random.Random(3)
    pairs = {
        (offence % 4 * 10 + rng.randrange(12) - 5, offence)
        for offence in range(120)
        for _ in range(2)
    }
    pairs |= {(99, offence) for offence in range(0, 120, 3)} | {
        (road, 500) for road in range(0, 30, 2)
    }
    road_locations = [
        (road, road // 10 * 5.0, 179.9) for road in {road for road, _ in pairs}
    ]
    selected_df = cameras.greedy_cover(
        frame(shuffling_spark, pairs, "road_id bigint, offence bigint"),
        frame(
            shuffling_spark,
            road_locations,
            "road_id bigint, latitude double, longitude double",
        ),
        wanted=100,
        block_pairs=40,
    )
    assert_rows(
        selected_df, [(road,) for road in greedy_max_coverage(list(pairs), 100)[1]]
    )


@pytest.mark.parametrize("block_edges", [40, 10_000])
def test_bridges_and_component_sizes_match_brute_force(spark, block_edges):
    rng = random.Random(block_edges)
    edges = [
        (node, node - rng.choice([1, 1, 1, 2, 7, 60]))
        for node in range(300)
        if node % 97
    ]
    edges += [
        (node, node + rng.choice([0, 1, 3, 9])) for node in rng.sample(range(300), 25)
    ]
    edges = [edge[:: rng.choice([1, -1])] for edge in edges]

    def find_reachable(start: int, removed_edge: int) -> set[int]:
        adjacency = defaultdict(list)
        visited = {start}
        queue = [start]
        for src, dst in edges[:removed_edge] + edges[removed_edge + 1 :]:
            adjacency[src].append(dst)
            adjacency[dst].append(src)
        for node in queue:
            queue += set(adjacency[node]) - visited
            visited.update(adjacency[node])
        return visited

    components = {
        edge_id: [find_reachable(endpoint, edge_id) for endpoint in edge]
        for edge_id, edge in enumerate(edges)
    }
    edges_df = frame(
        spark,
        [(edge_id, *edge) for edge_id, edge in enumerate(edges)],
        "edge bigint, src bigint, dst bigint",
    )
    bridges = sorted(sorted_rows(find_bridges(edges_df, block_edges)))
    assert [edge_id for edge_id, _ in bridges] == [
        edge_id
        for edge_id, (src_side, dst_side) in components.items()
        if src_side != dst_side
    ]
    assert all(n_nodes in map(len, components[edge_id]) for edge_id, n_nodes in bridges)


def test_finds_all_bridges_in_long_chain_with_small_blocks(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id AS edge", "id AS src", "id + 1 AS dst"
    )
    assert (
        find_bridges(chain_df, 25_000)
        .where("nodes IN (edge + 1, 100000 - edge)")
        .count()
        == 100_000
    )


@pytest.mark.parametrize("tangle_links", [30, untangle.TANGLE_LINKS])
def test_tied_links_match_sequential_greedy_reference(spark, tangle_links):
    rng, expected = random.Random(0), {}
    links = [
        (offset + src, offset + dst, 0)
        for offset, src, dst in product((0, 20), range(7), range(5, 12))
    ]
    links += [
        (rng.randrange(50, 70), rng.randrange(50, 70), rng.randrange(2))
        for _ in range(12)
    ]
    for src, dst, _ in sorted(links, key=lambda link: (link[2], link)):
        if src not in expected and dst not in expected.values():
            expected[src] = dst
    links_df = frame(spark, set(links), "src bigint, dst bigint, deviation bigint")
    assert_rows(untangle.match_links_greedily(links_df, tangle_links), expected.items())


def test_matches_500_tied_vehicles_in_one_pass(spark):
    links_df = spark.range(500 * 500).selectExpr(
        "id div 500 AS src", "1000 + id % 500 AS dst", "0L AS deviation"
    )
    matches_df = untangle.match_links_greedily(links_df)
    assert len({path.rsplit("/", 1)[0] for path in matches_df.inputFiles()}) == 2
    assert_rows(matches_df, [(vehicle, 1000 + vehicle) for vehicle in range(500)])
