"""Tests for travel times, segment importance, jams and path reconstruction on small networks with known results."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest

from lanewise import schemas
from lanewise.operators.nearest import SegmentIndex
from lanewise.roads import network, queries, routing, sql, traffic
from lanewise.vehicles import paths
from lanewise.vehicles.matching import match_pings
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    frame,
    great_circle_km,
    write_tables,
)

BLOCK_DEGREES = 0.003


def make_road_segment(road_id, start, end, speed_limit=50.0):
    return (
        road_id,
        *(str(round(BLOCK_DEGREES * coord, 6)) for coord in (*start, *end)),
        speed_limit,
        None,
    )


def simulate_drive(car_id, start_second, waypoints, skip=range(0), seed=0):
    """Generate noisy pings every 30 metres along street grid waypoints, omitting the indices in ``skip``."""
    rng = random.Random(seed)
    points = [
        [
            BLOCK_DEGREES * (a + (b - a) * (step + 0.5) / 11) + rng.gauss(0, 0.00007)
            for a, b in zip(start, end)
        ]
        for start, end in zip(waypoints, waypoints[1:])
        for step in range(11)
    ]
    return [
        (at(0), car_id, at(start_second + 2 * step), str(lat), str(lon), 50.0)
        for step, (lat, lon) in enumerate(points)
        if step not in skip
    ]


def pings(spark, rows):
    return frame(
        spark,
        [(ping_id, *row) for ping_id, row in enumerate(rows)],
        schemas.PINGS_SCHEMA,
    )


@pytest.fixture(scope="module")
def grid(spark):
    """Build a grid where segment 1NE runs east and 2NE north from the junction N blocks north and E blocks east."""
    junctions = [(north, east) for north in range(3) for east in range(6)]
    eastward = [
        make_road_segment(100 + 10 * north + east, (north, east), (north, east + 1))
        for north, east in junctions
    ]
    northward = [
        make_road_segment(200 + 10 * north + east, (north, east), (north + 1, east))
        for north, east in junctions
    ]
    return frame(spark, eastward + northward, schemas.SEGMENTS_SCHEMA)


def test_travel_times_use_fastest_path_to_expressway(spark):
    roads = [
        make_road_segment(1, (0, 0), (0, 1), 100.0),
        make_road_segment(2, (0, 1), (0, 2), 30.0),
        make_road_segment(None, (0, 2), (0, 1), 60.0),
        make_road_segment(4, (0, 2), (0, 3), None),
        make_road_segment(5, (0, 1), (0, 3), 5.0),
        make_road_segment(6, (9, 9), (9, 9), 0.0),
        (7, "x", "0", "0", "0", 130.0, None),
    ]
    block_km = great_circle_km(0, 0, 0, BLOCK_DEGREES)
    expected = [(0, 0.0), (1, 0.0), (2, block_km), (3, block_km + block_km * 60 / 50)]
    assert_rows(
        network.expressway_travel_times(frame(spark, roads, schemas.SEGMENTS_SCHEMA)),
        [
            *(
                (0.0, round(BLOCK_DEGREES * east, 6), True, minutes)
                for east, minutes in expected
            ),
            (0.027, 0.027, False, None),
        ],
    )


def test_importance_increases_along_one_way_flow(spark, grid):
    rows = [
        (at(0), 1, at(2 * east), "0", str(BLOCK_DEGREES * (east + 0.5)), 50.0)
        for east in range(3)
    ]
    raw_scores = [1, 1.85, 1 + 0.85 * 1.85]
    scores_df = traffic.score_segment_importance(
        match_pings(pings(spark, rows), SegmentIndex(grid))
    )
    assert_rows(
        scores_df,
        [
            (100 + east, score / sum(raw_scores))
            for east, score in enumerate(raw_scores)
        ],
    )


def test_paths_ignore_noise_fill_short_gaps_and_split_on_long_gaps(
    shuffling_spark, grid
):
    street = [(0, east) for east in range(6)]
    rows = [
        *simulate_drive(1, 860, [*street[:4], (1, 3), (1, 4), (2, 4)], seed=1),
        *simulate_drive(2, 0, street, skip=range(9, 35), seed=2),
        *simulate_drive(2, 2000, street[:0:-1], seed=3),
        (at(0), 2, at(2001), "40", "40", 50.0),
        (at(0), 2, at(2003), None, "0", 50.0),
    ]
    paths_df = paths.reconstruct_paths(
        pings(shuffling_spark, rows),
        frame(shuffling_spark, grid.toArrow().to_pylist(), schemas.SEGMENTS_SCHEMA),
    )
    expected = {
        (1, at(860)): [100, 101, 102, 203, 113, 214],
        (2, at(0)): [100, 101, 102, 103, 104],
        (2, at(2000)): [104, 103, 102, 101],
    }
    assert_rows(
        paths_df.select("car_id", "trip_start", "seq", "road_id"),
        [(*trip, *step) for trip, path in expected.items() for step in enumerate(path)],
    )
    assert_rows(
        paths_df.where("pings = 0").select("road_id", "entered_at"),
        [(101, None), (102, None)],
    )


def test_jam_clusters_with_high_degree_junction_and_duplicate_road_ids(spark, tmp_path):
    rng = random.Random(10)
    spokes = [
        make_road_segment(10 + north, (0, 0), (north - 3, -2)) for north in range(6)
    ]
    street = [
        make_road_segment(1 if east % 3 == 0 else 20 + east, (0, east), (0, east + 1))
        for east in range(12)
    ]
    rows = []
    for road in spokes + street:
        midpoint = [
            str((float(road[1 + axis]) + float(road[3 + axis])) / 2) for axis in (0, 1)
        ]
        # Keep jams sparse enough to form many clusters; a single large cluster would hide a missing edge.
        for minute in rng.sample(range(200), 14):
            rows += [
                (at(0), len(rows) + car, at(60 * minute + car), *midpoint, 0.0)
                for car in range(2)
            ]
    data_dir = write_tables(
        tmp_path,
        road_segments=spokes + street,
        pings=[(n, *row) for n, row in enumerate(rows)],
    )
    clusters_df = queries.jam_clusters(spark, data_dir)
    assert clusters_df.where("segments > 2").count() > 3
    assert_matches_sql(clusters_df, sql.JAM_CLUSTERS, data_dir)


def test_ten_segment_gap_is_filled_only_if_travel_time_is_feasible(spark):
    roads_df = frame(
        spark,
        [make_road_segment(east, (0, east), (0, east + 1)) for east in range(12)],
        schemas.SEGMENTS_SCHEMA,
    )
    endpoints = [("0", str(BLOCK_DEGREES * east), 50.0) for east in (0.5, 11.5)]
    rows = [
        (at(0), car_id, at(second), *endpoint)
        for car_id, gap_seconds in ((1, 200), (2, 20))
        for second, endpoint in zip((800, 800 + gap_seconds), endpoints)
    ]
    paths_df = paths.reconstruct_paths(pings(spark, rows), roads_df).select(
        "car_id", "seq", "road_id"
    )
    assert_rows(
        paths_df, [*((1, east, east) for east in range(12)), (2, 0, 0), (2, 0, 11)]
    )


def test_two_vehicles_sharing_car_id_produce_two_complete_trips(spark, grid):
    rows = [
        *simulate_drive(0, 0, [(0, east) for east in range(4)]),
        *simulate_drive(0, 0.7, [(2, east) for east in range(5, 2, -1)]),
    ]
    assert_rows(
        paths.reconstruct_paths(pings(spark, rows), grid).select(
            "car_id", "trip_start", "road_id"
        ),
        [
            *((0, at(0), road_id) for road_id in (100, 101, 102)),
            (0, at(0.7), 124),
            (0, at(0.7), 123),
        ],
    )


def test_match_at_slice_boundary_is_independent_of_partitioning(spark, monkeypatch):
    # After the slice ends at second 900, the car is slightly closer to an unreachable parallel road.
    roads_df = frame(
        spark,
        [
            make_road_segment(1, (0, 0), (0, 1)),
            make_road_segment(2, (0.1, 0), (0.1, 1)),
        ],
        schemas.SEGMENTS_SCHEMA,
    )
    rows = [
        (
            at(0),
            1,
            at(894 + 2 * step),
            "0" if step < 3 else "0.00016",
            str(0.0005 + step / 5000),
            50.0,
        )
        for step in range(5)
    ]
    for options_per_task in (1, 1000):
        monkeypatch.setattr(paths, "OPTIONS_PER_TASK", options_per_task)
        assert_rows(
            paths.reconstruct_paths(pings(spark, rows), roads_df).select(
                "road_id", "pings"
            ),
            [(1, 5)],
        )


def test_closure_detours_match_brute_force_shortest_paths(spark, monkeypatch):
    rng = random.Random(4)
    junctions = [(north, east) for north in range(5) for east in range(5)]
    edges = [
        (a, b)
        for a in junctions
        for b in ((a[0] + 1, a[1]), (a[0], a[1] + 1))
        if rng.random() < 0.6
    ]
    # Add a cycle far larger than a task's initial search area, a distant dead end, a reversed duplicate and a self-loop.
    edges += [
        ((0, 0), (-150, 0)),
        ((-150, 0), (-150, 200)),
        ((-150, 200), (4, 4)),
        ((2, 2), (2, -9000)),
        edges[0][::-1],
        ((1, 1), (1, 1)),
    ]
    roads = [
        make_road_segment(None, *edge, rng.choice([None, 0.0, 30.0, 80.0]))
        for edge in edges
    ]
    edge_minutes = {}
    for _, *coords, speed_limit, _ in roads:
        u, v = sorted([tuple(map(float, coords[:2])), tuple(map(float, coords[2:]))])
        if u != v:
            edge_minutes[u, v] = min(
                edge_minutes.get((u, v), math.inf),
                60 * great_circle_km(*u, *v) / (speed_limit or 50),
            )

    def bellman_ford(source, closed_edge):
        min_costs = {source: 0.0}
        for _ in edge_minutes:
            for edge, cost in edge_minutes.items():
                for src, dst in (edge, edge[::-1]):
                    if edge != closed_edge and min_costs.get(
                        src, math.inf
                    ) + cost < min_costs.get(dst, math.inf):
                        min_costs[dst] = min_costs[src] + cost
        return min_costs

    expected = []
    for edge, direct_minutes in edge_minutes.items():
        src_costs, dst_costs = (bellman_ford(endpoint, edge) for endpoint in edge)
        expected.append(
            (
                *edge[0],
                *edge[1],
                direct_minutes,
                src_costs.get(edge[1]),
                0 if edge[1] in src_costs else min(len(src_costs), len(dst_costs)),
            )
        )
    monkeypatch.setattr(routing, "SEARCHES_PER_TASK", 10)
    assert {row[-1] for row in expected} > {0, 1}
    assert_rows(
        network.closure_detours(frame(spark, roads, schemas.SEGMENTS_SCHEMA)), expected
    )


def test_detours_on_cycles_and_parallel_chains_are_summed_instead_of_searched(
    shuffling_spark, monkeypatch
):
    def make_ring(north, east, height, width):
        """Return the grid points along a rectangle's perimeter, repeating the first to close the ring."""
        perimeter = [(0, step) for step in range(width)] + [
            (step, width) for step in range(height)
        ]
        perimeter += [(height - dy, width - dx) for dy, dx in perimeter]
        return [(north + dy, east + dx) for dy, dx in [*perimeter, perimeter[0]]]

    def travel_minutes(chain):
        positions = [
            [round(BLOCK_DEGREES * coord, 6) for coord in node] for node in chain
        ]
        return sum(
            60 * great_circle_km(*start, *end) / 50
            for start, end in pairwise(positions)
        )

    # A large ring, two rings that share a junction, and three parallel chains between two junctions, two of equal cost.
    rings = [
        make_ring(100, 0, 400, 600),
        make_ring(20, 0, 3, 3),
        make_ring(23, 3, 2, 5),
    ]
    parallel_chains = [
        [(0, 0), *((north, east) for east in range(1, 200)), (0, 200)]
        for north in (-1, 1, 9)
    ]
    cycle_costs = [
        *map(travel_minutes, rings),
        *(
            travel_minutes(chain) + travel_minutes(parallel_chains[0])
            for chain in parallel_chains
        ),
    ]
    expected = [
        (
            *(
                round(BLOCK_DEGREES * coord, 6)
                for endpoint in sorted(edge)
                for coord in endpoint
            ),
            travel_minutes(edge),
            cycle_cost - travel_minutes(edge),
            0,
        )
        for chain, cycle_cost in zip(rings + parallel_chains, cycle_costs)
        for edge in pairwise(chain)
    ]
    roads = [
        make_road_segment(None, *edge)
        for chain in rings + parallel_chains
        for edge in pairwise(chain)
    ]
    search_row_counts = []

    def search_spy(searches_df, edges_df):
        search_row_counts.append((searches_df.count(), edges_df.count()))
        return routing.best_ways(searches_df, edges_df)

    monkeypatch.setattr(network, "best_ways", search_spy)
    assert_rows(
        network.closure_detours(frame(shuffling_spark, roads, schemas.SEGMENTS_SCHEMA)),
        expected,
    )
    assert search_row_counts == [(1, 1)]
