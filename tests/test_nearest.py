"""Tests for nearest-segment search and the proximity join, checked against brute force on worldwide coordinates."""

from __future__ import annotations

import random

import pytest

from lanewise import schemas
from lanewise.functions.clock import MINUTE
from lanewise.operators import nearest
from lanewise.operators.nearest import SegmentIndex, StoredSegmentIndex
from lanewise.operators.proximity import join_nearby
from lanewise.plans.workspace import materialize
from lanewise.vehicles import matching
from tests.support import assert_rows, at, frame, great_circle_km, sorted_rows

PLACES = ((0, 0), (48, 11), (48.3, 11.2), (-33, 179.99), (89.99, 0), (-89.99, 100))


def random_point(rng: random.Random, stddev: float) -> tuple[float, float]:
    lat, lon = rng.choice(PLACES)
    return (
        max(-90.0, min(90.0, rng.gauss(lat, stddev))),
        (rng.gauss(lon, stddev) + 180) % 360 - 180,
    )


@pytest.fixture(scope="module")
def world():
    """Return segments, pings and the brute-force road ranking for each ping.

    The data covers clustered short segments, intercontinental segments, duplicate road IDs, and near and far pings.
    """
    rng = random.Random(1)
    endpoints = []
    for i in range(500):
        lat, lon = random_point(rng, 0.03)
        nearby_point = (
            max(-90.0, min(90.0, lat + rng.gauss(0, 0.002))),
            (lon + rng.gauss(0, 0.002) + 180) % 360 - 180,
        )
        endpoints.append(
            (i % 430, lat, lon, *(nearby_point if i % 25 else random_point(rng, 20)))
        )
    endpoints += [
        (1000 + i, *row[3:], *row[1:3]) for i, row in enumerate(endpoints[:20])
    ]
    positions = [
        random_point(rng, rng.choice((0.001, 0.03, 0.03, 1, 60))) for _ in range(700)
    ] + [
        (90.0, 180.0),
        (-48.0, -169.0),
    ]
    scores = [{} for _ in positions]
    for position, by_road in zip(positions, scores):
        for road_id, *coords in endpoints:
            score = (
                great_circle_km(*position, *coords[:2])
                + great_circle_km(*position, *coords[2:])
            ) / 2
            by_road[road_id] = min(score, by_road.get(road_id, score))
    segments = [
        (road_id, *map(repr, coords), 50.0, "Road") for road_id, *coords in endpoints
    ]
    pings = [
        (i, at(0), i, at(0), repr(lat), repr(lon), 1.0)
        for i, (lat, lon) in enumerate(positions)
    ]
    return (
        segments,
        pings,
        [
            sorted((score, road_id) for road_id, score in by_road.items())
            for by_road in scores
        ],
    )


@pytest.fixture(params=["few levels", "many levels and no broadcast"])
def tables(request, spark, shuffling_spark, monkeypatch, world):
    if request.param != "few levels":
        monkeypatch.setattr(nearest, "MAX_TOP_GROUPS", 1)
        monkeypatch.setattr(nearest, "BRANCHING", 2)
        spark = shuffling_spark
    return frame(spark, world[1], schemas.PINGS_SCHEMA), frame(
        spark, world[0], schemas.SEGMENTS_SCHEMA
    )


def assert_ranked(result_df, expected):
    """Compare rows with a tolerance on distance, as rounding error can reach centimetres for antipodal points."""
    actual_rows = sorted_rows(result_df)
    expected_rows = sorted(
        expected, key=lambda row: [repr(value) for value in row[:-1]]
    )
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    assert [row[-1] for row in actual_rows] == pytest.approx(
        [row[-1] for row in expected_rows], rel=1e-7, abs=1e-9
    )


def test_matches_each_ping_to_nearest_segment(tables, world):
    matched_df = matching.match_pings(tables[0], SegmentIndex(tables[1])).select(
        "ping_id", "road_id", "avg_distance"
    )
    assert_ranked(
        matched_df,
        [
            (ping_id, ranked[0][1], ranked[0][0])
            for ping_id, ranked in enumerate(world[2])
        ],
    )


def test_stored_index_matches_brute_force(tables, world, tmp_path):
    SegmentIndex(tables[1]).store(str(tmp_path))
    index = StoredSegmentIndex(tables[0].sparkSession, str(tmp_path))
    expected = [
        (ping_id, ranked[0][1], ranked[0][0]) for ping_id, ranked in enumerate(world[2])
    ]
    for step in (1, 101):
        matched_df = matching.match_pings(
            tables[0].where(f"ping_id % {step} = 0"), index
        )
        assert_ranked(
            matched_df.select("ping_id", "road_id", "avg_distance"), expected[::step]
        )


def test_stored_index_prunes_unrelated_tile_partitions(spark, tmp_path):
    segments_df = spark.range(8000).selectExpr(
        "id", "10.2 + id div 400 AS lat", "20.2 + id % 400 / 5000 AS lon"
    )
    endpoint_exprs = [
        f"string({degrees})" for degrees in ("lat", "lon", "lat + 0.001", "lon")
    ]
    roads_df = segments_df.selectExpr("id", *endpoint_exprs, "50D", "'Road'")
    index = SegmentIndex(roads_df.toDF(*schemas.SEGMENT_TYPES)).store(str(tmp_path))
    # Corrupt every tile partition except the ping's, so that reading any other fails the test.
    tiles = sorted(
        tmp_path.glob("level-0/tile=*"),
        key=lambda tile: int(tile.name.removeprefix("tile=")),
    )
    for path in tmp_path.glob("level-*/tile=*/part-*"):
        if path.parent.name != tiles[3].name:
            path.write_bytes(bytes(path.stat().st_size))
    pings_df = frame(
        spark, [(1, at(0), 1, at(0), "13.2", "20.21", 1.0)], schemas.PINGS_SCHEMA
    )
    assert len(tiles) == 20
    assert_rows(matching.match_pings(pings_df, index).select("road_id"), [(1250,)])


def test_rank_candidates_returns_top_three_road_ids(tables, world):
    expected = [
        (ping_id, rank + 1, road_id, km)
        for ping_id, ranked in enumerate(world[2])
        for rank, (km, road_id) in enumerate(ranked[:3])
    ]
    assert_ranked(matching.rank_candidates(*tables), expected)


def test_max_distance_drops_only_out_of_range_pings(tables, world):
    matched_df = matching.match_pings(
        tables[0], SegmentIndex(tables[1], max_km=1)
    ).select("ping_id", "road_id", "avg_distance")
    assert_ranked(
        matched_df,
        [
            (ping_id, ranked[0][1], ranked[0][0])
            for ping_id, ranked in enumerate(world[2])
            if ranked[0][0] <= 1
        ],
    )


def test_approximate_match_stays_within_tolerance(tables, world):
    matched_rows = sorted_rows(matching.approximate_match(*tables))
    assert len(matched_rows) == len(world[2])
    for ping_id, road_id, km in matched_rows:
        assert km <= 1.1 * world[2][ping_id][0][0] + 0.02
        assert km >= {road_id: km for km, road_id in world[2][ping_id]}[road_id] * (
            1 - 1e-7
        )


def test_nearby_short_segment_outranks_long_segment_containing_ping(spark):
    segments_df = frame(
        spark,
        [
            (1, "0", "0", "0", "1", 50.0, "Long"),
            (2, "0", "0.6", "0", "0.62", 50.0, "Short"),
        ],
        schemas.SEGMENTS_SCHEMA,
    )
    pings_df = frame(
        spark, [(1, at(0), 1, at(0), "0", "0.5", 1.0)], schemas.PINGS_SCHEMA
    )
    assert_rows(
        matching.match_pings(pings_df, SegmentIndex(segments_df)).select("road_name"),
        [("Short",)],
    )
    assert_rows(
        matching.rank_candidates(pings_df, segments_df).select("rn", "road_id"),
        [(1, 2), (2, 1)],
    )


def test_returns_no_matches_without_valid_segments(spark, world):
    invalid_df = frame(
        spark, [(1, "x", "0", "0", "1", 50.0, "Broken")], schemas.SEGMENTS_SCHEMA
    )
    assert matching.match_pings(
        frame(spark, world[1], schemas.PINGS_SCHEMA), SegmentIndex(invalid_df)
    ).isEmpty()


def test_join_nearby_returns_each_matching_pair_once(shuffling_spark):
    rng = random.Random(2)
    points = [
        (i, *random_point(rng, 0.01), rng.randrange(-30, 30) * MINUTE)
        for i in range(600)
    ]
    points += [(600 + i, *points[0][1:]) for i in range(300)]
    sites = [
        (i, *random_point(rng, 0.01), rng.randrange(-30, 30) * MINUTE)
        for i in range(150)
    ]
    pairs_df = join_nearby(
        frame(
            shuffling_spark,
            points,
            "point int, latitude double, longitude double, micros bigint",
        ),
        materialize(
            frame(
                shuffling_spark,
                sites,
                "site int, site_lat double, site_lon double, site_micros bigint",
            )
        ),
        0.7,
        (-5 * MINUTE, 10 * MINUTE),
    )
    expected = [
        (point[0], site[0])
        for point in points
        for site in sites
        if great_circle_km(*point[1:3], *site[1:3]) <= 0.7
        and -5 * MINUTE <= point[3] - site[3] <= 10 * MINUTE
    ]
    assert len(expected) > 300
    assert_rows(pairs_df.select("point", "site"), expected)
