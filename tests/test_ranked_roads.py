"""Tests that the top-k candidate roads are selected within each ping's row."""

from __future__ import annotations

from lanewise import schemas
from lanewise.vehicles.matching import rank_candidates
from tests.support import assert_rows, at, frame


def test_ranks_candidates_without_window_or_shuffle_on_road_id(shuffling_spark, capsys):
    road_latitudes = ((7, 0.001), (7, 0.002), (5, 0.003), (4, -0.003), (3, 0.004))
    roads = [
        (road_id, str(lat), "0", str(lat), "0.001", 50.0, "Road")
        for road_id, lat in road_latitudes
    ]
    pings_df = frame(
        shuffling_spark,
        [(1, at(0), 1, at(0), "0", "0.0005", 1.0)] * 2,
        schemas.PINGS_SCHEMA,
    )
    ranked_df = rank_candidates(
        pings_df, frame(shuffling_spark, roads, schemas.SEGMENTS_SCHEMA)
    )
    assert_rows(
        ranked_df.select("ping_id", "rn", "road_id"), [(1, 1, 7), (1, 2, 4), (1, 3, 5)]
    )
    ranked_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert not [
        line
        for line in plan_lines
        if "Window" in line or ("Exchange" in line and "road_id" in line)
    ]
