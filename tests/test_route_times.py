"""Tests for route travel times, checked against hand-computed values on a synthetic route and pings."""

from __future__ import annotations

import json
import math

from lanewise.routes import queries
from tests.support import assert_rows, at, write_tables

STEP_KM = 6371 * math.radians(0.1)


def test_step_speed_falls_back_from_hourly_to_daily_to_speed_limit(spark, tmp_path):
    # Five steps along the equator, each starting on a separate short road.
    speed_limits = [50.0, 50.0, 80.0, None, 50.0]
    roads = [
        (n, "0", f"0.{n}", "0", f"0.{n}01", limit, f"Road {n}")
        for n, limit in enumerate(speed_limits)
    ]
    route = [{"lat": "0", "lon": f"0.{n}", "speed": 1} for n in range(6)]
    route.insert(2, {"lat": "n/a", "lon": "9", "speed": 1})
    readings = [
        *[(0, 2, 20.0)] * 10,
        *[(0, 3, 60.0)] * 10,
        *[(1, 2, 10.0)] * 9,
        (1, 3, 110.0),
        *[(2, 2, 10.0)] * 9,
        (2, 2, 255.0),
        *[(4, 2, 0.0)] * 10,
    ]
    pings = [
        (n, at(0), n, at(3600 * (hour - 2)), "0", f"0.{road_id}005", speed)
        for n, (road_id, hour, speed) in enumerate(readings)
    ]
    files = [("a.json", json.dumps(route)), ("one point.json", json.dumps(route[:1]))]
    data_dir = write_tables(
        tmp_path, pings=pings, road_segments=roads, route_files=files
    )

    def expected_minutes(hour: int) -> float:
        return sum(
            60 * STEP_KM / speed
            for speed in ({2: 20, 3: 60}.get(hour, 40), 20, 80, 50, 5)
        )

    assert_rows(
        queries.route_observed_times(spark, data_dir),
        [
            ("a.json", hour, 5 * STEP_KM, expected_minutes(hour), 3 * STEP_KM)
            for hour in range(24)
        ],
    )
