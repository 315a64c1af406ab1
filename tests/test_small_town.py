"""Test the dashboard and vehicle report queries against hand-computed results for a synthetic town."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from lanewise.cli import named_queries
from tests.support import assert_rows, at, write_tables

SECONDS_PER_DAY = 86_400
# Kilometres per 0.001 degrees of longitude at the equator, where the town is located.
STEP_KM = 6371 * math.pi / 180_000
SUNDAY = date(2023, 1, 1)
MONDAY = date(2024, 3, 4)
FRIDAY = date(2024, 3, 8)

ACCIDENTS = [
    (datetime(2023, 1, 1, 5, 59), "North", "Kyle", "Ayr", 32.0, "Snow"),
    (datetime(2024, 3, 4, 6), "North", "Kyle", "Ayr", 50.0, "Rain"),
    (datetime(2024, 3, 4, 23, 30), "North", "Kyle", "Troon", 68.0, "Rain"),
    (datetime(2024, 3, 8, 12), "South", "Kyle", "Ayr", None, None),
    (None, "North", None, "Largs", None, None),
]
# (car ID, time offset in seconds, longitude in millidegrees, speed)
DRIVES = [
    *[
        (1, 0, 0, 90.0),
        (1, 20, 5, 70.0),
        (1, 22, 5, 0.0),
        (1, 40, 5, 0.0),
        (1, SECONDS_PER_DAY, 1, 65.0),
    ],
    *[(2, 0, 1, 55.0), (2, 2, 101, 55.0), (2, 4, 1, 55.0), (2, 304, 9, None)],
    *[(3, 0, 0, 30.0), (3, 20, 5, 30.0)],
]
EXPECTED_RESULTS = {
    "accidents_per_day": [(SUNDAY, 1), (MONDAY, 2), (FRIDAY, 1), (None, 1)],
    "accidents_per_part_of_day": [("06:00 - 23:00", 3), ("23:00 - 06:00", 2)],
    "accidents_per_county": [("Kyle", 4), (None, 1)],
    "accidents_temperature_split": [(20.0, 80.0)],
    "accidents_per_weather": [("Snow", 1), ("Rain", 2), (None, 2)],
    "accidents_weekday_share": [
        ("Sun", 20.0),
        ("Mon", 40.0),
        ("Fri", 20.0),
        (None, 20.0),
    ],
    "cities_fewest_accidents": [("Troon", 1, 1), ("Largs", 1, 1), ("Ayr", 3, 2)],
    "accidents_daily_change": [(SUNDAY, 1), (MONDAY, 1), (FRIDAY, -1), (None, 0)],
    "car_trips": [
        (1, at(0), at(40), 4, 5 * STEP_KM, 90.0),
        (1, at(SECONDS_PER_DAY), at(SECONDS_PER_DAY), 1, 0.0, 65.0),
        (2, at(0), at(304), 4, 8 * STEP_KM, 55.0),
        (3, at(0), at(20), 2, 5 * STEP_KM, 30.0),
    ],
    "car_stop_episodes": [(1, at(22), at(40), 18.0, 2, 0.0, 0.005)],
    "harsh_braking_events": [(1, at(22), 70.0, 0.0, 35.0, 0.0, 0.005)],
    "tracker_position_jumps": [(2, 3, 2, 200 / 3, 100 * STEP_KM, at(2))],
    "trip_origin_destination": [
        (0, 0, 0, 0, 2, 2, 0.5, 200 / 3),
        (0, 0, 0, 1, 1, 1, 304 / 60, 100 / 3),
    ],
    "repeat_offenders": [(1, 1, 2, 3, 1, 40.0, at(SECONDS_PER_DAY))],
    "section_speed_violations": [
        (3, at(0), at(20), "Mill Lane", 50.0, 5 * STEP_KM, 5 * STEP_KM * 180)
    ],
    "speeding_by_limit_in_force": [
        (1, at(0), 1, 90.0, 50.0, 50.0, "upheld"),
        (2, at(4), 1, 55.0, 50.0, 40.0, "missed"),
        (1, at(20), 1, 70.0, 50.0, 60.0, "wrong"),
        (1, at(SECONDS_PER_DAY), 1, 65.0, 50.0, 60.0, "wrong"),
    ],
}


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    columns = (
        "start_time",
        "state",
        "county",
        "city",
        "temperature_f",
        "weather_condition",
    )
    return write_tables(
        tmp_path_factory.mktemp("town"),
        accidents_raw=[dict(zip(columns, accident)) for accident in ACCIDENTS],
        pings=[
            (
                ping_id,
                at(seconds),
                car_id,
                at(seconds),
                "0",
                str(lon_millidegrees / 1000),
                speed,
            )
            for ping_id, (car_id, seconds, lon_millidegrees, speed) in enumerate(DRIVES)
        ],
        road_segments=[(1, "0", "0", "0", "0.005", 50.0, "Mill Lane")],
        segment_files=[
            (
                f"{seconds}.csv",
                at(seconds),
                f"header\n1,0,0,0,0.005,{speed_limit},Mill Lane",
            )
            for seconds, speed_limit in ((3, 40), (20, 60))
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, town, name):
    assert_rows(named_queries()[name](spark, town), EXPECTED_RESULTS[name])
