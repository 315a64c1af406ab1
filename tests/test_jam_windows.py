"""Tests that pings are pre-aggregated per car before being exploded into sliding windows."""

from __future__ import annotations

from lanewise.functions.clock import MINUTE, SECOND
from lanewise.streaming.roads import assign_sliding_windows
from tests.support import assert_rows, frame


def test_emits_one_row_per_car_window_and_minute(spark):
    pings = [(second * SECOND, 1, 1, second == 24) for second in range(0, 60, 2)]
    pings += [
        (second * SECOND, 1, 100 + second, second % 20 == 0)
        for second in (-61, -60, -1, 0, 9, 10, 40, 59, 60)
    ]
    expected = {}
    for micros, road, car, is_stopping in pings:
        for window_start in range(-3 * MINUTE, 3 * MINUTE, 10 * SECOND):
            if window_start <= micros < window_start + MINUTE:
                expected[window_start, road, car] = is_stopping or expected.get(
                    (window_start, road, car), False
                )
    matched = frame(
        spark, pings, "micros bigint, road_id bigint, car_id bigint, stopping boolean"
    )
    assert_rows(
        assign_sliding_windows(matched),
        [(*key, has_stopped) for key, has_stopped in expected.items()],
    )
