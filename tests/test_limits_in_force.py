"""Tests that only potentially speeding pings are joined to their road's speed limit history."""

from __future__ import annotations

from lanewise.vehicles import violations
from tests.support import assert_rows, at, frame


def test_slow_pings_are_filtered_before_speed_limit_history_join(spark, monkeypatch):
    periods = [
        (1, at(0), at(60), 30.0),
        (1, at(60), None, 80.0),
        (2, at(0), None, None),
    ]
    revisions = frame(
        spark,
        periods,
        "road_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, speed_limit double",
    )
    readings = [
        (1, 10, 40.0),
        (1, 10, 41.0),
        (1, 70, 41.0),
        (1, 70, 61.0),
        (1, -5, 61.0),
        (2, 10, 61.0),
        (3, 10, 60.0),
    ]
    rows = [
        (car, at(seconds), road, speed, 50.0)
        for car, (road, seconds, speed) in enumerate(readings)
    ]
    matched = frame(
        spark,
        rows,
        "car_id bigint, ts timestamp_ntz, road_id bigint, speed double, speed_limit double",
    )
    join_input_counts = {}
    original_join = violations.join_lookup

    def spy_join(pings, lookup, keys, how):
        join_input_counts[tuple(keys)] = pings.count()
        return original_join(pings, lookup, keys, how)

    monkeypatch.setattr(violations, "join_lookup", spy_join)
    verdicts = violations.speeding_by_limit_in_force(
        matched, violations.explode_limits_by_day(revisions)
    )
    assert_rows(
        verdicts.select("car_id", "verdict"),
        [(1, "missed"), (3, "wrong"), (4, "upheld"), (5, "wrong")],
    )
    assert join_input_counts["road_id", "day"] == 5
