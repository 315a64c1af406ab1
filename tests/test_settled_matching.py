"""A single ranking deduplicates pings by car and timestamp (earliest arrival) and selects the nearest segment."""

from __future__ import annotations

import re

from lanewise import schemas
from lanewise.operators.nearest import SegmentIndex
from lanewise.streaming.roads import match_finalized_pings
from tests.support import assert_rows, at, frame

SETTLED_SCHEMA = (
    "ping_id bigint, received_at timestamp_ntz, car_id bigint, ts timestamp_ntz, "
    "latitude double, longitude double, speed double"
)


def test_keeps_earliest_arrival_over_closer_duplicates_with_one_shuffle_by_car(
    shuffling_spark, capsys
):
    roads = [
        (1, "0", "0", "0", "0.001", 50.0, "Near"),
        (2, "1", "0", "1", "0.001", 30.0, "Far"),
    ]
    first = (5, at(1), 7, at(0), 0.9, 0.0, 45.0)
    later = (8, at(3), 7, at(2), 0.0, 0.0, 45.0)
    pings = [
        (4, at(2), 7, at(0), 0.0, 0.0, 2.0),
        (6, at(1), 7, at(0), 0.0, 0.0, 1.0),
        first,
        first,
        later,
    ]
    index = SegmentIndex(frame(shuffling_spark, roads, schemas.SEGMENTS_SCHEMA))
    matched_df = match_finalized_pings(
        frame(shuffling_spark, pings, SETTLED_SCHEMA), index
    )
    matched_df.explain()
    assert (
        len(re.findall(r"Exchange hashpartitioning\(car_id", capsys.readouterr().out))
        == 1
    )
    expected = [(at(0), 2, 45.0, True), (at(2), 1, 45.0, False)]
    assert_rows(
        matched_df.select("ts", "road_id", "speed", "speed_limit_exceeded"), expected
    )
