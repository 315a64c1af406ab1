"""Tests on small synthetic inputs, with expected results calculated by hand or by brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest

from lanewise import schemas
from lanewise.accidents.impact import traffic_impact
from lanewise.functions.messages import decode_messages
from lanewise.models import incidents
from lanewise.models.accidents import forecast_daily_accidents
from lanewise.operators.graphs import connected_components
from lanewise.operators.nearest import SegmentIndex
from lanewise.roads.audit import audit_road_list
from lanewise.roads.discovery import find_missing_roads
from lanewise.roads.traffic import congestion_index
from lanewise.sources.csv_files import segment_records
from lanewise.sources.gpx import parse_tracks, explode_track_points
from lanewise.sources.route_json import parse_routes, explode_route_points
from lanewise.streaming.accidents import AccidentWarnings, find_nearby_cars
from lanewise.vehicles import feed, untangle
from lanewise.vehicles.matching import match_pings, find_segments_within
from lanewise.vehicles.tracks import build_car_tracks
from tests.support import assert_rows, at, frame, great_circle_km, sorted_rows

DAY, HOUR = 86_400, 3600
ROAD = (1, "0", "0", "0", "0.004", 50.0, "Mill Lane")


def pings(spark, rows):
    """Build a pings DataFrame from (car_id, second, lat, lon, speed) tuples, assigning sequential ping IDs."""
    ping_rows = [
        (ping_id, at(second), car, at(second), str(lat), str(lon), speed)
        for ping_id, (car, second, lat, lon, speed) in enumerate(rows)
    ]
    return frame(spark, ping_rows, schemas.PINGS_SCHEMA)


def test_parsing_preserves_precision_and_returns_null_on_overflow(spark):
    payloads = [
        ('{"lat": 40.123456789012345678, "lon": 40.0, "speed": 1e999}',),
        (
            '{"lat": 1.00000000000000000001, "lon": -2.5e-5, "speed": -1e999, "note": "1.5"}',
        ),
        ('{"lat": 7, "lon": "\\u0031e1", "speed": 1e3}',),
    ]
    assert_rows(
        decode_messages(frame(spark, payloads, "payload string")).select(
            "lat", "lon", "speed"
        ),
        [
            ("40.123456789012345678", "40.0", None),
            ("1.00000000000000000001", "-0.000025", None),
            ("7", "1e1", 1000.0),
        ],
    )
    files = frame(
        spark, [("a", at(0), "header\n1,0,0,0,1,1e999,x")], schemas.CSV_FILES_SCHEMA
    )
    assert_rows(segment_records(files).select("road_id", "speed_limit"), [(1, None)])


def test_stringified_json_object_is_not_parsed_as_route_point(spark):
    text = (
        r'["{\"lat\": \"1\"}", {"lat": "2", "speed": 1e999}, null, "{\"lat\": \"3\"}"]'
    )
    points = explode_route_points(
        parse_routes(frame(spark, [("a", text)], "file_name string, json_text string"))
    )
    assert_rows(
        points.select("seq", "lat", "speed"),
        [(0, None, None), (1, "2", None), (2, None, None), (3, None, None)],
    )


def test_track_points_preserve_order_and_ignore_namespaced_attributes(spark):
    text = (
        '<gpx xmlns:x="urn:x"><wpt lat="8" lon="8"/><trk><trkseg><trkpt lat="1" lon="2" x:lat="9"/></trkseg>'
        "<trkseg><!-- <trkpt lat='7'/> --><trkpt x:lon='9' lat=' 3'/></trkseg></trk></gpx>"
    )
    tracks = parse_tracks(
        frame(
            spark,
            [("a", text), ("cut", text[:-3])],
            "file_name string, gpx_text string",
        )
    )
    assert_rows(
        explode_track_points(tracks), [("a", 0, "1", "2"), ("a", 1, " 3", None)]
    )


def test_finds_segments_within_500m(spark):
    roads = [
        ROAD,
        (2, "0", "0", "0", "0.0085", 50.0, None),
        (3, "0", "0.0095", "0", "0", 50.0, None),
    ]
    pairs = find_segments_within(
        pings(spark, [(1, 0, 0, 0.001, 9.0), (1, 2, 5, 5, 9.0)]),
        frame(spark, roads, schemas.SEGMENTS_SCHEMA),
    )
    half_lengths = [
        great_circle_km(0, 0, 0, end_lon) / 2 for end_lon in (0.004, 0.0085)
    ]
    assert_rows(
        pairs.select("ping_id", "road_id", "avg_distance"),
        [(0, 1, half_lengths[0]), (0, 2, half_lengths[1])],
    )


def test_detects_clock_offset_lasting_part_of_day(spark):
    offsets = {
        1: [0] * 20 + [HOUR] * 3,
        2: [0] * 20 + [HOUR],
        3: [-HOUR, -2 * HOUR],
        4: [-HOUR] * 5 + [0],
    }
    rows = [
        (100 * car + n, at(n), car, at(n + offset), "0", "0", 9.0)
        for car in offsets
        for n, offset in enumerate(offsets[car])
    ]
    assert_rows(
        feed.detect_clock_offsets(frame(spark, rows * 2, schemas.PINGS_SCHEMA)).drop(
            "arrival_date"
        ),
        [(1, 3, at(20), at(22), 3600.0), (3, 2, at(0), at(1), -3600.0)],
    )


def test_forecast_uses_oldest_training_year(spark):
    def get_last_forecast(first_year_rate: int) -> float:
        days = spark.range(7 * 365).selectExpr(
            f"explode(array_repeat(id, if(id < 365, {first_year_rate}, 3))) AS day"
        )
        reports = days.selectExpr(
            "'North' AS state",
            "timestamp_ntz '2015-01-01 12:00:00' + make_dt_interval(day) AS start_time",
        )
        return max(sorted_rows(forecast_daily_accidents(reports)))[-1]

    assert get_last_forecast(3) == pytest.approx(3, rel=0.02)
    assert get_last_forecast(1) > 3.5


def test_injected_blockages_are_flagged_but_daily_rush_hour_is_not(spark):
    blockages = {(2, 11), (5, 14)}
    rows = [
        (
            car,
            day * DAY + hour * HOUR + 20 * step,
            0,
            0.002,
            3.0 if hour == 6 or (day, hour) in blockages else 45.0,
        )
        for day, hour, car, step in product(
            range(7), (3, 6, 11, 14, 17), range(3), range(8)
        )
    ]
    matched = match_pings(
        pings(spark, rows), SegmentIndex(frame(spark, [ROAD], schemas.SEGMENTS_SCHEMA))
    )
    incidents_df = incidents.detect_incidents(
        matched, frame(spark, [], schemas.ACCIDENTS_SCHEMA)
    )
    assert_rows(
        incidents_df.select("start_time"),
        [(at(day * DAY + hour * HOUR),) for day, hour in blockages],
    )


def test_accident_impact_and_warnings_match_brute_force_on_dense_data(spark):
    rng = random.Random(2)
    positions = [(0, 0), (0.0001, 0), (0.0017, 0.0003), (0.0044, 0)]
    ping_rows = [
        (
            car,
            40 * step,
            *(
                positions[car % 4]
                if car % 3
                else [coord + rng.gauss(0, 0.0001) for coord in positions[car % 4]]
            ),
            float(step % 3),
        )
        for car, step in product(range(9), range(70))
    ]
    sites = [
        (f"A-{n % 14}", rng.randrange(0, 900, 40), rng.choice([0, 0.0001, 0.0002]), 0.0)
        for n in range(18)
    ]

    def find_nearby_pings(query_sites, radius_km):
        return [
            (ping, distance, 0 <= ping[1] - second <= 1800)
            for (_, second, *position), ping in product(query_sites, ping_rows)
            if (distance := great_circle_km(*position, *ping[2:4])) <= radius_km
        ]

    expected_impacts, expected_warnings = [], []
    for accident_id in {site[0] for site in sites}:
        accident_sites = sorted(site for site in sites if site[0] == accident_id)
        during, baseline = (
            [
                ping
                for ping, _, in_window in find_nearby_pings(accident_sites[:1], 0.2)
                if in_window == is_during
            ]
            for is_during in (True, False)
        )
        car_counts = [
            len({ping[0] for ping in during if ping[4] <= max_speed})
            for max_speed in (9, 0)
        ]
        expected_impacts.append(
            (
                accident_id,
                *car_counts,
                *(
                    sum(ping[4] for ping in group) / len(group)
                    for group in (during, baseline)
                ),
            )
        )
        matches_by_car = defaultdict(list)
        for ping, distance, in_window in find_nearby_pings(accident_sites, 0.5):
            if in_window:
                matches_by_car[ping[0]].append((ping[1], distance))
        for car, matches in matches_by_car.items():
            seconds, distances = zip(*matches)
            expected_warnings.append(
                (accident_id, car, at(min(seconds)), len(set(seconds)), min(distances))
            )

    reports = [
        {
            "accident_id": accident_id,
            "start_time": at(second),
            "start_lat": float(lat),
            "start_lng": lon,
        }
        for accident_id, second, lat, lon in sites
    ]
    assert_rows(
        traffic_impact(
            frame(spark, reports, schemas.ACCIDENTS_SCHEMA), pings(spark, ping_rows)
        ),
        expected_impacts,
    )
    base_epoch = 1_710_036_000
    site_rows = [
        (accident_id, float(lat), lon, (base_epoch + second) * 10**6)
        for accident_id, second, lat, lon in sites
    ]
    nearby_cars = find_nearby_cars(
        build_car_tracks(pings(spark, ping_rows)),
        frame(
            spark,
            site_rows,
            "accident_id string, site_lat double, site_lon double, site_micros bigint",
        ),
    )
    assert_rows(AccidentWarnings._combined(nearby_cars), expected_warnings)


def test_tracks_for_shared_car_id_match_sequential_greedy_linking(spark):
    rng, rows = random.Random(5), []
    for lat, start in ((0, 0), (0.0002, 0), (0.0006, 0.7), (0.01, 1), (5, 0)):
        rows += [
            (0, 880 + start + 2 * step, lat, 0.0003 * step, 9.0)
            for step in range(25)
            if rng.random() < 0.8
        ]
    rows += [(1, second, 0, 0, 0.0) for second in (0, 30, 61, 61)]
    rng.shuffle(rows)

    def distance_km(i, j):
        return great_circle_km(*rows[i][2:4], *rows[j][2:4])

    deduped_ids = [
        n
        for n in range(len(rows))
        if not any(
            rows[m][:2] == rows[n][:2] and distance_km(m, n) <= 0.05 for m in range(n)
        )
    ]
    gaps = {
        (a, b): round(1e6 * (rows[b][1] - rows[a][1]))
        for a, b in product(deduped_ids, deduped_ids)
        if rows[a][0] == rows[b][0]
    }
    successors = {}
    for _, a, b in sorted(
        (abs(gap - 2e6), *pair)
        for pair, gap in gaps.items()
        if 0 < gap <= 30e6 and distance_km(*pair) * 3.6e9 / gap <= 300
    ):
        if a not in successors and b not in successors.values():
            successors[a] = b
    expected = []
    for first_ping_id in set(deduped_ids) - set(successors.values()):
        ping_id, seq = first_ping_id, 0
        while ping_id is not None:
            expected.append(
                (ping_id, rows[ping_id][0], at(rows[ping_id][1]), first_ping_id, seq)
            )
            ping_id, seq = successors.get(ping_id), seq + 1
    assert_rows(untangle.build_vehicle_tracks(pings(spark, rows)), expected)


def test_finds_missing_road_across_antimeridian(spark):
    longitudes = [
        round((179.999 + 0.0004 * step + 180) % 360 - 180, 6) for step in range(6)
    ]
    rows = [
        (car, 2 * step + DAY * (car == 2), 10, lon, 10.0 * (car + 1))
        for car in range(3)
        for step, lon in enumerate(longitudes)
    ]
    rows += [
        (car, 500 + step, 0, 0.0002 * step, 9.0)
        for car in range(3)
        for step in range(9)
    ]
    rows += [(9, step, 20, 0.0001 * step, 9.0) for step in range(20)] + [
        (8, 0, 10, 179.999, 0.0)
    ]
    missing_roads = find_missing_roads(
        pings(spark, rows), frame(spark, [ROAD], schemas.SEGMENTS_SCHEMA)
    )
    assert_rows(
        missing_roads,
        [
            (
                0,
                10.0,
                179.999,
                great_circle_km(10, 179.999, 10, -179.999),
                18,
                3,
                2,
                20.0,
            )
        ],
    )


def test_connected_components_partitions_graph_with_thousands_of_edges(spark):
    components = connected_components(
        spark.range(3000).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert "Join" in components._jdf.queryExecution().optimizedPlan().toString()
    assert sorted_rows(components.groupBy("component").count().select("count")) == [
        (3001,)
    ]


def test_road_list_audit_reports_each_problem(spark):
    roads = [
        ROAD,
        ROAD,
        (2, "0", "97", "0", "-97.001", 50.0, None),
        (2, "0", "0", "0", "1", None, None),
        (None, "1", "1", "1.0", "1", 0.0, None),
        (3, "0", "n/a", "0", "0", 30.0, None),
    ]
    assert_rows(
        audit_road_list(frame(spark, roads, schemas.SEGMENTS_SCHEMA)).select(
            "road_id", "problem"
        ),
        [
            *[
                (2, problem)
                for problem in (
                    "reused_id",
                    "lost_sign",
                    "reused_id",
                    "no_limit",
                    "too_long",
                )
            ],
            *[(None, problem) for problem in ("no_id", "no_limit", "zero_length")],
            (3, "invalid_end"),
        ],
    )


def test_congestion_index_is_ratio_of_actual_to_free_flow_travel_time(spark):
    # The free-flow speed is 60. Three pings at 30, 30 and 0 cover the same distance as one free-flow ping.
    readings = [(2 * HOUR + step, 60.0) for step in range(4)] + [
        (6 * HOUR, 30.0),
        (6 * HOUR + 1, 30.0),
    ]
    readings += [(6 * HOUR + 2, 0.0), (6 * HOUR + 3, 255.0)]
    rows = [(1, second, 0, 0.002, speed) for second, speed in readings]
    matched = match_pings(
        pings(spark, rows), SegmentIndex(frame(spark, [ROAD], schemas.SEGMENTS_SCHEMA))
    )
    assert_rows(
        congestion_index(matched),
        [("Mill Lane", 4, 4, 60.0, 1.0), ("Mill Lane", 8, 3, 20.0, 3.0)],
    )
