"""Small, seeded, synthetic input tables that cover edge cases.

The towns lie on the equator, across the antimeridian and near the North Pole. The pings are heavily
skewed towards one tracker id and one position, and many time gaps fall exactly on a rule's threshold.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Iterator, Sequence

from lanewise.schemas import ACCIDENT_FIELDS, SEGMENT_TYPES
from tests.support import at

TOWNS = ((0.0, 10.0), (52.0, 179.994), (89.9, -40.0))
BLOCK_DEGREES = 0.004
ROAD_NAMES = (
    "High Street",
    "High Street ",
    'Old "A=1", back\\way',
    "Ørsted Allé",
    "",
    None,
)
BAD_COORDINATES = (None, "", "NaN", "n/a", "1,5", "91", "1d", "0x1p2", "1\n")
GAP_SECONDS = (2, 2, 2, 2, 2, 2, 2, 2, 1, 5, 5.000001, 0.5, 30, 30.000001)
DELAY_SECONDS = (0.2,) * 24 + (45, 599, 600, 600.000001, -600, -600.000001, 90_000)


def _offset_position(town: int, north: float, east: float) -> tuple[float, float]:
    lat, lon = TOWNS[town]
    lon += east * BLOCK_DEGREES / math.cos(math.radians(lat))
    return round(lat + north * BLOCK_DEGREES, 6), round((lon + 180) % 360 - 180, 6)


def _make_segments(rng: random.Random) -> list[tuple]:
    rows = []
    for town in range(len(TOWNS)):
        corners = {
            (north, east): _offset_position(town, north + rng.random() / 9, east)
            for north in range(3)
            for east in range(4)
        }
        for (north, east), start in corners.items():
            for neighbour, name in (
                ((north, east + 1), ROAD_NAMES[north + town]),
                ((north + 1, east), ROAD_NAMES[east + 2]),
            ):
                if neighbour in corners:
                    speed_limit = (
                        (50.0, 30.0, 100.0)[north]
                        if neighbour[0] == north
                        else rng.choice((40.0, 0.0, None))
                    )
                    rows.append(
                        (
                            len(rows) + 1,
                            *map(str, (*start, *corners[neighbour])),
                            speed_limit,
                            name,
                        )
                    )
    first, second = rows[0], rows[2]
    return [
        *rows,
        first,
        (first[0], *first[1:5], 70.0, "Relisted"),
        (second[0], *rows[20][1:]),
        (900, *second[3:5], *second[1:3], 20.0, "Opposite carriageway"),
        (None, "0.0121", "10.0", "0.0123", "1.0004e1", 50.0, "No id"),
        (901, " 5 ", "5", "5.0", "+5", 120.0, "Point"),
        (902, "52.0", "-179.994", "52.0", "10", 50.0, "Mistyped"),
        (903, "tbd", "1", "1", None, 50.0, "Broken"),
    ]


def _simulate_drive(
    rng: random.Random, car_id: int | None, start: float, town: int, grid_row: int
) -> Iterator[dict]:
    event_time, east = start, 0.0
    for step in range(60):
        is_stopped = 20 <= step < 36
        event_time += (
            rng.choice(GAP_SECONDS) if step != 45 else rng.choice((2, 300, 300.000001))
        )
        east += 0 if is_stopped else 0.07
        lat, lon = _offset_position(
            town, grid_row + rng.gauss(0.05, 0.02), min(east, 3.1) + rng.gauss(0, 0.01)
        )
        speed = (
            0.0
            if is_stopped
            else rng.choice(
                (40.0, 60.0, 60.1, 75.5, 75.5, 112.0, 130.0, None, -1.0, 255.0)
            )
        )
        yield {
            "received_at": at(event_time + rng.choice(DELAY_SECONDS)),
            "car_id": car_id,
            "ts": at(event_time),
            "lat": str(lat),
            "lon": str(lon),
            "speed": speed,
        }


def _make_pings(rng: random.Random) -> list[dict]:
    rows = []
    for trip in range(9):
        start = 840 + 86_400 * (trip // 3) + 400 * (trip % 3)
        for car_id in (0, 0, 1 + trip % 3, 4, 5 + trip, None)[: 6 if trip < 2 else 5]:
            rows += _simulate_drive(
                rng,
                car_id,
                start + rng.randrange(8),
                trip % 3,
                0 if car_id != 0 else rng.randrange(3),
            )
    for row in rng.sample(rows, 500):
        rows.append(
            {
                **row,
                **rng.choice(
                    (
                        {"lat": "0", "lon": "-0.0"},
                        {"lat": "0", "lon": "0"},
                        {"speed": 99.0},
                        {"received_at": at(2000)},
                    )
                ),
            }
        )
    for row in rng.sample(rows, 120):
        row.update(
            rng.choice(
                (
                    {"lat": rng.choice(BAD_COORDINATES)},
                    {"lon": f" {row['lon']} "},
                    {"ts": None},
                    {"lat": "-89.5"},
                    {"ts": at(-2e9)},
                )
            )
        )
    rng.shuffle(rows)
    pings = [{**row, "ping_id": ping_id} for ping_id, row in enumerate(rows)]
    return pings + rng.sample(pings, 50) + [pings[0]] * 200


def _messages(pings: Sequence[dict]) -> list[tuple]:
    def to_payload(ping: dict) -> str:
        timestamp = ping["ts"] and ping["ts"].isoformat()
        return json.dumps(
            {
                "speed": ping["speed"],
                "lat": ping["lat"],
                "lon": ping["lon"],
                "car_id": ping["car_id"],
                "timestamp": timestamp,
            }
        )

    valid_coords = '"lat": "0.001", "lon": "10.001"'
    edge_case_payloads = [
        None,
        "",
        "42",
        "null",
        "{}",
        "keepalive",
        '{"lat": "1", "lon"',
        f"[{{{valid_coords}}}]",
        f"{{{valid_coords}}} tail",
        f"{{{valid_coords}}}{{}}",
        f'{{{valid_coords}}}],"x":[1',
        "{'lat': '1', 'lon': '2'}",
        '{"LAT": "1", "lon": "2"}',
        '{"lat": true, "lon": {"a": 1}}',
        '{"lat": "true", "lon": "[1]"}',
        ' {"lat": 0.0, "lon": 10, "nested": {"speed": 5}}\n',
        f'{{{valid_coords}, "speed": "80", "car_id": "7", "timestamp": 5}}',
        f'{{{valid_coords}, "car_id": 7.5, "timestamp": "2024-02-30T00:00:00"}}',
        f'{{{valid_coords}, "car_id": 9223372036854775807, "speed": 1e2, "timestamp": "2024-03-10T02:00:01.123456789"}}',
        f'{{{valid_coords}, "car_id": 9223372036854775808, "timestamp": "2024-03-10 02:00:01"}}',
    ]
    messages = [(ping["received_at"], to_payload(ping)) for ping in pings[:1500]] + [
        (at(5), text) for text in edge_case_payloads
    ]
    return [(message_id, *message) for message_id, message in enumerate(messages)]


def _make_accidents(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(420):
        on_road = i % 2 == 0
        start = (
            rng.choice((600, 900, 1200, 1500, 8100, 87_500))
            + rng.choice((0, 0, 1, 333.5))
            if on_road
            else -86_400 * rng.randrange(800)
        )
        lat, lon = _offset_position(
            rng.randrange(3),
            rng.choice((0, 0, 1, rng.uniform(0, 9))),
            rng.choice((1.4, rng.uniform(0, 9))),
        )
        row = {
            "accident_id": f"A-{i if i % 7 else i // 21}",
            "feed": rng.choice(("patrol", " camera", "")),
            "severity": rng.choice((1, 2, 2, 3, 4, 9)),
            "start_time": at(start),
            "end_time": at(start + rng.choice((-60, 0, 600.5, 1800, 3600, 4e6))),
            "start_lat": rng.choice((lat,) * 12 + (999.0, -0.0)),
            "start_lng": lon,
            "description": rng.choice(('Said "slow", then 🚗', "x")),
            "street": rng.choice(ROAD_NAMES),
            "city": f"City {int(rng.expovariate(0.08))}",
            "county": rng.choice(("Lake", "lake", "")),
            "state": rng.choice(("North", "North", "north ", "Süd")),
            "temperature_f": rng.choice((31.9, 32.0, 41.0, 50.0, -99.0, 140.0, 77.7)),
            "weather_condition": rng.choice(("Rain", "rain ", " ", "Fair")),
            "junction": rng.random() < 0.3,
        }
        rows.append(
            {
                name: None if rng.random() < 0.03 else value
                for name, value in row.items()
            }
        )
    return rows + rng.sample(rows, 20)


def _to_csv_text(
    header: Sequence[str], records: Sequence[Sequence], line_terminator: str
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *records, []])
    return buffer.getvalue()


def _make_accident_files(rng: random.Random, accidents: Sequence[dict]) -> list[tuple]:
    header = [field[0] for field in ACCIDENT_FIELDS]
    files = []
    for i in range(8):
        records = [
            [row.get(name) for _, name, _ in ACCIDENT_FIELDS]
            for row in rng.sample(accidents, 30)
        ]
        records += [
            [records[0][0], "x", "high", "2024-02-30 10:00:00"],
            ["B-1", "", i % 5, "2024-03-10T02:30:00.123456789", "unknown"],
        ]
        column_names = [name.lower() for name in header] if i % 2 else header
        files.append(
            (
                f"a{i * 5 % 8}.csv",
                at(i // 2),
                _to_csv_text(column_names, records, "\r\n" if i % 3 else "\n"),
            )
        )
    return [*files, ("empty.csv", at(0), ""), ("header.csv", at(0), ",".join(header))]


def _make_segment_files(rng: random.Random, segments: Sequence[tuple]) -> list[tuple]:
    files = []
    for i in range(10):
        records = [
            [*row[:5], rng.choice((row[5], 50, 90, "", "50 km/h")), row[6]]
            for row in rng.choices(segments[:6] + segments[-9:], k=9)
        ]
        records += [
            ["R1", 1, 1, 1, 1, 50, "Bad id"],
            [2, 1, 1],
            [1000, 1, 1, 1, 1, 50, "New", "extra"],
        ]
        files.append(
            (
                f"s{i * 3 % 10}.csv",
                at((-1e6, 900, 900, 1000, 90_000)[i % 5]),
                _to_csv_text(list(SEGMENT_TYPES), records, "\r\n"),
            )
        )
    return [*files, ("header.csv", at(0), "ID,Name\n")]


def _make_route_files(rng: random.Random) -> list[tuple]:
    def make_route(town: int, length: int) -> list:
        positions = (
            _offset_position(town, 0.03, step * 0.11) for step in range(length)
        )
        return [
            {
                "lat": str(lat),
                "lon": str(lon),
                "speed": rng.choice((0, 0, 45, 61, None)),
            }
            for lat, lon in positions
        ]

    edge_case_points = [
        {"lat": 0.001, "lon": 10, "speed": "9"},
        None,
        7,
        "text",
        [1],
        {},
        {"lat": "", "lon": True, "speed": 2.5},
    ]
    routes = [
        make_route(0, 28),
        make_route(0, 28),
        make_route(0, 28)[::-1],
        make_route(0, 25),
        make_route(1, 28),
        make_route(2, 9),
        [],
        edge_case_points + make_route(0, 3),
    ]
    texts = [
        json.dumps(points, indent=i % 2 or None) for i, points in enumerate(routes)
    ]
    return [
        (f"r{i}.json", text)
        for i, text in enumerate(
            [*texts, texts[0][:-1], texts[0] + "]", "{}", "", "null"]
        )
    ]


def _make_gpx_files() -> list[tuple]:
    def make_track_points(town: int, count: int) -> str:
        positions = (
            _offset_position(town, 0.2 * math.sin(step / 3), step * 0.08)
            for step in range(count)
        )
        return "".join(
            f'<trkpt lat="{lat}" lon="{lon}"><ele>1</ele></trkpt>'
            for lat, lon in positions
        )

    edge_case_points = '<trkpt/><trkpt lon="" lat=" 1 "/><!-- <trkpt lat="9" lon="9"/></gpx> --><trkpt lat="x" lon="2"/>'
    valid_gpx = (
        '<?xml version="1.0"?>\n<gpx xmlns="urn:test"><wpt lat="1" lon="1"/>'
        f"<trk><trkseg>{make_track_points(0, 40)}</trkseg></trk></gpx>\n"
    )
    texts = [
        valid_gpx,
        f"<gpx><trk><trkseg>{edge_case_points}{make_track_points(1, 30)}</trkseg><trkseg/></trk>"
        f"<trk/><trk><trkseg>{make_track_points(1, 1)}</trkseg></trk></gpx>",
        '<g:gpx xmlns:g="urn:test"><g:trk><g:trkseg><g:trkpt lat="1" lon="2"/></g:trkseg></g:trk></g:gpx><!-- end -->',
        '<gpx><rte><rtept lat="1" lon="1"/></rte></gpx>',
        valid_gpx[:-9],
        valid_gpx + "tail",
        valid_gpx.replace("<ele>1", "<ele>&"),
        "",
    ]
    return [(f"t {i}+%.gpx", text) for i, text in enumerate(texts)]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    segments = _make_segments(rng)
    pings = _make_pings(rng)
    accidents = _make_accidents(rng)
    return {
        "road_segments": segments,
        "pings": pings,
        "ping_messages": _messages(pings),
        "accidents_raw": accidents,
        "accident_files": _make_accident_files(rng, accidents),
        "segment_files": _make_segment_files(rng, segments),
        "route_files": _make_route_files(rng),
        "gpx_tracks": _make_gpx_files(),
    }
