"""Tests for route preparation, simplification and similarity, checked against ElementTree and brute force."""

from __future__ import annotations

import json
import math
from collections import Counter
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from lanewise.routes import preparation, queries, sql
from lanewise.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, data_folder, sorted_rows


@pytest.fixture(params=["awkward", "ordinary"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_folder("sf0.01")


def track_points(data_dir: str) -> dict[str, list[tuple]]:
    tracks = {}
    for row in pq.read_table(f"{data_dir}/gpx_tracks.parquet").to_pylist():
        try:
            elements = ElementTree.fromstring(row["gpx_text"]).findall(".//{*}trkpt")
        except ElementTree.ParseError:
            continue
        tracks[row["file_name"]] = [
            (seq, point.get("lat") or None, point.get("lon") or None)
            for seq, point in enumerate(elements)
        ]
    return tracks


def test_prepared_routes_preserve_all_track_points_in_order(spark, data_dir, tmp_path):
    files_df = read_table(spark, data_dir, "gpx_tracks")
    tracks = track_points(data_dir)
    points_df = preparation.prepare_routes(files_df, str(tmp_path))
    assert_rows(
        points_df.drop("speed"),
        [(name, *point) for name, track in tracks.items() for point in track],
    )
    written_routes = {
        row["file_name"]: json.loads(row["json_text"])
        for row in pq.read_table(tmp_path / "routes").to_pylist()
    }
    assert {
        name: [point["lat"] for point in route]
        for name, route in written_routes.items()
    } == {name: [point[1] for point in track] for name, track in tracks.items()}
    quarantined_count = (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        if (tmp_path / "quarantine").exists()
        else 0
    )
    assert quarantined_count == files_df.count() - len(tracks)


def test_planned_speeds_are_uniform_and_depend_only_on_the_seed(spark, tmp_path):
    files_df = read_table(spark, data_folder("sf0.01"), "gpx_tracks")
    baseline_rows, repartitioned_rows, other_seed_rows = (
        sorted_rows(preparation.prepare_routes(source_df, f"{tmp_path}/{name}", seed))
        for name, source_df, seed in (
            ("first", files_df, 1),
            ("again", files_df.repartition(7), 1),
            ("other", files_df, 2),
        )
    )
    assert baseline_rows == repartitioned_rows != other_seed_rows
    speed_counts = Counter(row[-1] for row in baseline_rows)
    assert set(speed_counts) == set(range(20, 71))
    # Chi-squared test with 50 degrees of freedom: a uniform sample exceeds 100 with probability below 1e-4.
    assert (
        sum(
            (count - len(baseline_rows) / 51) ** 2 / (len(baseline_rows) / 51)
            for count in speed_counts.values()
        )
        < 100
    )


def reference_simplify_track(points: list[tuple]) -> list[tuple]:
    def project(point):
        delta_lon = (point[2] - points[0][2] + 180) % 360 - 180
        return complex(
            111195 * math.cos(math.radians(points[0][1])) * delta_lon,
            111195 * (point[1] - points[0][1]),
        )

    def distance_to_segment(point, start, end):
        fraction = (
            min(1, max(0, ((point - start) / (end - start)).real))
            if end != start
            else 0
        )
        return abs(point - start - fraction * (end - start))

    def douglas_peucker(first, last):
        distances = [
            distance_to_segment(
                project(point), project(points[first]), project(points[last])
            )
            for point in points[first + 1 : last]
        ]
        if not distances or max(distances) <= 10:
            return []
        split_index = first + 1 + distances.index(max(distances))
        return [
            *douglas_peucker(first, split_index),
            split_index,
            *douglas_peucker(split_index, last),
        ]

    return (
        [points[i] for i in {0, *douglas_peucker(0, len(points) - 1), len(points) - 1}]
        if points
        else []
    )


def as_numbers(track: list[tuple]) -> list[tuple]:
    parsed_points = []
    for seq, lat, lon in track:
        try:
            parsed_points.append((seq, float(lat), float(lon)))
        except (TypeError, ValueError):
            continue
    return parsed_points


def test_simplified_tracks_match_recursive_douglas_peucker(spark, data_dir):
    expected = [
        (name, *point)
        for name, track in track_points(data_dir).items()
        for point in reference_simplify_track(as_numbers(track))
    ]
    assert_rows(queries.track_simplification(spark, data_dir), expected)


def test_approx_similar_routes_match_all_pairs_comparison(shuffling_spark, data_dir):
    assert_matches_sql(
        queries.approx_similar_routes(shuffling_spark, data_dir),
        sql.ALL_SIMILAR_ROUTES,
        data_dir,
    )
