"""Test sweep-line aggregation over event bursts against a cross join of events and pings, using synthetic data."""

from __future__ import annotations

import random

import pytest

from lanewise.functions.clock import SECOND
from lanewise.operators.bursts import (
    aggregate_traffic_after_events,
    aggregate_all_time_traffic,
)
from tests.support import assert_rows, frame, great_circle_km

TRACKS_SCHEMA = (
    "car_id bigint, latitude double, longitude double, micros bigint, speed double"
)
SITES_SCHEMA = "site_lat double, site_lon double, site_micros bigint"
KM, SPAN = 0.2, 20 * SECOND


def run_traffic_after(spark, pings, sites):
    return aggregate_traffic_after_events(
        frame(spark, pings, TRACKS_SCHEMA), frame(spark, sites, SITES_SCHEMA), KM, SPAN
    )


def brute_force_traffic_after(pings, sites):
    for lat, lon, start in sites:
        matches = [
            (car, speed)
            for car, *coords, micros, speed in pings
            if 0 <= micros - start <= SPAN and great_circle_km(lat, lon, *coords) <= KM
        ]
        if matches:
            cars = {car for car, _ in matches}
            stopped_cars = {car for car, speed in matches if speed == 0}
            yield lat, lon, start, len(cars), len(stopped_cars), len(matches), sum(
                speed for _, speed in matches
            )


@pytest.mark.parametrize("longitude", [8.0, 180.0])
def test_dense_event_cluster_matches_brute_force(shuffling_spark, longitude):
    """Use timestamps on a quarter-second grid around the Unix epoch so that many pings fall on window boundaries."""
    rng = random.Random(longitude)

    def random_point(degrees):
        return (
            rng.uniform(-degrees, degrees),
            (longitude + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )

    def random_micros(seconds):
        return rng.randint(-4 * seconds, 4 * seconds) * SECOND // 4 + rng.choice(
            [0, 0, 0, 1]
        )

    locations = [random_point(0.0002) for _ in range(30)]
    sites = sorted(
        {(*rng.choice(locations), random_micros(30)) for _ in range(300)}
        | {(1.0, 1.0, 0)}
    )
    pings = [
        (
            rng.randrange(120),
            *random_point(0.002),
            random_micros(60),
            rng.choice([0.0, 7.5, 50.0]),
        )
        for _ in range(900)
    ]
    assert_rows(
        run_traffic_after(shuffling_spark, pings, sites),
        brute_force_traffic_after(pings, sites),
    )

    locations_df = frame(
        shuffling_spark, [*locations, (1.0, 1.0)], "site_lat double, site_lon double"
    )
    nearby_speeds = {
        location: [
            ping[4] for ping in pings if great_circle_km(*location, *ping[1:3]) <= KM
        ]
        for location in locations
    }
    assert_rows(
        aggregate_all_time_traffic(
            frame(shuffling_spark, pings, TRACKS_SCHEMA), locations_df, KM
        ),
        [
            (*location, len(speeds), sum(speeds))
            for location, speeds in nearby_speeds.items()
        ],
    )


def test_pings_near_cluster_radius_boundary_are_resolved_in_finer_cells(spark):
    rng = random.Random(5)
    locations = [
        (rng.uniform(0, 1e-4), rng.uniform(0, 1e-4) * rng.choice([1, 0.1]))
        for _ in range(500)
    ]
    sites = [(*location, rng.randrange(SPAN)) for location in locations]
    road_points = [(rng.uniform(0.00175, 0.00195), 5e-5) for _ in range(400)]
    pings = [
        (rng.randrange(90), *point, rng.randrange(2 * SPAN), rng.choice([0.0, 50.0]))
        for point in road_points
    ]
    assert_rows(
        run_traffic_after(spark, pings, sites), brute_force_traffic_after(pings, sites)
    )
    all_time_df = aggregate_all_time_traffic(
        frame(spark, pings, TRACKS_SCHEMA),
        frame(spark, locations, "site_lat double, site_lon double"),
        KM,
    )
    expected = [
        (
            *location,
            sum(great_circle_km(*location, *point) <= KM for point in road_points),
        )
        for location in locations
    ]
    assert_rows(all_time_df.drop("speeds"), expected)


def test_returning_car_is_counted_at_most_once_per_window(spark):
    pings = [
        (1, 0.0, 0.0, 2 * SECOND, 0.0),
        (1, 0.0, 0.0, 30 * SECOND, 40.0),
        (2, 0.0, 0.0, 19 * SECOND, 10.0),
    ]
    sites = [(0.0, 0.0, second * SECOND) for second in (2, 3, 10, 19)]
    assert_rows(
        run_traffic_after(spark, pings, sites).drop("site_lat", "site_lon"),
        [
            (2 * SECOND, 2, 1, 2, 10.0),
            (3 * SECOND, 1, 0, 1, 10.0),
            (10 * SECOND, 2, 0, 2, 50.0),
            (19 * SECOND, 2, 0, 2, 50.0),
        ],
    )


def test_no_events_returns_no_rows(spark):
    assert run_traffic_after(spark, [(1, 0.0, 0.0, 0, 5.0)], []).isEmpty()
