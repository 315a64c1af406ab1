"""Measure the impact of accidents on nearby traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.accidents.enrich import filter_complete_accidents
from lanewise.functions.clock import MINUTE
from lanewise.functions.traffic import is_plausible
from lanewise.operators.bursts import (
    aggregate_traffic_after_events,
    aggregate_all_time_traffic,
)
from lanewise.operators.proximity import SITE
from lanewise.operators.ranking import first_per_group
from lanewise.plans.joins import join_lookup
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.vehicles.tracks import build_car_tracks

_LOCATION_COLUMNS = SITE[:2]


def traffic_impact(
    accidents: DataFrame,
    pings: DataFrame,
    radius_km: float = 0.2,
    window_minutes: int = 30,
) -> DataFrame:
    """Return nearby car counts and mean speed in each accident's first ``window_minutes``, with the baseline speed.

    The baseline requires the full history of nearby pings. It is aggregated once per location, and only for the
    few locations with pings during an accident; the accident's own pings are then subtracted. Accidents close in
    space and time are processed together, so dense clusters do not cause a fan-out of ping rows.
    """
    reports_df = filter_complete_accidents(accidents).selectExpr(
        "accident_id",
        "latitude AS site_lat",
        "longitude AS site_lon",
        "micros AS site_micros",
    )
    tracks_df, earliest_reports = run_concurrently(
        pings.sparkSession,
        [
            lambda: materialize(
                build_car_tracks(pings).where(is_plausible()).drop("ts")
            ).frame,
            lambda: materialize(
                first_per_group(
                    reports_df, ["accident_id"], ["site_micros", *_LOCATION_COLUMNS]
                )
            ),
        ],
    )
    accident_traffic = materialize(
        aggregate_traffic_after_events(
            tracks_df,
            earliest_reports.frame.select(*SITE).distinct(),
            radius_km,
            window_minutes * MINUTE,
        )
    )
    all_time_df = aggregate_all_time_traffic(
        tracks_df,
        accident_traffic.frame.select(*_LOCATION_COLUMNS).distinct(),
        radius_km,
    ).toDF(*_LOCATION_COLUMNS, "all_pings", "all_speeds")
    return join_lookup(
        earliest_reports.frame,
        materialize(accident_traffic.frame.join(all_time_df, _LOCATION_COLUMNS)),
        SITE,
    ).selectExpr(
        "accident_id",
        "cars",
        "stopped_cars",
        "speeds / pings AS speed_during",
        "try_divide(greatest(all_speeds - speeds, 0), all_pings - pings) AS speed_otherwise",
    )
