"""Tests for road list updates, including while the monitor is running, using synthetic roads and messages."""

from __future__ import annotations

import pytest

from lanewise import schemas
from lanewise.roads.editions import RoadEditions, upsert_road_list
from lanewise.streaming.monitor import vehicle_monitor
from lanewise.vehicles.monitor import MonitorTargets
from tests.support import assert_rows, at, frame

HEADER = "id,lat,lon,lat,lon,limit,name\n"


def road(road_id: int | None, speed_limit: float, name: str) -> tuple:
    return road_id, "0", "0", "0", "1", speed_limit, name


def test_upsert_replaces_all_rows_for_id_with_latest_valid_record(shuffling_spark):
    existing_roads = [
        road(1, 50.0, "A"),
        road(1, 70.0, "A"),
        road(2, 50.0, "B"),
        road(None, 30.0, "C"),
    ]
    update_files = [
        ("z.csv", at(0), f"{HEADER}1,0,0,0,1,10,Old\n3,0,0,0,1,80,New"),
        (
            "a.csv",
            at(9),
            f"{HEADER}1,0,0,0,1,20,A\n1,0,0,0,1,30,A\n2,0,n/a,0,1,90,B\n,0,0,0,1,90,C",
        ),
    ]
    upserted_df = upsert_road_list(
        frame(shuffling_spark, existing_roads, schemas.SEGMENTS_SCHEMA),
        frame(shuffling_spark, update_files, schemas.CSV_FILES_SCHEMA),
    )
    assert_rows(
        upserted_df, [road(1, 30.0, "A"), road(3, 80.0, "New"), *existing_roads[2:]]
    )


def test_current_raises_when_no_version_exists(spark, tmp_path):
    assert not RoadEditions.exists(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no road list"):
        RoadEditions(spark, str(tmp_path)).current()
