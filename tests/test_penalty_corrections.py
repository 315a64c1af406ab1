"""Tests for corrections to penalties that were already sent, using synthetic messages and faults."""

from __future__ import annotations

from datetime import date

import pytest

from lanewise import schemas
from lanewise.operators.nearest import SegmentIndex
from lanewise.sources.tables import ParquetTable
from lanewise.vehicles import corrections
from lanewise.vehicles.corrections import PENALTY_SCHEMA, PenaltyLedger
from lanewise.vehicles.feed import ArrivalDates
from tests.support import assert_rows, at, frame
from tests.test_live_jobs import SECONDS_PER_DAY, message
from tests.test_monitor_store import ROADS, MonitorHarness

ENTRY_COLUMNS = ("car_id", "revision", "action", "speed_before", "speed")


@pytest.fixture
def ledger(tmp_path):
    return PenaltyLedger(
        ParquetTable(f"{tmp_path}/sent"), ParquetTable(f"{tmp_path}/corrections")
    )


def make_penalties(spark, speed_by_car: dict, day: int = 0):
    """Build a DataFrame with one penalty per car at the given speed, with a null road name."""
    rows = [
        (at(day * SECONDS_PER_DAY), car_id, None, 50.0, speed, at(0))
        for car_id, speed in speed_by_car.items()
    ]
    return frame(spark, rows, PENALTY_SCHEMA)


def test_late_messages_correct_already_sent_penalties(spark, ledger, tmp_path):
    index = SegmentIndex(frame(spark, ROADS, schemas.SEGMENTS_SCHEMA)).store(
        f"{tmp_path}/index"
    )
    harness = MonitorHarness(index, tmp_path, penalty_table=ledger.penalties)
    harness.receive(
        message(1, at(1), 1, 70),
        message(2, at(2), 2, 70),
        message(3, at(SECONDS_PER_DAY), 3, 70),
    )
    harness.receive(message(4, at(3), 1, 90))
    posted_df = ledger.reconcile(
        harness.store, clock=lambda: at(2 * SECONDS_PER_DAY)
    ).posted
    assert_rows(
        posted_df,
        [
            (
                at(0),
                1,
                "Mill Lane",
                50.0,
                1,
                "raised",
                70.0,
                90.0,
                at(2 * SECONDS_PER_DAY),
            )
        ],
    )
    assert_rows(
        ledger.in_force(spark).select("car_id", "speed"),
        [(1, 90.0), (2, 70.0), (3, 70.0)],
    )
