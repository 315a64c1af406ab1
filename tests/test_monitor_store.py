"""Tests for revised intervals, bounded state and retention in the streaming monitor, using synthetic messages."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from lanewise import schemas
from lanewise.operators.nearest import SegmentIndex
from lanewise.sources.storage import DoubleBufferedJsonStore
from lanewise.sources.tables import read_table
from lanewise.streaming import sql as stream_sql
from lanewise.streaming.jobs import MicroBatch
from lanewise.streaming.memory import BatchStateTable
from lanewise.streaming.monitor import vehicle_monitor
from lanewise.streaming.topic import decode_for_storage
from lanewise.vehicles import monitor, retention, sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    frame,
    sorted_rows,
    write_tables,
)
from tests.test_live_jobs import StreamInputFolder, message

ROADS = [(1, "0", "0", "0", "0.004", 50.0, "Mill Lane")]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return SegmentIndex(frame(spark, ROADS, schemas.SEGMENTS_SCHEMA)).store(
        f"{tmp_path_factory.mktemp('roads')}/index"
    )


class MonitorHarness:
    """Run a monitor with its own topic, store and checkpoint, restarting it for each batch of messages."""

    def __init__(self, index, folder: Path, **external_targets):
        self.spark = index.spark
        self.index = index
        self.folder = folder
        self.sent = []
        self.inbox = StreamInputFolder(self.spark, folder / "in")
        self.targets = monitor.MonitorTargets(f"{folder}/out", **external_targets)
        self.store = self.targets.store(self.spark)

    def job(self, **options):
        return vehicle_monitor(
            self.inbox.stream,
            self.index,
            self.targets,
            f"{self.folder}/checkpoint",
            **options,
        )

    def receive(self, *messages, **options) -> None:
        self.sent += messages
        self.inbox.deliver(*messages)
        self.job(**options).catch_up()

    def records(self) -> list[tuple]:
        return sorted_rows(monitor.union_outputs(self.targets.read(self.spark)))

    def files(self, seconds: float) -> list[str]:
        """Return the table name of each data file in the arrival date partition for the given time."""
        return sorted(
            path.parts[-4]
            for path in self.folder.glob(
                f"out/**/arrival_date={at(seconds).date()}/*/part-*"
            )
        )

    def assert_as_if_in_order(self) -> None:
        data_dir = write_tables(
            self.folder / f"data-{len(self.sent)}",
            ping_messages=self.sent,
            road_segments=ROADS,
        )
        assert_matches_sql(
            monitor.union_outputs(self.targets.read(self.spark)),
            stream_sql.VEHICLE_MONITOR,
            data_dir,
        )


def test_state_stays_bounded_across_batches_and_restarts(index, tmp_path):
    harness = MonitorHarness(index, tmp_path)
    state_snapshots = []
    empty_df = decode_for_storage(frame(harness.spark, [], schemas.MESSAGES_SCHEMA))
    for batch_id in range(50):
        batch = MicroBatch(batch_id, empty_df, is_empty=True)
        if batch_id % 24 == 0:
            harness.sent.append(message(batch_id, at(batch_id), 1, 70))
            batch_df = decode_for_storage(
                frame(harness.spark, harness.sent[-1:], schemas.MESSAGES_SCHEMA)
            )
            handler = harness.job()._handler
            batch = MicroBatch(batch_id, batch_df, is_empty=False)
        handler(batch)
        state_paths = [
            *tmp_path.glob("checkpoint/**/[!.]*"),
            *tmp_path.glob("out/_claims/**/[!.]*"),
        ]
        state_snapshots.append(
            sorted(path for path in state_paths if path.suffix != ".parquet")
        )
    assert (
        state_snapshots[-1] == state_snapshots[1]
        and harness.spark.read.parquet(f"{tmp_path}/checkpoint/journal").count() == 1
    )
    harness.assert_as_if_in_order()


def test_state_table_uses_two_slots_and_is_idempotent_on_replay(spark, tmp_path):
    state_table = BatchStateTable(str(tmp_path), "id bigint")
    for batch_id in (3, 4, 4, 9, 10):
        state_table.write(
            state_table.read(spark, batch_id).union(
                spark.range(batch_id, batch_id + 1)
            ),
            batch_id,
        )
    assert_rows(state_table.read(spark, 11), [(3,), (4,), (9,), (10,)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "slot-0",
        "slot-1",
        "turn",
    ]


def test_json_store_returns_previous_value_after_partial_write(spark, tmp_path):
    store = DoubleBufferedJsonStore(spark, str(tmp_path))
    for value in "abc":
        store.write(value)
    (tmp_path / "0").write_text('[2, "')
    assert store.read() == "b"
    store.write("d")
    assert store.read() == "d"
