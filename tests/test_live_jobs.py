"""Tests for late messages, idle topics and backfills in streaming jobs. All messages are synthetic."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from datetime import timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from lanewise import cli, schemas
from lanewise.functions.clock import utc_now
from lanewise.session import configure_rocksdb_state_store
from lanewise.sources.tables import ParquetTable
from lanewise.sources.topics import MESSAGE_BYTES, FolderTopic
from lanewise.streaming.accidents import AccidentWarnings
from lanewise.streaming.jobs import MicroBatch, StreamJob
from lanewise.streaming.monitor import vehicle_monitor
from lanewise.streaming.progress import batch_log, compute_hourly_health
from lanewise.streaming.status import RoadStatusBoard
from lanewise.streaming.topic import decode_for_storage
from lanewise.vehicles import monitor
from tests.support import arrow_table, assert_rows, at, frame

SECONDS_PER_DAY = 86_400


class StreamInputFolder:
    """Input directory for a Parquet file streaming source."""

    def __init__(self, spark, folder, schema: str = schemas.MESSAGES_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, *rows) -> None:
        pq.write_table(
            arrow_table(rows, self.schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def message(
    message_id: int, received_at, car_id: int, speed: float, ts: float | None = None
) -> tuple:
    ping = {
        "lat": "0",
        "lon": "0.001",
        "speed": speed,
        "car_id": car_id,
        "timestamp": at(message_id if ts is None else ts).isoformat(),
    }
    return message_id, received_at, json.dumps(ping)


def wait_for(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 180
    while not condition() and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()


@pytest.fixture
def roads(spark):
    return frame(
        spark, [(1, "0", "0", "0", "0.004", 50.0, "Mill Lane")], schemas.SEGMENTS_SCHEMA
    )


def test_late_message_produces_penalty_and_interval_split_across_batches_counts_once(
    spark, roads, tmp_path
):
    source = StreamInputFolder(spark, tmp_path / "in")
    penalty_table = ParquetTable(f"{tmp_path}/copies")
    targets = monitor.MonitorTargets(f"{tmp_path}/out", penalty_table=penalty_table)
    job = vehicle_monitor(source.stream, roads, targets, f"{tmp_path}/checkpoint")
    source.deliver(message(1, at(71), 1, 70), message(2, at(72), 2, 0))
    job.catch_up()
    assert targets.read(spark)["traffic"].count() == 2
    # Car 1 speeds up, car 2's stationary ping is resent with a nonzero speed, and car 3's message is a minute late.
    source.deliver(
        message(3, at(73), 1, 90),
        message(4, at(74), 2, 30, ts=2),
        message(5, at(12), 3, 80),
    )
    job.finish()
    expected_penalties = [(at(70), 1, 90.0), (at(10), 3, 80.0)]
    outputs = targets.read(spark)
    assert_rows(
        outputs[monitor.PENALTIES].select("batch_start", "car_id", "speed"),
        expected_penalties,
    )
    assert_rows(
        penalty_table.read(spark).select("batch_start", "car_id", "speed"),
        expected_penalties,
    )
    assert [
        outputs[name].count()
        for name in ("traffic", "speed_limit_exceeded", "stopping_road")
    ] == [4, 2, 0]
    with pytest.raises(RuntimeError, match="finished"):
        job.catch_up()


def test_last_interval_is_flushed_when_topic_is_idle(spark, roads, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "in")
    penalty_table = ParquetTable(f"{tmp_path}/copies")
    targets = monitor.MonitorTargets(f"{tmp_path}/out", penalty_table=penalty_table)
    source.deliver(message(1, at(1), 1, 70))
    query = vehicle_monitor(
        source.stream, roads, targets, f"{tmp_path}/checkpoint"
    ).start("1 second")
    wait_for(query, (tmp_path / "copies" / "_SUCCESS").exists)
    assert_rows(penalty_table.read(spark).select("car_id"), [(1,)])
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "_claims",
        "traffic",
        "speed_limit_exceeded",
        monitor.PENALTIES,
    }


def test_road_status_becomes_silent_after_processing_time_timeout(
    spark, roads, tmp_path
):
    source = StreamInputFolder(spark, tmp_path / "in")
    board = RoadStatusBoard(f"{tmp_path}/out")
    start = utc_now().replace(tzinfo=None, second=0, microsecond=0) - timedelta(
        minutes=2
    )
    source.deliver(message(1, start, 1, 0), (2, start, "{"))
    query = board.job(source.stream, roads, f"{tmp_path}/checkpoint").start("1 second")
    wait_for(query, (tmp_path / "checkpoint" / "notes" / "1").exists)
    change_times = [start + timedelta(seconds=seconds) for seconds in (10, 70)]
    assert_rows(
        board.read(spark),
        [
            (1, change_times[0], "standing", "silent", 1),
            (1, change_times[1], "silent", "standing", 0),
        ],
    )
    assert_rows(
        board.read_quarantine(spark).select("message_id", "status"), [(2, "malformed")]
    )


def test_final_road_status_history_is_unaffected_by_consumer_lag(
    spark, roads, tmp_path
):
    board = RoadStatusBoard(f"{tmp_path}/out")
    handler = board.job(
        StreamInputFolder(spark, tmp_path / "in").stream,
        roads,
        f"{tmp_path}/checkpoint",
    )._handler
    # Simulate a 45-second backlog, then an idle trigger, then pings that arrive in order but minutes late.
    triggers = {
        46: [message(1, at(1), 1, 30)],
        58: [message(2, at(12), 2, 0), message(3, at(13), 3, 0)],
        300: [],
        310: [
            message(4, at(14), 3, 0, ts=3),
            *(message(car, at(31), car, 90) for car in range(5, 9)),
        ],
        320: [],
    }
    for batch_id, (now, messages) in enumerate(triggers.items()):
        batch_df = decode_for_storage(frame(spark, messages, schemas.MESSAGES_SCHEMA))
        handler(
            MicroBatch(
                batch_id,
                batch_df,
                not messages,
                now=at(now).replace(tzinfo=timezone.utc),
            )
        )
        if now == 300:
            assert_rows(
                board.read(spark).where("status = 'silent'").select("changed_at"),
                [(at(80),)],
            )
    assert_rows(
        board.read(spark).select("changed_at", "status", "pings"),
        [
            (at(10), "flowing", 1),
            (at(20), "standing", 3),
            (at(40), "speeding", 7),
            (at(100), "silent", 0),
        ],
    )
    assert board.read_quarantine(spark).isEmpty()


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    payloads = [f"{number:0{MESSAGE_BYTES - 1}}" for number in range(60)]
    batches = []
    for start in range(0, 60, 10):
        (tmp_path / "topic" / f"{start}.txt").write_text(
            "".join(f"{line}\n" for line in payloads[start : start + 10])
        )
    stream = FolderTopic(f"{tmp_path}/topic", intake=25).subscribe(spark)
    StreamJob(
        stream,
        lambda batch: batches.append(batch.rows.collect()),
        f"{tmp_path}/checkpoint",
    ).catch_up()
    assert list(map(len, batches)) == [20, 20, 20]
    assert sorted(row.payload for rows in batches for row in rows) == payloads


def test_batch_log_records_trigger_overrun_and_lag(spark, tmp_path, capsys):
    source = StreamInputFolder(spark, tmp_path / "in")
    checkpoint = f"{tmp_path}/checkpoint"
    assert batch_log(spark, checkpoint).isEmpty()
    source.deliver(
        *(
            message(
                car, utc_now().replace(tzinfo=None) - timedelta(minutes=car), car, 30
            )
            for car in (1, 5)
        )
    )
    query = StreamJob(source.stream, lambda batch: time.sleep(1.1), checkpoint).start(
        "1 second"
    )
    wait_for(query, lambda: not batch_log(spark, checkpoint).isEmpty())
    entry = batch_log(spark, checkpoint).first()
    health = compute_hourly_health(batch_log(spark, checkpoint)).first()
    assert (entry.micro_batch, entry.rows, entry.overran, health.overruns) == (
        0,
        2,
        True,
        1,
    )
    assert entry.seconds > 1.1 and 301 < entry.lag_seconds < 480
    cli.main(["stream-health", checkpoint], spark)
    assert "worst_lag_seconds" in capsys.readouterr().out


def test_late_report_is_recorded_and_still_warns_later_cars(spark, tmp_path):
    spark = spark.newSession()
    configure_rocksdb_state_store(spark)
    pings = StreamInputFolder(spark, tmp_path / "pings", schemas.PINGS_SCHEMA)
    reports = StreamInputFolder(spark, tmp_path / "reports", schemas.ACCIDENTS_SCHEMA)
    warnings = AccidentWarnings(spark, f"{tmp_path}/out")
    job = warnings.job(pings.stream, reports.stream, f"{tmp_path}/checkpoint")
    pings.deliver(
        *(
            (car, at(second), car, at(second), "0", "0", 9.0)
            for car, second in ((1, 10), (2, 1700))
        )
    )
    reports.deliver(
        {
            "accident_id": "far",
            "start_time": at(1700),
            "start_lat": 9.0,
            "start_lng": 9.0,
        }
    )
    job.catch_up()
    reports.deliver(
        {"accident_id": "late", "start_time": at(0), "start_lat": 0.0, "start_lng": 0.0}
    )
    job.finish()
    assert_rows(warnings.read(), [("late", 2, at(1700), 1, 0.0)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/late_reports").select("accident_id"),
        [("late",)],
    )
