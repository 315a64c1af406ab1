"""Tests that minute-window streaming jobs buffer pings only for windows that are still open."""

from __future__ import annotations

import pyarrow.parquet as pq

from lanewise import schemas
from lanewise.streaming import cars, pings
from tests.support import arrow_table, assert_rows, at, frame


def deliver(folder, name: str, seconds: list[int]) -> None:
    folder.mkdir(exist_ok=True)
    rows = [
        (second, at(second), 1, at(second), "0", "0.001", 90.0) for second in seconds
    ]
    pq.write_table(arrow_table(rows, schemas.PINGS_SCHEMA), folder / f"{name}.parquet")


def test_closed_windows_are_emitted_immediately_and_only_once(spark, tmp_path):
    emitted_batches = []

    def record_batch(batch):
        emitted_batches.append(
            (batch.number, sorted(row.ping_id for row in batch.rows.collect()))
        )

    def create_job():
        stream = spark.readStream.schema(schemas.PINGS_SCHEMA).parquet(
            str(tmp_path / "in")
        )
        return pings.create_minute_window_job(
            stream, record_batch, str(tmp_path / "checkpoint")
        )

    for name, seconds in (("a", [0, 59, 60, 1320]), ("b", [30, 61]), ("c", [1321])):
        deliver(tmp_path / "in", name, seconds)
        create_job().catch_up()
    create_job().finish()
    assert emitted_batches == [(0, [0, 59]), (2, [60, 61]), (3, [1320, 1321])]


def test_speeding_ping_backlog_is_not_stored_in_state(spark, tmp_path):
    deliver(tmp_path / "in", "a", [*range(0, 100, 2), 7200])
    stream = spark.readStream.schema(schemas.PINGS_SCHEMA).parquet(str(tmp_path / "in"))
    roads = frame(
        spark, [(1, "0", "0", "0", "0.002", 50.0, "Road")], schemas.SEGMENTS_SCHEMA
    )
    job = cars.speeding_episodes(
        stream, roads, str(tmp_path / "out"), str(tmp_path / "checkpoint")
    )
    job.catch_up()
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert_rows(
        spark.read.parquet(str(tmp_path / "checkpoint" / "waiting" / "slot-0")).select(
            "ping_id"
        ),
        [(7200,)],
    )
    job.finish()
    assert_rows(
        cars.episodes_table(str(tmp_path / "out")).read(spark).select("pings"),
        [(50,), (1,)],
    )
