"""Tests for readers, writers and the CLI commands that connect them to jobs."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from lanewise import cli, schemas
from lanewise.functions.messages import decode_messages
from lanewise.operators.nearest import SegmentIndex
from lanewise.sources import timeseries
from lanewise.sources.csv_folder import read_csv
from lanewise.sources.documents import read_documents
from lanewise.sources.replay import replay_as_stream
from lanewise.sources.tables import JdbcTable
from lanewise.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from lanewise.streaming.accidents import DailyAccidentCounts
from lanewise.streaming.jobs import StreamJob
from lanewise.streaming.topic import LatestPositionTable, TopicArchive
from lanewise.vehicles import feed, monitor, points
from lanewise.vehicles.matching import match_pings
from tests.support import assert_rows, at, frame, sorted_rows, write_tables

ROADS_CSV = 'id,from_lat,from_lon,to_lat,to_lon,limit,name\n1,0,0,0,0.004,5,"Mill Lane, ""old"""\nx,tbd,0\n'
ACCIDENTS_CSV = 'ID,State,Start_Time,Temperature(F),Extra (1.0)\nA-1,North,2024-03-10 02:30:00,50,"a,b"\nA-2,,never,warm\n'


def write_files(path: Path, files: dict[str, str]) -> str:
    path.mkdir()
    for name, text in files.items():
        (path / name).write_text(text)
    return str(path)


def test_infers_schema_for_large_csv_files(spark, tmp_path):
    typed_df = read_csv(
        spark,
        write_files(
            tmp_path / "in", {"a.csv": "N,At,X (km)\n1,2024-03-10 02:30:00,1\n2,,0.5"}
        ),
        True,
    )
    assert typed_df.dtypes == [
        ("N", "int"),
        ("At", "timestamp_ntz"),
        ("X (km)", "double"),
    ]
    assert_rows(typed_df, [(1, at(1800), 1.0), (2, None, 0.5)])


def test_republished_pings_round_trip(spark, tmp_path):
    stored_pings = [
        (1, at(0), 7, at(1.000001), " 1.50", "2", 64.0),
        (2, at(0), None, None, None, "x", None),
    ]
    published_df = feed.republish(
        frame(spark, stored_pings * 2, schemas.PINGS_SCHEMA), FolderTopic(str(tmp_path))
    )
    assert_rows(
        published_df.select("ping_id", "timestamp_text"),
        [(1, "2024-03-10T02:00:01.000001"), (2, None)],
    )
    decoded_df = decode_messages(spark.read.text(str(tmp_path)).toDF("payload"))
    assert_rows(
        decoded_df.select("car_id", "ts", "lat", "lon", "speed"),
        [ping[2:] for ping in stored_pings],
    )


def test_read_documents_preserves_file_names_and_contents(spark, tmp_path):
    files = {"a b+c%.json": "[1,\n2]", "é.json": "[]\n"}
    assert_rows(
        read_documents(spark, write_files(tmp_path / "in", files), "text").drop(
            "delivered_at"
        ),
        files.items(),
    )


def test_replay_preserves_order_across_micro_batches(spark, tmp_path):
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS id")
    ids_by_batch = []
    stream = replay_as_stream(df, ["id"], batches=4, files_per_batch=3)
    StreamJob(
        stream,
        lambda batch: ids_by_batch.append(
            sorted(row[0] for row in sorted_rows(batch.rows))
        ),
        f"{tmp_path}/checkpoint",
    ).finish()
    assert len(ids_by_batch) == 4
    assert sum(ids_by_batch, []) == list(range(1000))


def test_converts_kafka_records_to_messages(spark):
    received_at = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
    records_df = spark.createDataFrame(
        [(2, 1, received_at, b"{}"), (3, 0, received_at, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert_rows(
        from_kafka_records(records_df), [(65_538, at(1800), "{}"), (3, at(1800), None)]
    )
    topic = KafkaTopic("broker.invalid:9092", "pings", {"startingOffsets": "latest"})
    assert topic.reader_options() == {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "2000000",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "pings",
    }
    assert topic.writer_options()["topic"] == "pings"


def test_credentials_are_sent_but_excluded_from_repr():
    # The token and password are dummy values.
    sender = timeseries.InfluxSender(
        "http://series.invalid/", "city hall", "traffic", "made-up-token"
    )
    request = sender.request(["a x=1i", "b x=2i"])
    assert (
        request.full_url
        == "http://series.invalid/api/v2/write?org=city+hall&bucket=traffic&precision=ns"
    )
    assert (request.data, request.get_header("Authorization")) == (
        b"a x=1i\nb x=2i",
        "Token made-up-token",
    )
    assert "made-up" not in repr(sender) + repr(
        JdbcTable("jdbc:none", "t", {"password": "made-up-password"})
    )


def test_export_traffic_sends_line_protocol_and_skips_empty_input(spark, tmp_path):
    def fake_sender(lines: list[str]) -> None:
        (tmp_path / f"{lines[0][:16]}.lines").write_text("\n".join(lines))

    segments_df = frame(
        spark, [(1, "0", "0", "0", "1", 50.0, "Mill Lane")], schemas.SEGMENTS_SCHEMA
    )
    matched_df = match_pings(
        frame(spark, [(1, at(0), 7, at(0), "0", "0.5", 64.0)], schemas.PINGS_SCHEMA),
        SegmentIndex(segments_df),
    )
    points.export_traffic(matched_df.where("speed > 99"), fake_sender)
    points.export_traffic(matched_df.where("speed > 99"), str(tmp_path / "lines"))
    assert not list(tmp_path.iterdir())
    points.export_traffic(matched_df, fake_sender)
    assert [path.read_text() for path in tmp_path.iterdir()] == [
        "traffic,car_id=7,road_segment=Mill\\ Lane "
        'lat="0",lon="0.5",road_segment="Mill Lane",speed=64.0 1710036000000000000'
    ]


def test_accident_commands(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": ACCIDENTS_CSV,
            "b.csv": ACCIDENTS_CSV.lower().split("\n")[0],
            "empty.csv": "",
        },
    )
    for command in (
        "accident-etl",
        "accident-etl",
        "accident-dashboard",
        "accident-upsert",
    ):
        cli.main([command, source_dir, f"{tmp_path}/{command}"], spark)
    cli.main(
        [
            "accident-counts",
            source_dir,
            f"{tmp_path}/counts",
            f"{tmp_path}/checkpoint",
            "--mode",
            "catch-up",
        ],
        spark,
    )
    accidents_df = spark.read.parquet(f"{tmp_path}/accident-etl").select(
        "accident_id", "start_time", "temperature", "`Extra (1.0)`"
    )
    assert_rows(
        accidents_df, [("A-1", at(1800), 10.0, "a,b"), ("A-2", None, None, None)]
    )
    assert_rows(
        DailyAccidentCounts(spark, f"{tmp_path}/counts").read(),
        [("North", date(2024, 3, 10), 1, 0), (None, None, 1, 0)],
    )


def test_gpx_to_penalties_end_to_end(spark, tmp_path):
    gpx_track = '<gpx><trk><trkseg><trkpt lat="0" lon="0.001"/><trkpt lat="0" lon="0.002"/></trkseg></trk></gpx>'
    tracks_dir = write_files(tmp_path / "gpx", {"a.gpx": gpx_track})
    roads_dir = write_files(tmp_path / "roads", {"roads.csv": ROADS_CSV})
    topic_dir = f"{tmp_path}/topic"
    cli.main(
        ["prepare-routes", tracks_dir, f"{tmp_path}/prepared", "--one-file-each"], spark
    )
    cli.main(
        [
            "publish-fleet",
            f"{tmp_path}/prepared/routes",
            topic_dir,
            f"{tmp_path}/unreadable",
        ],
        spark,
    )
    messages = [
        json.loads(line)
        for path in Path(topic_dir).glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert (
        len(messages) == 30
        and max(ping["timestamp"] for ping in messages) == "2024-01-01T08:00:44.000000"
    )
    cli.main(["index-segments", roads_dir, index_dir := f"{tmp_path}/index"], spark)
    for command, inputs in (
        ("vehicle-monitor", [roads_dir]),
        ("last-positions", [index_dir]),
        ("archive-topic", []),
    ):
        cli.main(
            [
                command,
                topic_dir,
                *inputs,
                f"{tmp_path}/{command}",
                f"{tmp_path}/{command}-progress",
                "--mode",
                "finish",
            ],
            spark,
        )
    penalties_df = monitor.MonitorTargets(f"{tmp_path}/vehicle-monitor").read(spark)[
        monitor.PENALTIES
    ]
    assert_rows(
        penalties_df.select("car_id", "road_name").distinct(),
        [(car_id, 'Mill Lane, "old"') for car_id in range(15)],
    )
    assert_rows(
        LatestPositionTable(spark, f"{tmp_path}/last-positions")
        .read()
        .select("lon", "road_id")
        .distinct(),
        [(0.002, 1)],
    )
    assert TopicArchive(f"{tmp_path}/archive-topic").read_archive(spark).count() == 30


def test_commands_on_stored_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", pings=[(1, at(0), 7, at(0), "0", "0.001", 64.0)]
    )
    pings_path = f"{data_dir}/pings.parquet"
    roads_dir = write_files(tmp_path / "roads", {"roads.csv": ROADS_CSV})
    cli.main(["segment-load", roads_dir, f"{tmp_path}/loaded"], spark)
    cli.main(["segment-history", roads_dir, roads_dir, f"{tmp_path}/history"], spark)
    cli.main(
        [
            "monitor-backfill",
            pings_path,
            roads_dir,
            f"{tmp_path}/backfill",
            "--first-date",
            "2024-03-10",
        ],
        spark,
    )
    cli.main(["minute-rollup", pings_path, f"{tmp_path}/minutes"], spark)
    cli.main(["republish", pings_path, f"{tmp_path}/topic"], spark)
    cli.main(["query", "car_trips", data_dir, "--output", f"{tmp_path}/trips"], spark)
    outputs = (
        "loaded/segments",
        "loaded/quarantine",
        "backfill/speeding_penalties",
        "trips",
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{output}").count() for output in outputs
    ] == [1] * len(outputs)
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", data_dir], spark)
