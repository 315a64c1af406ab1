"""Tests for scanning folders of CSV files with mixed sizes and schemas. All records and corrupt files are synthetic."""

from __future__ import annotations

import bz2
import gzip
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from lanewise import cli
from lanewise.accidents.audit import AuditTargets, audit_csv_files
from lanewise.sources.archives import is_damaged
from lanewise.sources.csv_folder import scan_csv
from tests.support import assert_rows, at

TRUNCATED_GZIP = gzip.compress(
    "".join(["ID,Start_Time\n", *(f"G-{n},{at(n)}\n" for n in range(20_000))]).encode()
)[:-999]


def write_files(path: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(path)


def test_large_files_with_different_schemas_are_split_across_tasks(
    shuffling_spark, tmp_path
):
    spark = shuffling_spark.newSession()
    spark.conf.set("spark.lanewise.broadcastBytes", "-1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    files = {
        "a.csv": "".join(
            ["N,Note\r\n", *(f'{n},"a,{n}"\r\n' for n in range(3000)), "N,Note\r\n"]
        ),
        "b.csv": "".join(
            [" note ,Lanes,n\n", *(f"b{n},2,{n}\n\n" for n in range(3000))]
        ),
    }
    spark.sparkContext.setJobGroup("folder scan", "")
    scan = scan_csv(spark, write_files(tmp_path, files))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    tracker = spark.sparkContext.statusTracker()
    first_stage = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup("folder scan"))
    ).stageIds[0]
    assert tracker.getStageInfo(first_stage).numTasks >= 10
    expected = [
        row
        for n in range(3000)
        for row in ((str(n), f"a,{n}", None), (str(n), f"b{n}", "2"))
    ]
    assert_rows(
        scan.records(scan.columns()).select("N", "Note", "Lanes"),
        [*expected, ("N", "Note", None)],
    )


def test_many_corrupt_archives_do_not_restart_scan(spark, tmp_path):
    csv_bytes = "".join(["N\n", *(f"{n}\n" for n in range(50_000))]).encode()
    gz_data = gzip.compress(csv_bytes)
    bz2_data = bz2.compress(csv_bytes, 1)
    valid = {
        "a.csv.gz": gz_data,
        "members.csv.gz": gz_data + gzip.compress(b"-1\n"),
        "b.csv.bz2": bz2_data,
        "c.csv": "N\n1",
    }
    corrupt = {f"day {n}/cut+%é.csv.gz": gz_data[: -1 - 997 * n] for n in range(40)} | {
        "checksum.csv.gz": gz_data[:-8] + bytes(8),
        "hole.csv.gz": gz_data[:500] + bytes(64) + gz_data[564:],
        "plain.csv.gz": csv_bytes,
        "cut.csv.bz2": bz2_data[:-12],
        "hole.csv.bz2": bz2_data[:500] + bytes(64) + bz2_data[564:],
    }
    spark.sparkContext.setJobGroup("damaged archives", "")
    scan = scan_csv(spark, write_files(tmp_path, valid | corrupt))
    tracker = spark.sparkContext.statusTracker()
    assert "FAILED" not in {
        tracker.getJobInfo(job).status
        for job in tracker.getJobIdsForGroup("damaged archives")
    }
    assert_rows(
        scan.files.select("file_name", "is_broken"),
        [(name, name in corrupt) for name in valid | corrupt],
    )
    assert_rows(
        scan.lines(["file_name"]).groupBy("file_name").count(),
        zip(valid, [50_000, 50_001, 50_000, 1]),
    )


def test_corrupt_zstd_files_are_detected_before_scan(spark, tmp_path):
    zstd_data = pa.compress(
        "\n".join(["N", *map(str, range(50_000))]).encode(), "zstd", asbytes=True
    )
    valid = {
        "a.csv.zst": zstd_data,
        "two frames.csv.zstd": zstd_data + pa.compress(b"\n7", "zstd", asbytes=True),
    }
    corrupt = {
        "cut.csv.zst": zstd_data[:-99],
        "plain.csv.zst": b"N\n1\n2\n3\n",
        "tail.csv.zstd": zstd_data + b"made-up noise",
    }
    scan = scan_csv(spark, write_files(tmp_path, valid | corrupt))
    assert {
        name for name in valid | corrupt if is_damaged((tmp_path / name).as_uri())
    } == set(corrupt)
    assert_rows(
        scan.files.select("file_name", "is_broken"),
        [(name, name in corrupt) for name in valid | corrupt],
    )
    assert_rows(
        scan.lines(["file_name"]).groupBy("file_name").count(),
        zip(valid, [50_000, 50_001]),
    )


def test_corrupt_file_detected_during_scan_is_skipped(spark, tmp_path):
    files = {
        "a.csv": "N\n1",
        "b.csv.deflate": zlib.compress(b"N\n" + b"2\n" * 9999)[:-9],
        "c.csv.gz": TRUNCATED_GZIP,
    }
    scan = scan_csv(spark, write_files(tmp_path, files))
    assert_rows(
        scan.files.select("file_name", "is_broken"), zip(files, [False, True, True])
    )
    assert_rows(scan.records(scan.columns()), [("1",)])


def test_inaccessible_archive_is_not_flagged_as_corrupt(tmp_path):
    assert not is_damaged((tmp_path / "missing.csv.gz").as_uri())
    assert not is_damaged("unknown://host/a.csv.gz")


def test_audit_accounts_for_every_record_and_file(spark, tmp_path):
    rejection_reasons = {
        f'A-3,{at(3)},"cut': "open quote",
        f"A-4,{at(4)}": "wrong number of fields",
        f"A-5,{at(5)},a,b": "wrong number of fields",
        " ": "wrong number of fields",
        f'"",{at(6)},x': "no id",
        "A-7,2024-02-30 00:00:00,x": "no start time",
    }
    files = {
        "a.csv": "\r\n".join(
            [
                "\ufeffID,Start_Time,Description",
                f'A-1,{at(1)},"x, ""y"""',
                "",
                *rejection_reasons,
            ]
        ),
        "day 2/a.csv": f"Lanes, START_TIME ,id,file_name\n2,{at(9)},A-2,own\n2,{at(9)},A-2,own\n,{at(8)},A-8,\n",
        "twice.csv": f"ID,id,Start_Time\nA-9,A-9,{at(0)}",
        "headless.csv": f"A-10,{at(0)}\nA-10,{at(0)}\nA-11,{at(0)}",
        "blank first.csv": f"\nID,Start_Time\nA-12,{at(0)}",
        "header.csv": "ID,Start_Time\n\n",
        "nothing.csv": "",
        "cut.csv.gz": TRUNCATED_GZIP,
    }
    source = write_files(tmp_path / "in", files)
    targets = AuditTargets.below(f"{tmp_path}/out")
    cli.main(["accident-audit", f"{source}/header.csv", f"{tmp_path}/out"], spark)
    unreadable_counts = {
        "twice.csv": 1,
        "headless.csv": 2,
        "blank first.csv": 2,
        "cut.csv.gz": 0,
    }
    assert_rows(
        audit_csv_files(spark, source, targets),
        [
            ("a.csv", "loaded", 7, 1, 6, at(1), at(1)),
            ("day 2/a.csv", "loaded", 3, 3, 0, at(8), at(9)),
            *(
                (name, "unreadable", count, 0, count, None, None)
                for name, count in unreadable_counts.items()
            ),
            *(
                (name, "empty", 0, 0, 0, None, None)
                for name in ("header.csv", "nothing.csv")
            ),
        ],
    )
    assert_rows(
        targets.accidents.read(spark).select(
            "file_name", "accident_id", "description", "Lanes", "file_name_3"
        ),
        [
            ("a.csv", "A-1", 'x, "y"', None, None),
            *[("day 2/a.csv", "A-2", None, 2, "own")] * 2,
            ("day 2/a.csv", "A-8", None, None, None),
        ],
    )
    assert_rows(
        targets.quarantine.read(spark)
        .where("file_name = 'a.csv'")
        .select("line", "reason"),
        rejection_reasons.items(),
    )
    assert_rows(
        targets.unreadable_files.read(spark).select("file_name"),
        [(name,) for name in unreadable_counts],
    )
