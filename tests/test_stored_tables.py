"""Tests for jobs that maintain tables: repeated, out-of-order and interrupted runs must produce the same table."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from lanewise.operators.nearest import SegmentIndex
from lanewise.plans.workspace import materialize
from lanewise.roads import sql as road_sql
from lanewise.roads.history import SegmentHistory
from lanewise.sources.changelog import ChangeLog
from lanewise.sources.database import get_session_jdbc_table
from lanewise.sources.storage import HadoopPath
from lanewise.sources.tables import ParquetTable, read_table
from lanewise.sources.versioned import VersionedTable
from lanewise.vehicles import feed, monitor, violations
from lanewise.vehicles import sql as vehicle_sql
from lanewise.vehicles.history import PingHistory
from lanewise.vehicles.matching import match_in_batches
from tests.support import assert_matches_sql, assert_rows, at, frame, sorted_rows

ISSUED_AT = datetime(2024, 4, 1, 12)


def fail(*_):
    raise OSError("lost the connection to the file system")


def test_merge_preserves_partitioning_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    for partition_expr, keys in (
        ("key % 3", [0, 1, 2]),
        ("key % 3", [4]),
        ("key % 5", [7]),
    ):
        table = VersionedTable(spark, str(tmp_path), partition_expr)
        table.merge(
            frame(spark, [(key,) for key in keys], "key int"),
            lambda existing_df, new_df: existing_df.union(new_df),
        )
    assert_rows(table.read(), [(0,), (1,), (2,), (4,), (7,)])
    assert table.manifest().partitions == {"0": 0, "1": 2, "2": 0}
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "v0000000001"
    ]


def test_segment_revisions_merge_in_any_order(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "segment_files")
    history = SegmentHistory(spark, str(tmp_path))
    history.merge_revisions(files_df.where("file_name >= 's5'"))
    history.merge_road_list(read_table(spark, awkward_dir, "road_segments"))
    history.merge_revisions(files_df.where("file_name < 's7'"))
    assert_matches_sql(history.read(), road_sql.SEGMENT_HISTORY_MERGE, awkward_dir)
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .where("road_id IS NOT NULL")
        .isEmpty()
    )


def test_minute_rollup_loads_arrival_dates_in_any_order(spark, awkward_dir, tmp_path):
    pings_df = read_table(spark, awkward_dir, "pings")
    table = feed.MinuteRollupTable(spark, str(tmp_path))
    middle_range = feed.ArrivalDates(date(2024, 3, 11), date(2024, 3, 11))
    table.load(pings_df, middle_range)
    assert_rows(
        table.read(), sorted_rows(feed.minute_rollup(middle_range.select(pings_df)))
    )
    for date_range in (
        feed.ArrivalDates(first=date(2024, 3, 12)),
        feed.ArrivalDates(last=date(2024, 3, 10)),
        middle_range,
    ):
        table.load(pings_df, date_range)
    assert_matches_sql(table.read(), vehicle_sql.PING_MINUTE_ROLLUP, awkward_dir)


def test_backfill_overwrites_only_requested_dates(spark, awkward_dir, tmp_path):
    pings_df, segments_df = (
        read_table(spark, awkward_dir, name) for name in ("pings", "road_segments")
    )
    targets = monitor.MonitorTargets(str(tmp_path))
    day = date(2024, 3, 11)
    initial_totals = sorted_rows(monitor.run_backfill(pings_df, segments_df, targets))
    rerun_totals = sorted_rows(
        monitor.run_backfill(
            pings_df,
            segments_df.withColumn("speed_limit", lit(999.0)),
            targets,
            feed.ArrivalDates(day, day),
        )
    )
    assert {(row[0], row[3], row[5]) for row in rerun_totals} == {(day, 0, 0)}
    assert_rows(
        monitor.compute_daily_totals(targets.read(spark)),
        [*rerun_totals, *(row for row in initial_totals if row[0] != day)],
    )
    assert spark.read.parquet(f"{tmp_path}/{monitor.REJECTED_PINGS}").count() > 0


@pytest.mark.parametrize("store", ["parquet", "database"])
def test_record_penalties_is_idempotent(spark, awkward_dir, tmp_path, store):
    table = (
        ParquetTable(f"{tmp_path}/penalties")
        if store == "parquet"
        else get_session_jdbc_table(spark, "penalties")
    )
    pings_df, segments_df = (
        read_table(spark, awkward_dir, name) for name in ("pings", "road_segments")
    )
    penalties_df = violations.penalties(
        match_in_batches(pings_df, SegmentIndex(segments_df)), ISSUED_AT
    )
    assert violations.record_penalties(penalties_df.limit(0), table) == 0
    assert not list(tmp_path.iterdir())
    for batch_df in (
        penalties_df.where("day(batch_start) = 11"),
        penalties_df,
        penalties_df,
    ):
        violations.record_penalties(batch_df, table)
    assert_matches_sql(
        table.read(spark).drop("issued_at"),
        vehicle_sql.PENALTIES_WITHOUT_ISSUE_TIME,
        awkward_dir,
    )
    assert_rows(table.read(spark).select("issued_at").distinct(), [(ISSUED_AT,)])


def test_small_appends_to_large_changelog_have_bounded_write_amplification(
    spark, tmp_path
):
    changelog = ChangeLog(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    changelog.append(spark.range(10_000).selectExpr("id AS key", "1L AS n"), 0)
    for version in (1, 2, 3, 4, 4, 5, 6):
        changelog.append(
            spark.range(version, 10_000, 100).selectExpr("id AS key", "1L AS n"),
            version,
        )
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.glob("v*[1-6]/*/*.parquet")
    )
    assert rows_written <= 2 * 600 and len(changelog.runs()) <= 4
    assert_rows(changelog.read().groupBy("n").count(), [(1, 9400), (2, 600)])
    assert [Path(folder).name[-1] for folder in changelog.superseded_folders()] == [
        "1",
        "2",
        "3",
    ]


def test_changelog_lookup_prunes_row_groups_by_key(spark, tmp_path):
    changelog = ChangeLog(spark, str(tmp_path), lambda df: df, key="key")
    key_expr = "md5(string(id)) AS key"
    changelog.append(spark.range(0, 40_000, 1, 20).selectExpr(key_expr))
    matched_df = changelog.look_up(
        materialize(spark.range(39_950, 40_100).selectExpr(key_expr))
    )
    assert len(matched_df.collect()) == 50
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4000


def test_ping_history_handles_out_of_order_and_interrupted_merges_and_rewrites_only_affected_dates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    pings_df, messages_df = (
        read_table(spark, awkward_dir, name) for name in ("pings", "ping_messages")
    )
    history = PingHistory(spark, str(tmp_path))
    history.fold_pings(pings_df.where("ping_id % 2 = 1"))
    rows_before_failure = sorted_rows(history.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopPath, "create_text", fail)
        history.fold_messages(messages_df)
    assert_rows(history.read(), rows_before_failure)
    history.fold_messages(messages_df)
    history.fold_pings(pings_df)
    history.fold_pings(pings_df.where("date(ts) = '2024-03-11'"))
    assert_matches_sql(history.read(), vehicle_sql.PING_HISTORY_COMPACTION, awkward_dir)
    assert [path.name for path in tmp_path.glob("pings/v*3/part=*")] == ["part=19793"]
    assert {path.name for path in (tmp_path / "quarantine").iterdir()} == {
        "stored",
        "topic",
    }
