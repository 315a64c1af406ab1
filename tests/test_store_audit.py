"""Test that the audit detects discrepancies injected into the monitor store, using synthetic pings."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from lanewise import cli, schemas
from lanewise.vehicles import audit, monitor, retention
from lanewise.vehicles.points import SPEEDING, STOPPING, TRAFFIC
from tests.support import assert_rows, at, frame, write_tables

SECONDS_PER_DAY = 86_400
ROADS = [(1, "0", "0", "0", "0.004", 50.0, "Mill Lane")]


def ping(seconds: int, car_id: int | None, speed: float) -> tuple:
    return seconds, at(seconds), car_id, at(seconds), "0", "0.001", speed


def build_store(spark, base_dir, pings: list[tuple]):
    targets = monitor.MonitorTargets(f"{base_dir}/store")
    monitor.run_backfill(
        frame(spark, pings, schemas.PINGS_SCHEMA),
        frame(spark, ROADS, schemas.SEGMENTS_SCHEMA),
        targets,
    )
    return targets.store(spark)


def test_audit_detects_all_discrepancy_types_and_ignores_output_newer_than_input(
    spark, tmp_path, capsys
):
    common_pings = [ping(0, None, 40.0), ping(1, 1, 0.0)]
    store = build_store(
        spark,
        tmp_path,
        [*common_pings, ping(2, 2, 70.0), ping(10, 3, 40.0), ping(900, 5, 99.0)],
    )
    store.write(
        STOPPING, monitor.read_outputs(store)[STOPPING], "batch_start", lit("copy")
    )
    data_dir = write_tables(
        tmp_path / "data", pings=[*common_pings, ping(2, 2, 75.0), ping(20, 4, 90.0)]
    )
    (tmp_path / "roads.csv").write_text(
        "id,a,b,c,d,limit,name\n1,0,0,0,0.004,50,Mill Lane"
    )
    input_paths = [f"{data_dir}/pings.parquet", f"{tmp_path}/roads.csv", store.folder]
    cli.main(["monitor-audit", *input_paths, "--output", f"{tmp_path}/faults"], spark)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/faults").select(
            "finding", "kind", "batch_start", "car_id", "stored.speed"
        ),
        [
            ("repeated", STOPPING, at(0), None, None),
            ("different", TRAFFIC, at(0), 2, 70.0),
            ("different", "penalty", at(0), 2, 70.0),
            ("surplus", TRAFFIC, at(10), 3, 40.0),
            ("missing", TRAFFIC, at(20), 4, None),
            ("missing", SPEEDING, at(20), None, None),
            ("missing", "penalty", at(20), 4, None),
        ],
    )
    assert "|2024-03-10|traffic|2|1|1|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_audit_checks_only_penalties_for_summarised_dates_and_rejects_dates_claimed_by_retention(
    spark, tmp_path
):
    pings = [ping(0, 1, 70.0), ping(SECONDS_PER_DAY, 1, 40.0)]
    store = build_store(spark, tmp_path, pings)
    retention.run_retention(store, keep_days=1)
    input_dfs = frame(spark, pings, schemas.PINGS_SCHEMA), frame(
        spark, ROADS, schemas.SEGMENTS_SCHEMA
    )
    assert_rows(
        audit.count_daily_findings(audit.audit_store(store, *input_dfs)),
        [
            (at(0).date(), "penalty", 1, 0, 0, 0, 0),
            (at(SECONDS_PER_DAY).date(), TRAFFIC, 1, 0, 0, 0, 0),
        ],
    )
    store.retention.take([at(0).date()])
    with pytest.raises(RuntimeError, match="retention job"):
        audit.audit_store(store, *input_dfs)
