"""Test that the traffic export writes each line only once."""

from __future__ import annotations

from lanewise.vehicles.points import export_traffic
from tests.support import at, frame

MATCHED_SCHEMA = "car_id bigint, ts timestamp_ntz, lat string, lon string, speed double, road_name string"


def test_export_writes_lines_only_to_target(spark, tmp_path):
    matched_df = frame(
        spark,
        [(7, at(0), "1", "2", 3.0, "Road"), (8, None, "1", "2", 3.0, "Road")],
        MATCHED_SCHEMA,
    )
    lines_df = export_traffic(matched_df, str(tmp_path / "lines"))
    written_lines = [
        row.value for row in spark.read.text(str(tmp_path / "lines")).collect()
    ]
    assert [row.line for row in lines_df.collect()] == written_lines and len(
        written_lines
    ) == 1
    assert "line" not in spark.read.parquet(*lines_df.inputFiles()).columns
