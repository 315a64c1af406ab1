"""The three time-series measurements of the vehicle monitor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.functions.line_protocol import point, with_line_protocol
from lanewise.plans.workspace import materialize
from lanewise.sources.timeseries import Sender, write_lines

# Measurement names, tags and fields that dashboards query. Each tag and field maps to its source column.
TRAFFIC = "traffic"
SPEEDING = "speed_limit_exceeded"
STOPPING = "stopping_road"
TRAFFIC_TAGS = {"car_id": "car_id", "road_segment": "road_name"}
TRAFFIC_FIELDS = {
    "lat": "lat",
    "lon": "lon",
    "road_segment": "road_name",
    "speed": "speed",
}
COUNT_TAGS = {"road_name": "road_name"}
SPEEDING_FIELDS = {"speed_limit_exceeded_count": "speed_limit_exceeded_count"}
STOPPING_FIELDS = {"stopping_count": "stopping_count"}


def traffic_points(
    matched: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build one point per matched ping at its event time, preceded by ``passthrough_columns``."""
    return matched.select(
        *passthrough_columns, *point(TRAFFIC, TRAFFIC_TAGS, TRAFFIC_FIELDS, "ts")
    )


def speeding_points(counts: DataFrame) -> DataFrame:
    """Build one point per road and batch with speeding cars, timestamped at the batch start."""
    return counts.select(*point(SPEEDING, COUNT_TAGS, SPEEDING_FIELDS, "batch_start"))


def stopping_points(counts: DataFrame) -> DataFrame:
    """Build one point per road and batch with stopped cars, timestamped at the batch start."""
    return counts.select(*point(STOPPING, COUNT_TAGS, STOPPING_FIELDS, "batch_start"))


def counts_from_points(points: DataFrame) -> DataFrame:
    """Convert speeding or stopping points back to counts per batch and road."""
    return points.selectExpr("time AS batch_start", "tags.road_name", "fields.*")


def export_traffic(matched: DataFrame, target: str | Sender) -> DataFrame:
    """Write all timestamped pings to a folder or sender as line protocol, and return the lines."""
    # The data is read twice. Materialize the source columns, which are much smaller than the encoded lines.
    columns = dict.fromkeys(("ts", *TRAFFIC_TAGS.values(), *TRAFFIC_FIELDS.values()))
    materialized = materialize(matched.where("ts IS NOT NULL").select(*columns))
    lines = with_line_protocol(
        traffic_points(materialized.frame, ["car_id", "ts"])
    ).select("car_id", "ts", "line")
    if materialized.rows:
        write_lines(lines, target)
    return lines
