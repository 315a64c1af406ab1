"""Entry points that run each streaming job to completion over a replay of the input tables in a folder.

Every run gets a new folder under the session's shared folder for its checkpoint and outputs. State is kept in
RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lanewise import schemas
from lanewise.operators.nearest import ensure_stored_index
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import new_folder
from lanewise.session import configure_rocksdb_state_store
from lanewise.sources.replay import replay_table
from lanewise.sources.tables import read_table
from lanewise.streaming import accidents, cars, pings, roads, status, topic
from lanewise.streaming import monitor as live_monitor
from lanewise.streaming.jobs import BatchTable, StreamJob
from lanewise.vehicles import monitor, points

ARRIVAL_ORDER = {
    "pings": ("received_at", "ping_id"),
    "ping_messages": ("received_at", "message_id"),
    "accidents_raw": ("start_time", "accident_id"),
    "accident_files": ("delivered_at", "file_name"),
}


class _RunContext:
    """Input sources and output and checkpoint paths for a single run."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark, self._data_dir = spark, data_dir
        configure_rocksdb_state_store(spark)
        folder = new_folder(spark, name)
        self.output = f"{folder}/output"
        self.checkpoint = f"{folder}/checkpoint"

    def stream(self, table_name: str) -> DataFrame:
        return replay_table(
            self._spark, self._data_dir, table_name, ARRIVAL_ORDER[table_name]
        )

    def segments(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "road_segments")


def _run_monitor(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    run = _RunContext(spark, data_dir, "vehicle-monitor")
    targets = monitor.MonitorTargets(run.output)
    messages, index = run_concurrently(
        spark,
        [
            lambda: run.stream("ping_messages"),
            lambda: ensure_stored_index(run.segments()),
        ],
    )
    live_monitor.vehicle_monitor(messages, index, targets, run.checkpoint).finish()
    return targets.read(spark)


def vehicle_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vehicle monitor and return the union of its four outputs."""
    return monitor.union_outputs(_run_monitor(spark, data_dir))


def monitor_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vehicle monitor and aggregate each of its four outputs by date and road."""
    return monitor.compute_daily_totals(_run_monitor(spark, data_dir))


def monitor_road_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vehicle monitor and return speeding and stopped car counts per road and ten-second interval."""
    counts = vehicle_monitor(spark, data_dir).where(
        col("kind").isin(points.SPEEDING, points.STOPPING)
    )
    return counts.select("kind", "batch_start", "road_name", "cars")


def consumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in micro-batches, store every message unchanged and return the stored messages."""
    run = _RunContext(spark, data_dir, "topic-copy")
    table = BatchTable(run.output, schemas.MESSAGES_SCHEMA)
    StreamJob(
        run.stream("ping_messages"),
        lambda batch: table.write(batch.rows, batch.number),
        run.checkpoint,
    ).finish()
    return table.read(spark)


def ping_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic and return both archived and quarantined messages."""
    run = _RunContext(spark, data_dir, "topic-archive")
    archive = topic.TopicArchive(run.output)
    archive.job(run.stream("ping_messages"), run.checkpoint).finish()
    columns = (
        "message_id",
        "arrival_date",
        "status",
        "car_id",
        "ts",
        "lat",
        "lon",
        "speed",
    )
    return (
        archive.read_archive(spark)
        .select(*columns)
        .union(archive.read_quarantine(spark).select(*columns))
    )


def stream_car_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each car's latest position."""
    run = _RunContext(spark, data_dir, "last-positions")
    positions = topic.LatestPositionTable(spark, run.output)
    positions.job(run.stream("ping_messages"), run.segments(), run.checkpoint).finish()
    return positions.read()


def stream_ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the ping stream, and return each ping with its status."""
    run = _RunContext(spark, data_dir, "clean-pings")
    cleaner = pings.PingCleaner(run.output)
    cleaner.job(run.stream("pings"), run.checkpoint).finish()
    clean_df = cleaner.read_clean(spark).withColumn("status", lit("kept"))
    return clean_df.unionByName(cleaner.read_diverted(spark)).select(
        "ping_id", "car_id", "ts", "status"
    )


def stream_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic volume and speed per segment and minute."""
    run = _RunContext(spark, data_dir, "segment-speeds")
    roads.segment_speeds(
        run.stream("pings"), run.segments(), run.output, run.checkpoint
    ).finish()
    return roads.speeds_table(run.output).read(spark)


def stream_jam_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute sliding windows in which at least three cars were stopped on the same segment."""
    run = _RunContext(spark, data_dir, "jam-alerts")
    roads.jam_alerts(
        run.stream("pings"), run.segments(), run.output, run.checkpoint
    ).finish()
    return roads.alerts_table(run.output).read(spark)


def stream_car_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ping stream and return the resulting trips."""
    run = _RunContext(spark, data_dir, "live-trips")
    cars.live_trips(run.stream("pings"), run.output, run.checkpoint).finish()
    return cars.trips_table(run.output).read(spark)


def stream_speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one penalty per speeding episode."""
    run = _RunContext(spark, data_dir, "speeding-episodes")
    cars.speeding_episodes(
        run.stream("pings"), run.segments(), run.output, run.checkpoint
    ).finish()
    return cars.episodes_table(run.output).read(spark)


def stream_accident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files and return accident counts per state and date."""
    run = _RunContext(spark, data_dir, "accident-counts")
    counts = accidents.DailyAccidentCounts(spark, run.output)
    counts.job(run.stream("accident_files"), run.checkpoint).finish()
    return counts.read()


def stream_accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars that came near a recent accident."""
    run = _RunContext(spark, data_dir, "accident-warnings")
    warnings = accidents.AccidentWarnings(spark, run.output)
    warnings.job(
        run.stream("pings"), run.stream("accidents_raw"), run.checkpoint
    ).finish()
    return warnings.read()


def stream_road_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return every road status change."""
    run = _RunContext(spark, data_dir, "road-status")
    board = status.RoadStatusBoard(run.output)
    board.job(run.stream("ping_messages"), run.segments(), run.checkpoint).finish()
    return board.read(spark)
