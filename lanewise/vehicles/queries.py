"""Entry points for jobs and reports on stored pings. Each runs against a folder of input tables.

Jobs that write output do so in a new subfolder of the session's shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewise.functions.clock import utc_now
from lanewise.functions.messages import decode_messages
from lanewise.functions.traffic import is_stopped
from lanewise.operators.nearest import SegmentIndex
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import new_folder
from lanewise.roads.editions import upsert_road_list
from lanewise.roads.history import delivered_limits
from lanewise.sources.database import get_session_jdbc_table
from lanewise.sources.quarantine import quarantine
from lanewise.sources.tables import ParquetTable, Table, read_table
from lanewise.sources.topics import FolderTopic
from lanewise.vehicles import (
    feed,
    history,
    matching,
    monitor,
    paths,
    points,
    retention,
    tracks,
    untangle,
    violations,
)
from lanewise.vehicles.audit import audit_store, count_daily_findings
from lanewise.vehicles.corrections import CORRECTIONS, PenaltyLedger


def _read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pings")


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_segments")


def matched_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest segment and flags for each car and timestamp. Most road reports build on this."""
    return matching.match_pings(
        _read_pings(spark, data_dir), SegmentIndex(_read_segments(spark, data_dir))
    )


def _read_and_match_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_in_batches(
        _read_pings(spark, data_dir), SegmentIndex(_read_segments(spark, data_dir))
    )


def ping_segment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match and flag every ping, and quarantine those without a valid position."""
    rejected = matching.rejected_pings(_read_pings(spark, data_dir))
    jobs = [
        lambda: matched_pings(spark, data_dir),
        lambda: quarantine(rejected, new_folder(spark, "rejected-pings")),
    ]
    matched, _ = run_concurrently(spark, jobs)
    return matched.select(
        "car_id",
        "ts",
        "ping_id",
        "lat",
        "lon",
        "speed",
        "road_id",
        "road_name",
        "speed_limit",
        "avg_distance",
        "speed_limit_exceeded",
        "stopping",
    )


def nearest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest segment for each car and timestamp."""
    return matched_pings(spark, data_dir).select(
        "car_id", "ts", "ping_id", "road_id", "road_name", "speed_limit"
    )


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance to the nearest segment's endpoints for each car and timestamp."""
    return matched_pings(spark, data_dir).select(
        "car_id", "ts", "road_id", "avg_distance"
    )


def scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ping with every segment whose mean endpoint distance is at most 0.5 km."""
    return matching.find_segments_within(
        _read_pings(spark, data_dir), _read_segments(spark, data_dir)
    )


def ping_segment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate segments for each ping."""
    return matching.rank_candidates(
        _read_pings(spark, data_dir), _read_segments(spark, data_dir)
    )


def approx_segment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ping to its approximate nearest segment."""
    return matching.approximate_match(
        _read_pings(spark, data_dir), _read_segments(spark, data_dir)
    )


def ping_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each ping to a road line, or flag it as off-network."""
    return matching.match_to_lines(
        _read_pings(spark, data_dir), _read_segments(spark, data_dir)
    )


def trip_path_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the connected sequence of segments for each trip."""
    return paths.reconstruct_paths(
        _read_pings(spark, data_dir), _read_segments(spark, data_dir)
    )


def speeding_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched ping with its speeding flag."""
    return matched_pings(spark, data_dir).select(
        "car_id", "ts", "speed", "speed_limit", "speed_limit_exceeded"
    )


def stopping_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ping with its stopping flag."""
    return _read_pings(spark, data_dir).select(
        "ping_id", "speed", is_stopped().alias("stopping")
    )


def speeding_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched pings flagged as speeding."""
    return violations.filter_flagged_pings(
        speeding_flags(spark, data_dir), "speed_limit_exceeded"
    )


def speeding_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct speeding cars per batch and road."""
    return violations.get_flagged_cars(
        _read_and_match_in_batches(spark, data_dir), "speed_limit_exceeded"
    )


def speeding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeding car counts as time-series points."""
    return points.speeding_points(
        violations.count_speeding_cars(_read_and_match_in_batches(spark, data_dir))
    )


def stopping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stopped car counts as time-series points."""
    matched = matching.match_possible_stops(
        _read_pings(spark, data_dir), SegmentIndex(_read_segments(spark, data_dir))
    )
    return points.stopping_points(violations.count_stopped_cars(matched))


def _flatten_points(point_rows: DataFrame) -> DataFrame:
    tags = [
        col(f"tags.{name}").alias(f"tag_{name}")
        for name in point_rows.schema["tags"].dataType.names
    ]
    return point_rows.select("measurement", *tags, "fields.*", "time")


def traffic_point_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic points with tags and fields flattened into columns."""
    return _flatten_points(points.traffic_points(matched_pings(spark, data_dir)))


def speeding_point_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeding points with tags and fields flattened into columns."""
    return _flatten_points(speeding_points(spark, data_dir))


def stopping_point_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stopping points with tags and fields flattened into columns."""
    return _flatten_points(stopping_points(spark, data_dir))


def speeding_cars_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the speeding points and return the stored counts."""
    table = ParquetTable(new_folder(spark, points.SPEEDING))
    return points.counts_from_points(table.replace(speeding_points(spark, data_dir)))


def stopped_cars_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stopping points and return the stored counts."""
    table = ParquetTable(new_folder(spark, points.STOPPING))
    return points.counts_from_points(table.replace(stopping_points(spark, data_dir)))


def stamped_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalties, all with the same processing timestamp."""
    return violations.penalties(_read_and_match_in_batches(spark, data_dir), utc_now())


def _record_and_read_penalties(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    penalties = stamped_penalties(spark, data_dir)
    return (
        table.read(spark, penalties.schema)
        if violations.record_penalties(penalties, table)
        else penalties.limit(0)
    )


def speeding_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the penalties to a Parquet table and return its contents."""
    return _record_and_read_penalties(
        spark, data_dir, ParquetTable(new_folder(spark, monitor.PENALTIES))
    )


def penalties_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the penalties to the JDBC table and return its contents."""
    return _record_and_read_penalties(
        spark, data_dir, get_session_jdbc_table(spark, monitor.PENALTIES)
    )


def traffic_points_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the traffic points as line-protocol files and return the lines."""
    return points.export_traffic(
        matched_pings(spark, data_dir), new_folder(spark, "traffic-lines")
    )


def vehicle_monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor's outputs for all arrival dates and return their totals."""
    targets = monitor.MonitorTargets(new_folder(spark, "monitor-backfill"))
    return monitor.run_backfill(
        _read_pings(spark, data_dir), _read_segments(spark, data_dir), targets
    )


def monitor_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor's store, apply one-week detail retention, and return summaries by hour and road."""
    targets = monitor.MonitorTargets(new_folder(spark, "monitor-retention"))
    monitor.run_backfill(
        _read_pings(spark, data_dir), _read_segments(spark, data_dir), targets
    )
    retention.run_retention(targets.store(spark))
    return retention.read_hourly_summaries(targets.store(spark))


def monitor_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitor's store using the original segments, and count the records made stale by revisions."""
    targets = monitor.MonitorTargets(new_folder(spark, "monitor-audit"))
    pings = _read_pings(spark, data_dir)
    original_segments = _read_segments(spark, data_dir)
    monitor.run_backfill(pings, original_segments, targets)
    revised_segments = upsert_road_list(
        original_segments, read_table(spark, data_dir, "segment_files")
    )
    return count_daily_findings(
        audit_store(targets.store(spark), pings, revised_segments)
    )


def penalty_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record penalties using the original segments, backfill using the revised ones, and post the corrections."""
    ledger = PenaltyLedger(
        *(
            ParquetTable(new_folder(spark, name))
            for name in (monitor.PENALTIES, CORRECTIONS)
        )
    )
    pings = _read_pings(spark, data_dir)
    original_segments = _read_segments(spark, data_dir)
    revised_segments = upsert_road_list(
        original_segments, read_table(spark, data_dir, "segment_files")
    )
    targets = monitor.MonitorTargets(new_folder(spark, "monitor-revised"))
    run_concurrently(
        spark,
        [
            lambda: _record_and_read_penalties(spark, data_dir, ledger.penalties),
            lambda: monitor.run_backfill(pings, revised_segments, targets),
        ],
    )
    return ledger.reconcile(targets.store(spark), today=date.max).posted.drop(
        "posted_at"
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cars by number of days with speeding."""
    return violations.repeat_offenders(matched_pings(spark, data_dir))


def section_speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect average-speed violations along road sections."""
    return violations.detect_section_violations(matched_pings(spark, data_dir))


def speeding_by_limit_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate speeding against the revised speed limits."""
    revisions = delivered_limits(read_table(spark, data_dir, "segment_files"))
    jobs = [
        lambda: matched_pings(spark, data_dir),
        lambda: violations.explode_limits_by_day(revisions),
    ]
    return violations.speeding_by_limit_in_force(*run_concurrently(spark, jobs))


def car_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's trips."""
    return tracks.trips(_read_pings(spark, data_dir))


def trip_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips between grid cells."""
    return tracks.build_origin_destination_matrix(_read_pings(spark, data_dir))


def car_stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each car's stops."""
    return tracks.detect_stop_episodes(_read_pings(spark, data_dir))


def harsh_braking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh braking between consecutive pings."""
    return tracks.detect_harsh_braking(_read_pings(spark, data_dir))


def tracker_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trackers with physically impossible position jumps."""
    return tracks.detect_position_jumps(_read_pings(spark, data_dir))


def tracker_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health metrics for the feed."""
    return feed.compute_feed_health(_read_pings(spark, data_dir))


def tracker_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tracker clock offsets by date."""
    return feed.detect_clock_offsets(read_table(spark, data_dir, "pings"))


def ping_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all arrival dates into the minute rollup table and return its contents."""
    table = feed.MinuteRollupTable(spark, new_folder(spark, "minute-rollup"))
    table.load(_read_pings(spark, data_dir))
    return table.read()


def encoded_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored ping as a JSON message."""
    return feed.ping_messages(_read_pings(spark, data_dir))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored message into its ping fields and status."""
    return decode_messages(read_table(spark, data_dir, "ping_messages")).select(
        "message_id", "status", "car_id", "ts", "lat", "lon", "speed"
    )


def ping_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored pings to a folder topic and return the messages."""
    return feed.republish(
        _read_pings(spark, data_dir), FolderTopic(new_folder(spark, "ping-topic"))
    )


def ping_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a history table with the stored pings, merge in the topic's messages and return its contents."""
    ping_history = history.PingHistory(spark, new_folder(spark, "ping-history"))
    ping_history.fold_pings(_read_pings(spark, data_dir))
    ping_history.fold_messages(read_table(spark, data_dir, "ping_messages"))
    return ping_history.read()


def shared_tracker_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ping to the track of the vehicle that sent it."""
    return untangle.build_vehicle_tracks(_read_pings(spark, data_dir))
