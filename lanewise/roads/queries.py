"""Entry points for road jobs and reports, each of which runs on a directory of input tables.

Jobs that persist data write to a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.geo import distance_km
from lanewise.operators.nearest import ENDS, get_valid_segments
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import new_folder
from lanewise.roads import (
    audit,
    cameras,
    discovery,
    history,
    jams,
    network,
    safety,
    traffic,
)
from lanewise.sources.tables import ParquetTable, read_table
from lanewise.vehicles.queries import matched_pings


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_segments")


def segment_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered segment files and return both valid and quarantined records."""
    files = read_table(spark, data_dir, "segment_files")
    return history.load_segment_files(files, new_folder(spark, "segment-load")).drop(
        "delivered_at"
    )


def segment_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the segment history from the road list, merge in the revisions and return it."""
    segment_history = history.SegmentHistory(
        spark, new_folder(spark, "segment-history")
    )
    segment_history.merge_road_list(_read_segments(spark, data_dir))
    segment_history.merge_revisions(read_table(spark, data_dir, "segment_files"))
    return segment_history.read()


def segment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each valid segment."""
    return get_valid_segments(_read_segments(spark, data_dir)).select(
        "road_id", distance_km(*ENDS).alias("length_km")
    )


def segment_lengths_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every segment's length with the SQL distance function. Invalid segments get a null length."""
    return network.with_length(_read_segments(spark, data_dir)).select(
        "road_id", "length_km"
    )


def road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total length of each named road."""
    return network.road_lengths(_read_segments(spark, data_dir))


def road_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road list rows that fail data quality checks, with the reasons."""
    return audit.audit_road_list(_read_segments(spark, data_dir))


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each junction to its connected component of the road network."""
    return network.network_components(_read_segments(spark, data_dir))


def road_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driving time from each junction to an expressway."""
    return network.expressway_travel_times(_read_segments(spark, data_dir))


def segment_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each segment's speeds by hour of day."""
    return traffic.speed_profile(matched_pings(spark, data_dir))


def road_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's travel time relative to free flow, by hour of day."""
    return traffic.congestion_index(matched_pings(spark, data_dir))


def segment_turn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle transitions between segments."""
    return traffic.turn_counts(matched_pings(spark, data_dir))


def segment_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each segment by how much of the traffic flow leads to it."""
    return traffic.score_segment_importance(matched_pings(spark, data_dir))


def approx_cars_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cars per road from stored daily sketches."""
    return traffic.approximate_cars(
        matched_pings(spark, data_dir), ParquetTable(new_folder(spark, "car-sketches"))
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per road and speed limit."""
    return traffic.approximate_speed_percentiles(matched_pings(spark, data_dir))


def traffic_jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic jam episodes on each segment."""
    return jams.jam_episodes(matched_pings(spark, data_dir))


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traffic jams across adjacent segments and minutes."""
    return jams.jam_clusters(
        matched_pings(spark, data_dir), _read_segments(spark, data_dir)
    )


def accidents_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accidents on each segment."""
    return safety.accidents_per_segment(
        read_table(spark, data_dir, "accidents_raw"), _read_segments(spark, data_dir)
    )


def segment_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by accident count relative to traffic volume."""
    accidents = read_table(spark, data_dir, "accidents_raw")
    jobs = [
        lambda: safety.count_matched_accidents(
            accidents, _read_segments(spark, data_dir)
        ),
        lambda: matched_pings(spark, data_dir),
    ]
    return safety.accident_rates(*run_concurrently(spark, jobs))


def road_closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest detour for each link closure, or the number of junctions that it disconnects."""
    return network.closure_detours(_read_segments(spark, data_dir))


def missing_road_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently driven roads that are missing from the road list."""
    return discovery.find_missing_roads(
        read_table(spark, data_dir, "pings"), _read_segments(spark, data_dir)
    )


def speed_camera_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments with speeding offences, flagging a small subset that covers 90% of the offences."""
    return cameras.select_camera_sites(matched_pings(spark, data_dir))
