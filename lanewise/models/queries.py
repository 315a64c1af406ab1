"""Entry points that train and score each model on a directory of input tables.

Models are saved to a new directory under the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.models import accidents, incidents, speeds
from lanewise.plans.workspace import new_folder
from lanewise.sources.tables import read_table
from lanewise.vehicles.queries import matched_pings


def accident_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent accident is severe."""
    return accidents.severity_model(
        read_table(spark, data_dir, "accidents_raw"),
        new_folder(spark, "severity-model"),
    )


def accident_clearance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the clearance time in minutes for each recent accident."""
    return accidents.clearance_model(
        read_table(spark, data_dir, "accidents_raw"),
        new_folder(spark, "clearance-model"),
    )


def accident_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily accident counts per state for the last year."""
    return accidents.forecast_daily_accidents(
        read_table(spark, data_dir, "accidents_raw")
    )


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hourly speeds per segment for the most recent days."""
    segments = read_table(spark, data_dir, "road_segments")
    return speeds.forecast_speeds(
        matched_pings(spark, data_dir), segments, new_folder(spark, "speed-model")
    )


def missing_speed_limit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speed limit of each segment with enough traffic data."""
    return speeds.estimate_speed_limits(
        matched_pings(spark, data_dir), read_table(spark, data_dir, "road_segments")
    )


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cars by driving style."""
    return speeds.cluster_driving_styles(matched_pings(spark, data_dir))


def traffic_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abnormal slowdowns and flag those with no matching accident report."""
    return incidents.detect_incidents(
        matched_pings(spark, data_dir), read_table(spark, data_dir, "accidents_raw")
    )
