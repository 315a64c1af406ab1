"""Entry points for running accident jobs and reports on a directory of input tables.

Jobs that write output use a new subdirectory of the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewise.accidents import (
    breakdowns,
    dashboard,
    duplicates,
    hotspots,
    impact,
    reports,
    risk,
    secondary,
    trends,
)
from lanewise.accidents.enrich import ADDED_COLUMNS, enrich_accidents
from lanewise.functions.calendar import part_of_day_label
from lanewise.functions.ratios import percentage
from lanewise.plans.workspace import new_folder
from lanewise.sources.database import get_session_jdbc_table
from lanewise.sources.tables import ParquetTable, read_table

MONTHS = ("month", 1, 12)


def _read_raw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accidents_raw")


def enriched_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accident records with the eight derived calendar and temperature columns."""
    return enrich_accidents(_read_raw_accidents(spark, data_dir))


def accident_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables and return the union of all nine reports."""
    return dashboard.union_reports(
        dashboard.refresh_dashboard(
            _read_raw_accidents(spark, data_dir), new_folder(spark, "dashboard")
        )
    )


def accidents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per date."""
    return reports.per_day(enriched_accidents(spark, data_dir))


def accidents_per_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daytime and nighttime accidents."""
    return reports.per_part_of_day(enriched_accidents(spark, data_dir))


def accidents_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per county name."""
    return reports.per_county(_read_raw_accidents(spark, data_dir))


def accidents_temperature_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of accidents above the mean temperature and the remaining percentage."""
    return reports.temperature_split(enriched_accidents(spark, data_dir))


def accidents_per_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per weather condition."""
    return reports.per_weather(_read_raw_accidents(spark, data_dir))


def accidents_weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of accidents on each day of the week."""
    return reports.weekday_share(enriched_accidents(spark, data_dir))


def cities_fewest_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with the fewest accidents, including ties."""
    return reports.cities_with_fewest(_read_raw_accidents(spark, data_dir))


def accidents_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in accident count from the previous available date."""
    return reports.daily_change(enriched_accidents(spark, data_dir))


def top_years_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two years with the most accidents in each state."""
    return reports.top_years(enriched_accidents(spark, data_dir))


def accident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total accident count and mean temperature."""
    return reports.totals(enriched_accidents(spark, data_dir))


def accidents_above_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents with a temperature above the overall mean."""
    return reports.above_mean_temperature(enriched_accidents(spark, data_dir)).select(
        "accident_id", "start_time", "temperature"
    )


def accidents_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per city name."""
    return reports.per_city(_read_raw_accidents(spark, data_dir))


def accidents_per_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per state and year."""
    return reports.per_state_and_year(enriched_accidents(spark, data_dir))


def city_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's dense rank by ascending accident count."""
    return reports.ranked_cities(_read_raw_accidents(spark, data_dir))


def year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years within each state by descending accident count."""
    return reports.ranked_years(enriched_accidents(spark, data_dir))


def days_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily accident counts sorted by date."""
    return reports.sort_by_date(accidents_per_day(spark, data_dir))


def days_with_previous_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily accident counts with the previous available date's count, defaulting to zero."""
    return reports.with_previous_count(accidents_per_day(spark, data_dir))


def cities_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident counts per city with the grand total."""
    return reports.with_total(accidents_per_city(spark, data_dir), "accidents_count")


def city_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's percentage of all accidents."""
    return cities_with_total(spark, data_dir).select(
        "city", percentage("accidents_count", "total").alias("percentage")
    )


def _select_attribute(
    spark: SparkSession, data_dir: str, name: str, source: str = "start_time"
) -> DataFrame:
    return enriched_accidents(spark, data_dir).select("accident_id", source, name)


def accident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's calendar date."""
    return _select_attribute(spark, data_dir, "date")


def accident_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's day of the week."""
    return _select_attribute(spark, data_dir, "day_of_week")


def accident_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's month."""
    return _select_attribute(spark, data_dir, "month")


def accident_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's year as a string."""
    return _select_attribute(spark, data_dir, "year")


def accident_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hour of day."""
    return _select_attribute(spark, data_dir, "hours")


def accident_parts_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's part of day."""
    return _select_attribute(spark, data_dir, "part_of_day")


def accident_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's part of day with its dashboard label."""
    return accident_parts_of_day(spark, data_dir).withColumn(
        "part_of_day_timeframe", part_of_day_label(col("part_of_day"))
    )


def accident_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's season."""
    return _select_attribute(spark, data_dir, "season")


def accident_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's temperature in degrees Celsius."""
    return _select_attribute(spark, data_dir, "temperature", "temperature_f")


def accident_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and suspect values for every raw column."""
    return breakdowns.quality_profile(_read_raw_accidents(spark, data_dir))


def accident_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accident counts by state, county and city."""
    return breakdowns.place_rollup(_read_raw_accidents(spark, data_dir))


def accident_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accidents by season and weather condition."""
    return breakdowns.season_weather(enriched_accidents(spark, data_dir))


def accident_temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by part of day and five-degree Celsius band."""
    return breakdowns.temperature_bands(enriched_accidents(spark, data_dir))


def accident_clearance_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clearance time statistics by state and severity."""
    return breakdowns.clearance_times(_read_raw_accidents(spark, data_dir))


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the streets with the most accidents using a frequent-items sketch."""
    return breakdowns.frequent_streets(_read_raw_accidents(spark, data_dir))


def accident_week_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's accident heat map by day of week and hour."""
    return trends.week_hour_matrix(enriched_accidents(spark, data_dir))


def accident_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily counts with rolling means and spikes."""
    return trends.rolling_trend(enriched_accidents(spark, data_dir))


def accident_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly accident counts year over year."""
    return trends.year_over_year(enriched_accidents(spark, data_dir))


def accident_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten grid cells by accident count."""
    return hotspots.hotspot_cells(_read_raw_accidents(spark, data_dir))


def accident_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions of adjacent grid cells with high accident counts."""
    return hotspots.hotspot_regions(_read_raw_accidents(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that occurred near and shortly after another accident."""
    return secondary.secondary_accidents(_read_raw_accidents(spark, data_dir))


def accident_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same accident."""
    return duplicates.duplicate_groups(_read_raw_accidents(spark, data_dir))


def accident_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic slowdown near each accident."""
    return impact.traffic_impact(
        _read_raw_accidents(spark, data_dir), read_table(spark, data_dir, "pings")
    )


def accident_risk_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of location, time, weather and road factors with an elevated severe accident rate."""
    return risk.risk_patterns(_read_raw_accidents(spark, data_dir))
