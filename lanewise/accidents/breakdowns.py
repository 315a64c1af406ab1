"""Additional profiles and breakdowns of enriched accidents. All rows are counted, including duplicates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    expr,
    get,
    lit,
    spark_partition_id,
)

from lanewise.functions.clock import MINUTE, elapsed
from lanewise.functions.ratios import percentage
from lanewise.functions.traffic import is_severe
from lanewise.operators.ranking import percentile, value_distribution, weighted_mean
from lanewise.schemas import ACCIDENT_TYPES
from lanewise.plans.parallel import shuffle_partitions

PLAUSIBLE_TEMPERATURE_FILTER = "temperature_f BETWEEN -80 AND 140"
BAND_WIDTH_CELSIUS = 5
_SUSPECT_CONDITIONS = {
    "severity": "severity NOT BETWEEN 1 AND 4",
    "start_lat": "abs(start_lat) > 90",
    "start_lng": "abs(start_lng) > 180",
    "temperature_f": f"NOT {PLAUSIBLE_TEMPERATURE_FILTER}",
    "end_time": "end_time < start_time",
}


def accident_counts() -> list[Column]:
    """Return aggregate expressions for the total (``accidents``) and ``severe`` accident counts."""
    return [count("*").alias("accidents"), count_if(is_severe()).alias("severe")]


def _column_profile_sql(index: int, name: str, data_type: str) -> str:
    """Build a column's ``stack`` arguments: its index, one value expression per type, and a suspect flag."""
    text_sql = name if data_type == "string" else "string(NULL)"
    time_sql = name if data_type == "timestamp_ntz" else "CAST(NULL AS TIMESTAMP_NTZ)"
    number_sql = (
        "double(NULL)"
        if data_type in ("string", "timestamp_ntz")
        else f"double({name})"
    )
    suspect_sql = (
        f"{name} = '' OR {name} != trim({name})"
        if data_type == "string"
        else _SUSPECT_CONDITIONS.get(name, "false")
    )
    return f"{index}, {text_sql}, {time_sql}, {number_sql}, {suspect_sql}"


def quality_profile(accidents: DataFrame) -> DataFrame:
    """Count null, distinct and suspect values for every raw column in a single scan.

    Columns are unpivoted into narrow (column, value) rows, which aggregate map-side and partition evenly.
    """
    stack_args = ", ".join(
        _column_profile_sql(index, *column)
        for index, column in enumerate(ACCIDENT_TYPES.items())
    )
    value_counts_df = (
        accidents.selectExpr(
            f"stack({len(ACCIDENT_TYPES)}, {stack_args}) AS (place, text, time, number, suspect)"
        )
        .groupBy("place", "text", "time", "number")
        .agg(count("*").alias("rows"), count_if("suspect").alias("suspects"))
        .selectExpr(
            "place",
            "text IS NULL AND time IS NULL AND number IS NULL AS missing",
            "rows",
            "suspects",
        )
    )
    zero_counts_df = accidents.sparkSession.range(
        len(ACCIDENT_TYPES), numPartitions=1
    ).selectExpr("int(id)", "true", "0L", "0L")
    column_names = lit(list(ACCIDENT_TYPES))
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy("place")
        .agg(
            expr("sum(rows) AS total_rows"),
            expr("sum(if(missing, rows, 0)) AS null_rows"),
            expr("count_if(NOT missing) AS distinct_values"),
            expr("sum(suspects) AS suspect_rows"),
        )
        .select(
            get(column_names, "place").alias("column_name"),
            "total_rows",
            "null_rows",
            "distinct_values",
            "suspect_rows",
        )
    )


def place_rollup(accidents: DataFrame) -> DataFrame:
    """Roll up counts by country (level 0), state (1), county (2) and city (3), with the percentage of the parent."""
    location_columns = ["state", "county", "city"]
    rollup_df = (
        accidents.groupBy(*location_columns)
        .agg(*accident_counts())
        .rollup(*location_columns)
        .agg(
            expr("int(3 - bit_count(grouping_id())) AS place_level"),
            F.sum("accidents").alias("accidents"),
            F.sum("severe").alias("severe"),
        )
        .where("accidents > 0")
    )
    parent_window = Window.partitionBy(
        "place_level",
        expr("if(place_level > 1, state, NULL)"),
        expr("if(place_level > 2, county, NULL)"),
    )
    pct_of_parent = percentage(
        "accidents", F.sum("accidents").over(parent_window)
    ).alias("pct_of_parent")
    return rollup_df.select(
        "place_level", *location_columns, "accidents", "severe", pct_of_parent
    )


def season_weather(accidents: DataFrame) -> DataFrame:
    """Return accident share, severity and mean temperature by season and trimmed, lowercased weather condition."""
    weather = expr("nullif(lower(trim(weather_condition)), '') AS weather")
    stats_df = accidents.groupBy("season", weather).agg(
        *accident_counts(),
        expr("count_if(severity BETWEEN 1 AND 4) AS graded"),
        avg("temperature").alias("avg_temperature"),
    )
    return stats_df.select(
        "season",
        "weather",
        "accidents",
        percentage(
            "accidents", F.sum("accidents").over(Window.partitionBy("season"))
        ).alias("pct_of_season"),
        percentage("severe", "graded").alias("severe_pct"),
        "avg_temperature",
    )


def temperature_bands(accidents: DataFrame) -> DataFrame:
    """Count accidents by part of day and five-degree Celsius band, with the cumulative percentage."""
    band = expr(
        f"int(floor(floor(temperature) / {BAND_WIDTH_CELSIUS}) * {BAND_WIDTH_CELSIUS}) AS band_from"
    )
    bands_df = (
        accidents.where(PLAUSIBLE_TEMPERATURE_FILTER)
        .groupBy("part_of_day", band)
        .agg(*accident_counts())
    )
    window = Window.partitionBy("part_of_day")
    running_total = F.sum("accidents").over(window.orderBy("band_from"))
    return bands_df.withColumn(
        "cumulative_pct", percentage(running_total, F.sum("accidents").over(window))
    )


def clearance_times(accidents: DataFrame) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of clearance minutes by state and severity."""
    cleared_df = accidents.where("end_time >= start_time").withColumn(
        "minutes", elapsed("start_time", "end_time", MINUTE)
    )
    return (
        value_distribution(cleared_df, ["state", "severity"], "minutes")
        .groupBy("state", "severity")
        .agg(
            F.sum("weight").alias("accidents"),
            weighted_mean("minutes").alias("mean_minutes"),
            percentile("minutes", 0.5).alias("median_minutes"),
            percentile("minutes", 0.9).alias("p90_minutes"),
        )
    )


def frequent_streets(accidents: DataFrame, share: float = 0.002) -> DataFrame:
    """Find streets with at least ``share`` of the accidents using a fixed-size frequent-items sketch.

    Streets below half that share are never returned, and the count error is less than an eighth of it. The
    sketch's error is at most 3.5 / capacity of the row count, regardless of ordering or partitioning. Partition
    sketches are merged in two stages so that no single task receives all of them.
    """
    capacity = math.ceil(3.5 * 8 / share)
    valid_df = accidents.where(
        "state IS NOT NULL AND city IS NOT NULL AND street IS NOT NULL"
    )
    merge_bucket = spark_partition_id() % math.ceil(
        math.sqrt(shuffle_partitions(accidents.sparkSession))
    )
    partial_sketches_df = (
        valid_df.withColumn("merger", merge_bucket)
        .groupBy("merger")
        .agg(
            count("*").alias("total"),
            expr(
                f"approx_top_k_accumulate(to_json(array(state, city, street)), {capacity}) AS sketch"
            ),
        )
    )
    # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialize.
    combined_df = partial_sketches_df.groupBy(lit(True)).agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
    )
    estimates_df = combined_df.selectExpr(
        "total", f"approx_top_k_estimate(sketch, {math.ceil(2 / share)}) AS items"
    )
    frequent_df = estimates_df.selectExpr("total", "inline(items)").where(
        f"count >= {0.75 * share}D * total"
    )
    return frequent_df.selectExpr(
        "from_json(item, 'array<string>') AS place", "count"
    ).selectExpr(
        "place[0] AS state",
        "place[1] AS city",
        "place[2] AS street",
        "count AS accidents",
    )
