"""The nine dashboard reports over enriched accidents. All rows are counted, and null keys form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    row_number,
)

from lanewise.functions.calendar import part_of_day_label
from lanewise.functions.ratios import zero_if_null, percentage


def count_by(
    accidents: DataFrame, group_keys: list[str], count_column: str
) -> DataFrame:
    """Count rows grouped by ``group_keys``."""
    return accidents.groupBy(*group_keys).agg(count("*").alias(count_column))


def per_day(accidents: DataFrame) -> DataFrame:
    """Count accidents per date, omitting dates with no accidents."""
    return count_by(accidents, ["date"], "number_of_accidents")


def per_part_of_day(accidents: DataFrame) -> DataFrame:
    """Count daytime and nighttime accidents."""
    counts_df = count_by(accidents, ["part_of_day"], "count")
    return counts_df.select(
        part_of_day_label("part_of_day").alias("part_of_day_timeframe"), "count"
    )


def per_county(accidents: DataFrame) -> DataFrame:
    """Count accidents per county name, combining same-named counties across states."""
    return count_by(accidents, ["county"], "count")


def per_weather(accidents: DataFrame) -> DataFrame:
    """Count accidents per weather condition."""
    return count_by(accidents, ["weather_condition"], "accidents_per_weather_condition")


def per_city(accidents: DataFrame) -> DataFrame:
    """Count accidents per city name, combining same-named cities across states."""
    return count_by(accidents, ["city"], "accidents_count")


def per_state_and_year(accidents: DataFrame) -> DataFrame:
    """Count accidents per state and year."""
    return count_by(accidents, ["state", "year"], "accidents_no")


def totals(accidents: DataFrame) -> DataFrame:
    """Return a single row with the total accident count and mean temperature.

    The mean is clamped to the observed range so that floating-point error cannot put identical readings above it.
    """
    mean = expr("least(greatest(avg(temperature), min(temperature)), max(temperature))")
    return accidents.agg(count("*").alias("accidents"), mean.alias("avg_temperature"))


def above_mean_temperature(accidents: DataFrame) -> DataFrame:
    """Return accidents with a temperature above the overall mean."""
    return accidents.where(
        col("temperature") > totals(accidents).select("avg_temperature").scalar()
    )


def temperature_split(accidents: DataFrame) -> DataFrame:
    """Return the percentage of accidents above the mean temperature and of the rest, including null temperatures."""
    is_above_mean = (
        col("temperature") > totals(accidents).select("avg_temperature").scalar()
    )
    counts_df = accidents.select(is_above_mean.alias("above")).selectExpr(
        "count_if(above) AS above", "count(*) AS total"
    )
    return counts_df.select(
        percentage("above", "total").alias("percentage_of_accidents_above_avg_temp"),
        percentage(expr("total - above"), "total").alias(
            "percentage_of_accidents_under_avg_temp"
        ),
    )


def with_total(counts_df: DataFrame, count_column: str) -> DataFrame:
    """Add ``total``, the sum of ``count_column`` over all rows, using a scalar subquery."""
    return counts_df.withColumn("total", counts_df.agg(F.sum(count_column)).scalar())


def weekday_share(accidents: DataFrame) -> DataFrame:
    """Return the percentage of accidents on each day of the week."""
    # With at most eight groups, an unpartitioned window is cheap and avoids a second scan for the total.
    total = F.sum("accidents").over(Window.partitionBy())
    share = percentage("accidents", total).alias(
        "percentage_of_accidents_per_day_of_week"
    )
    return count_by(accidents, ["day_of_week"], "accidents").select(
        "day_of_week", share
    )


def ranked_cities(accidents: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Return cities with their dense rank by ascending accident count, up to ``max_rank`` if given.

    Only distinct counts are ranked in a single partition. N accidents yield fewer than sqrt(2 N) distinct counts.
    """
    cities_df = per_city(accidents)
    distinct_counts_df = cities_df.select("accidents_count").distinct()
    if max_rank is not None:
        distinct_counts_df = broadcast(
            distinct_counts_df.orderBy("accidents_count").limit(max_rank)
        )
    ranks_df = distinct_counts_df.withColumn(
        "rank_no", row_number().over(Window.orderBy("accidents_count"))
    )
    return cities_df.join(ranks_df, "accidents_count").select(
        "city", "accidents_count", "rank_no"
    )


def cities_with_fewest(accidents: DataFrame, max_rank: int = 9) -> DataFrame:
    """Return cities whose accident count is among the ``max_rank`` lowest distinct counts."""
    return ranked_cities(accidents, max_rank)


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by date ascending, nulls last."""
    return df.orderBy(asc_nulls_last("date"))


def with_previous_count(daily_df: DataFrame) -> DataFrame:
    """Add the previous available date's count, or zero, to :func:`per_day` output, which has one row per date."""
    previous_count = lag("number_of_accidents").over(
        Window.orderBy(asc_nulls_last("date"))
    )
    return daily_df.withColumn("previous_accidents", zero_if_null(previous_count))


def daily_change(accidents: DataFrame) -> DataFrame:
    """Return the change in accident count from the previous available date, sorted by date."""
    daily_df = with_previous_count(per_day(accidents))
    return sort_by_date(
        daily_df.selectExpr(
            "date", "number_of_accidents - previous_accidents AS accident_diff"
        )
    )


def ranked_years(accidents: DataFrame) -> DataFrame:
    """Rank years within each state by descending accident count, breaking ties by earliest year."""
    window = Window.partitionBy("state").orderBy(
        desc("accidents_no"), asc_nulls_last("year")
    )
    return per_state_and_year(accidents).withColumn(
        "row_index", row_number().over(window)
    )


def top_years(accidents: DataFrame) -> DataFrame:
    """Return the two years with the most accidents in each state."""
    return ranked_years(accidents).where("row_index <= 2")
