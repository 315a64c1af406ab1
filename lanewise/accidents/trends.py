"""Per-state trends in enriched accidents. Windows run on aggregated counts, so the date range bounds their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, get, lead, lit, try_element_at, when

from lanewise.accidents.reports import count_by
from lanewise.functions.calendar import WEEKDAYS
from lanewise.functions.ratios import zero_if_null, percentage

BASELINE_DAYS = 28
MIN_SPIKE_ACCIDENTS = 3


def _filter_with_start_time(accidents: DataFrame) -> DataFrame:
    return accidents.where("start_time IS NOT NULL")


def week_hour_matrix(accidents: DataFrame) -> DataFrame:
    """Count accidents in all 168 weekday-hour cells per state, with each cell's percentage and a peak flag."""
    with_slot = _filter_with_start_time(accidents).withColumn(
        "slot", expr("weekday(date) * 24 + hours")
    )
    state_counts = (
        count_by(with_slot, ["state", "slot"], "accidents")
        .groupBy("state")
        .agg(
            expr("map_from_entries(collect_list(struct(slot, accidents))) AS slots"),
            F.sum("accidents").alias("total"),
            F.max("accidents").alias("peak"),
        )
    )
    cells = state_counts.selectExpr(
        "*", "explode(sequence(0, 7 * 24 - 1)) AS slot"
    ).withColumn("accidents", zero_if_null(try_element_at("slots", "slot")))
    return cells.select(
        "state",
        get(lit(list(WEEKDAYS)), expr("int(slot div 24)")).alias("day_of_week"),
        expr("slot % 24 AS hours"),
        "accidents",
        percentage("accidents", "total").alias("pct_of_state"),
        expr("accidents = peak AS is_peak"),
    )


def rolling_trend(accidents: DataFrame) -> DataFrame:
    """Return zero-filled daily counts with a 7-day rolling mean, flagging spikes above twice the prior 28-day mean."""
    daily_window = Window.partitionBy("state").orderBy("date")
    daily_counts = count_by(
        _filter_with_start_time(accidents), ["state", "date"], "accidents"
    ).withColumn("next_date", lead("date").over(daily_window))
    gap_filled = daily_counts.selectExpr(
        "*",
        "explode(sequence(0, coalesce(datediff(next_date, date) - 1, 0))) AS offset",
    ).selectExpr(
        "state",
        "date_add(date, offset) AS date",
        "if(offset = 0, accidents, 0) AS accidents",
    )
    baseline_window = daily_window.rowsBetween(-BASELINE_DAYS, -1)
    baseline = when(
        count("*").over(baseline_window) == BASELINE_DAYS,
        avg("accidents").over(baseline_window),
    )
    with_means = gap_filled.withColumns(
        {
            "mean_7d": avg("accidents").over(daily_window.rowsBetween(-6, 0)),
            "mean_prior_28d": baseline,
        }
    )
    is_spike = f"coalesce(accidents >= {MIN_SPIKE_ACCIDENTS} AND accidents > 2 * mean_prior_28d, false)"
    return with_means.withColumn("is_spike", expr(is_spike))


def year_over_year(accidents: DataFrame) -> DataFrame:
    """Compare monthly counts with the same month of the previous year and add a year-to-date total."""
    monthly_window = Window.partitionBy("state").orderBy(expr("int(year) * 12 + month"))
    prior_year_count = zero_if_null(
        F.sum("accidents").over(monthly_window.rangeBetween(-12, -12))
    )
    monthly_counts = count_by(
        _filter_with_start_time(accidents), ["state", "year", "month"], "accidents"
    ).withColumn("prior_accidents", prior_year_count)
    return monthly_counts.withColumns(
        {
            "change_pct": percentage(
                expr("accidents - prior_accidents"), "prior_accidents"
            ),
            "year_to_date": F.sum("accidents").over(
                Window.partitionBy("state", "year").orderBy("month")
            ),
        }
    )
