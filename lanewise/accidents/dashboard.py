"""Refresh the tables used by the accident dashboard."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from lanewise.accidents import reports
from lanewise.accidents.loading import accidents_table, store_accidents
from lanewise.plans.parallel import run_concurrently
from lanewise.sources.tables import ParquetTable

REPORTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "accidents_per_day": reports.per_day,
    "accidents_per_part_of_day": reports.per_part_of_day,
    "accidents_per_county": reports.per_county,
    "accidents_temperature_split": reports.temperature_split,
    "accidents_per_weather": reports.per_weather,
    "accidents_weekday_share": reports.weekday_share,
    "cities_fewest_accidents": reports.cities_with_fewest,
    "accidents_daily_change": reports.daily_change,
    "top_years_per_state": reports.top_years,
}


def refresh_dashboard(accidents: DataFrame, target_dir: str) -> dict[str, DataFrame]:
    """Overwrite the enriched table and each report table under ``target_dir``, and return the stored reports.

    The reports are computed from the stored table, so they all reflect the same snapshot.
    """
    snapshot_df = store_accidents(accidents, accidents_table(f"{target_dir}/accidents"))

    def refresh_report(name: str) -> DataFrame:
        return ParquetTable(f"{target_dir}/reports/{name}").replace(
            REPORTS[name](snapshot_df)
        )

    return dict(
        zip(
            REPORTS,
            run_concurrently(
                accidents.sparkSession,
                [partial(refresh_report, name) for name in REPORTS],
            ),
        )
    )


def _normalize_report(name: str, report_df: DataFrame) -> DataFrame:
    if name == "accidents_temperature_split":
        report_df = report_df.toDF("above", "under").unpivot(
            [], ["above", "under"], "label", "amount"
        )
    label_column, amount_column, *rank_columns = [
        column for column in report_df.columns if column != "year"
    ]
    return report_df.selectExpr(
        f"'{name}' AS report",
        f"string({label_column}) AS label",
        "year" if "year" in report_df.columns else "string(NULL) AS year",
        f"double({amount_column}) AS amount",
        f"int({rank_columns[0] if rank_columns else 'NULL'}) AS rank_no",
    )


def union_reports(stored_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into a common schema. Each has a label column, then an amount, and optionally a year and rank."""
    return reduce(
        DataFrame.union,
        [
            _normalize_report(name, report_df)
            for name, report_df in stored_reports.items()
        ],
    )
