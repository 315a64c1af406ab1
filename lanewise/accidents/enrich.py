"""Cast accident records to the schema and derive the columns that reports group by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from lanewise.functions import calendar
from lanewise.functions.clock import epoch_micros
from lanewise.functions.geo import is_in_coordinate_range
from lanewise.functions.parsing import parse_as, quoted
from lanewise.schemas import ACCIDENT_FIELDS

ADDED_COLUMNS = (
    "date",
    "day_of_week",
    "month",
    "year",
    "hours",
    "part_of_day",
    "season",
    "temperature",
)


def cast_accident_columns(raw_df: DataFrame) -> DataFrame:
    """Rename and cast CSV string columns to the accident schema, matching names case-insensitively.

    Missing columns and unparseable values become null. Unknown columns pass through.
    """
    unmatched_columns = {name.lower(): name for name in raw_df.columns}
    typed_columns: list[Column] = []
    for header, name, data_type in ACCIDENT_FIELDS:
        matches = [
            quoted(unmatched_columns.pop(alias))
            for alias in (header.lower(), name)
            if alias in unmatched_columns
        ]
        typed_columns.append(
            (
                parse_as(coalesce(*matches), data_type)
                if matches
                else lit(None).cast(data_type)
            ).alias(name)
        )
    return raw_df.select(*typed_columns, *map(quoted, unmatched_columns.values()))


def enrich_accidents(
    accidents: DataFrame, daytime_hours: tuple[int, int] = calendar.DAYTIME_HOURS
) -> DataFrame:
    """Add the eight :data:`ADDED_COLUMNS`, derived from ``start_time`` and ``temperature_f``."""
    month = F.month("start_time")
    hour = F.hour("start_time")
    return accidents.withColumns(
        {
            "date": calendar.calendar_date("start_time"),
            "day_of_week": calendar.day_of_week("start_time"),
            "month": month,
            "year": calendar.year_text("start_time"),
            "hours": hour,
            "part_of_day": calendar.part_of_day(hour, daytime_hours),
            "season": calendar.season(month),
            "temperature": calendar.celsius("temperature_f"),
        }
    )


def filter_valid_positions(accidents: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and add ``latitude``, ``longitude`` and the start time as epoch ``micros``."""
    return accidents.where(
        is_in_coordinate_range("start_lat", "start_lng")
    ).withColumns(
        {
            "latitude": expr("start_lat + 0D"),
            "longitude": expr("start_lng + 0D"),
            "micros": epoch_micros("start_time"),
        }
    )


def filter_complete_accidents(accidents: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_positions` and drop rows with a null ID or start time."""
    return filter_valid_positions(accidents).where(
        "accident_id IS NOT NULL AND start_time IS NOT NULL"
    )
