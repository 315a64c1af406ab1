"""Calendar, season and temperature attributes of an accident."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    dayname,
    floor,
    lit,
    lpad,
    pmod,
    try_element_at,
    when,
    year,
)

from lanewise.functions.parsing import as_column

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Inclusive daytime hour range, followed by the part-of-day codes and their dashboard labels.
DAYTIME_HOURS = (6, 23)
DAYTIME, NIGHT = "PART_1", "PART_2"
PART_OF_DAY_LABELS = {DAYTIME: "06:00 - 23:00", NIGHT: "23:00 - 06:00"}


def calendar_date(timestamp: Column | str) -> Column:
    """Return the date of a wall-clock timestamp."""
    return as_column(timestamp).cast("date")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return dayname(timestamp)


def year_text(timestamp: Column | str) -> Column:
    """Return the year as a zero-padded four-digit string."""
    return lpad(year(timestamp).cast("string"), 4, "0")


def part_of_day(
    hour: Column | str, daytime_hours: tuple[int, int] = DAYTIME_HOURS
) -> Column:
    """Return ``DAYTIME`` for hours within ``daytime_hours`` (inclusive), and ``NIGHT`` for other hours or null."""
    return when(as_column(hour).between(*daytime_hours), DAYTIME).otherwise(NIGHT)


def part_of_day_label(code: Column | str) -> Column:
    """Return the dashboard label for a part-of-day code, or null if the code is unknown."""
    labels = create_map(
        *[lit(text) for entry in PART_OF_DAY_LABELS.items() for text in entry]
    )
    return try_element_at(labels, as_column(code))


def season(month: Column | str) -> Column:
    """Map a month to its season: 1 for Dec-Feb, 2 for Mar-May, 3 for Jun-Aug and 4 for Sep-Nov."""
    return floor(pmod(month, lit(12)) / 3) + 1


def celsius(fahrenheit: Column | str) -> Column:
    """Convert Fahrenheit to Celsius without rounding."""
    return (as_column(fahrenheit) - 32) * 5 / 9
