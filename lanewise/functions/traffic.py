"""Predicates for classifying speeds and accident severity. The arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# In km/h: tolerance above the speed limit, maximum plausible reading, and maximum implied speed between two pings.
SPEEDING_TOLERANCE = 10
MAX_PLAUSIBLE_SPEED = 250
MAX_IMPLIED_SPEED = 300


def is_speeding(
    speed: str = "speed",
    limit: str = "speed_limit",
    tolerance: float = SPEEDING_TOLERANCE,
) -> Column:
    """Check whether the speed exceeds the limit by more than the tolerance; false if either is null."""
    return expr(f"coalesce({speed} > {limit} + {tolerance}D, false)")


def is_stopped(speed: str = "speed") -> Column:
    """Check whether the speed is exactly zero; false if it is null."""
    return expr(f"{speed} <=> 0D")


def is_plausible(speed: str = "speed") -> Column:
    """Check whether the speed is plausible for a road vehicle. Trackers send -1 and 255 for missing readings."""
    return expr(f"{speed} BETWEEN 0 AND {MAX_PLAUSIBLE_SPEED}")


def is_moving(speed: str = "speed") -> Column:
    """Check whether the speed is plausible and above zero."""
    return expr(f"{speed} > 0 AND {speed} <= {MAX_PLAUSIBLE_SPEED}")


def exceeds_max_implied_speed(km: str, seconds: str) -> Column:
    """Check whether the distance and elapsed time imply a speed that is impossible for a road vehicle."""
    return expr(f"{km} * 3600 / nullif({seconds}, 0) > {MAX_IMPLIED_SPEED}")


def is_severe(severity: str = "severity") -> Column:
    """Check whether an accident has severity 3 or 4, the highest of the four levels."""
    return expr(f"{severity} IN (3, 4)")
