"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These expressions avoid that. They take column names.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _micros_sql(start: str, end: str) -> str:
    return f"(({end} - {start}) div {_MICROSECOND})"


def epoch_micros(timestamp: str) -> Column:
    """Return microseconds since the Unix epoch, treating the wall-clock timestamp as UTC."""
    return expr(_micros_sql(_EPOCH, timestamp))


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return expr(f"{_EPOCH} + ({micros}) * {_MICROSECOND}")


def elapsed(start: str, end: str, unit: int = SECOND) -> Column:
    """Return the duration from ``start`` to ``end`` as a double, in units of ``unit`` microseconds."""
    return expr(f"{_micros_sql(start, end)} / {unit}D")


def floor_time(timestamp: str, unit: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval of ``unit`` microseconds."""
    return expr(
        f"{timestamp} - pmod({_micros_sql(_EPOCH, timestamp)}, {unit}L) * {_MICROSECOND}"
    )


def interval_index(micros: str, unit: int) -> Column:
    """Return the index of the interval of ``unit`` microseconds that contains an epoch time."""
    return expr(f"(({micros}) - pmod({micros}, {unit}L)) div {unit}L")


def time_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. Timezone-aware datetimes are converted to UTC first."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def datetime_to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds, matching :func:`epoch_micros`."""
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for processing timestamps."""
    return datetime.now(timezone.utc)
