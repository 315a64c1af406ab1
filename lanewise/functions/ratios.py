"""Small numeric helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide

from lanewise.functions.parsing import as_column


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return try_divide(as_column(part) * 100.0, total)


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count with zero."""
    return coalesce(count, lit(0))
