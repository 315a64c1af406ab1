"""Infer data types for string columns from all of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, posexplode

from lanewise.functions.parsing import parse_as, quoted

# Candidate types, narrowest first, mapped to their display names in reports.
TYPE_NAMES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp_ntz": "timestamp",
    "boolean": "boolean",
}


def profile_string_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Return the ``type``, non-null count (``filled``) and numeric count (``numbers``) of each column with a value.

    The type is the first candidate that parses every value, or ``string``. All columns are profiled in one pass.
    """
    if not columns:
        return {}
    values_df = df.select(
        posexplode(array(*map(quoted, columns))).alias("place", "value")
    ).where("value IS NOT NULL")
    parse_counts = [
        count(parse_as("value", data_type)).alias(data_type) for data_type in TYPE_NAMES
    ]
    return {
        columns[row["place"]]: {
            "type": next(
                (
                    data_type
                    for data_type in TYPE_NAMES
                    if row[data_type] == row["filled"]
                ),
                "string",
            ),
            "filled": row["filled"],
            "numbers": row["double"],
        }
        for row in values_df.groupBy("place")
        .agg(count("*").alias("filled"), *parse_counts)
        .collect()
    }


def cast_to_profiled_types(df: DataFrame, profile: dict[str, dict]) -> DataFrame:
    """Cast columns to the types inferred by :func:`profile_string_columns`."""
    return df.select(
        *[
            parse_as(quoted(name), profile.get(name, {}).get("type", "string")).alias(
                name
            )
            for name in df.columns
        ]
    )


def with_inferred_types(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast the string ``columns`` (all by default) to their narrowest lossless types. Requires an extra pass."""
    return cast_to_profiled_types(
        df, profile_string_columns(df, df.columns if columns is None else columns)
    )
