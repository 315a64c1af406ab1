"""Build time-series points and serialize them to the InfluxDB line protocol."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    replace,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DataType, IntegralType, StringType

from lanewise.functions.clock import epoch_micros
from lanewise.functions.parsing import plain_decimal_sql, quoted


def point(
    measurement: str, tags: Mapping[str, str], fields: Mapping[str, str], time_col: str
) -> list[Column]:
    """Build the ``measurement``, ``tags``, ``fields`` and ``time`` columns from mappings of key to column name."""
    return [
        lit(measurement).alias("measurement"),
        struct(
            *[col(col_name).cast("string").alias(key) for key, col_name in tags.items()]
        ).alias("tags"),
        struct(*[col(col_name).alias(key) for key, col_name in fields.items()]).alias(
            "fields"
        ),
        col(time_col).alias("time"),
    ]


def _escape(col_name: str, special_chars: str) -> Column:
    """Replace line breaks with spaces and backslash-escape each of ``special_chars``."""
    escaped = col(col_name)
    for search, replacement in (
        ("\r", " "),
        ("\n", " "),
        *((character, f"\\{character}") for character in special_chars),
    ):
        escaped = replace(escaped, lit(search), lit(replacement))
    return escaped


def _format_tag(key: str) -> Column:
    return concat(
        lit(f"{key}="), nullif(_escape(f"tags.{quoted(key)}", ", ="), lit(""))
    )


def _format_field(key: str, data_type: DataType) -> Column:
    col_name = f"fields.{quoted(key)}"
    if isinstance(data_type, StringType):
        value = concat(lit('"'), _escape(col_name, '\\"'), lit('"'))
    elif isinstance(data_type, IntegralType):
        value = concat(col(col_name).cast("string"), lit("i"))
    elif isinstance(data_type, BooleanType):
        value = col(col_name).cast("string")
    else:
        value = expr(plain_decimal_sql(f"string({col_name})"))
    return concat(lit(f"{key}="), value)


def with_line_protocol(points: DataFrame) -> DataFrame:
    """Serialize each point to a ``line`` column, omitting null or empty tags and null fields.

    Points whose fields are all null cannot be stored and are dropped. If the time is null, the line
    has no timestamp and the database assigns one at ingestion.
    """
    tags = points.schema["tags"].dataType.names
    fields = points.schema["fields"].dataType.fields
    micros = epoch_micros("time")
    line = concat_ws(
        " ",
        concat_ws(",", "measurement", *[_format_tag(key) for key in tags]),
        concat_ws(
            ",", *[_format_field(field.name, field.dataType) for field in fields]
        ),
        when(micros == 0, "0").otherwise(concat(micros.cast("string"), lit("000"))),
    )
    has_field = " OR ".join(
        f"fields.{quoted(field.name)} IS NOT NULL" for field in fields
    )
    return points.where(has_field).withColumn("line", line)
