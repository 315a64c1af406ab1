"""Strict string parsers that return null on invalid input instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    nanvl,
    regexp_like,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
TIME_PATTERN = r"^ *\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)? *\z"


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can contain dots, spaces or brackets."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters and re-evaluated per use."""
    return explode(array(value))


def is_decimal(text: Column | str) -> Column:
    """Check whether the string is a decimal number. A plain cast would also accept NaN, hex and ``1d``."""
    return regexp_like(text, lit(DECIMAL_PATTERN))


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is not finite, such as after overflowing a double."""
    return nanvl(number + 0 * number, lit(None))


def parse_double(text: Column | str) -> Column:
    """Parse a finite decimal number with optional sign and exponent."""
    return when(is_decimal(text), finite_or_null(as_column(text).try_cast("double")))


def parse_time(text: Column | str, pattern: str = TIME_PATTERN) -> Column:
    """Parse a full timestamp without a time zone, truncated to microseconds."""
    return when(
        regexp_like(text, lit(pattern)), as_column(text).try_cast("timestamp_ntz")
    )


def parse_boolean(text: Column | str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    normalized = lower(trim(text))
    return when(normalized.isin("true", "false"), normalized.try_cast("boolean"))


_PARSERS = {
    "string": as_column,
    "double": parse_double,
    "timestamp_ntz": parse_time,
    "boolean": parse_boolean,
}


def parse_as(text: Column | str, data_type: str) -> Column:
    """Parse a string as ``data_type``, which must be in ``_PARSERS`` or be an integral type."""
    parser = _PARSERS.get(data_type)
    if parser:
        return parser(text)
    return when(
        regexp_like(text, lit(INTEGER_PATTERN)), as_column(text).try_cast(data_type)
    )


def plain_decimal_sql(text: str) -> str:
    """Return SQL that converts a Spark-formatted double, such as ``2.5E-5``, to plain decimal notation."""
    digits = f"rtrim('0', translate(substring_index({text}, 'E', 1), '-.', ''))"
    exponent = f"int(substring_index({text}, 'E', -1))"
    padded = f"rpad({digits}, greatest(length({digits}), {exponent} + 2), '0')"
    large = f"left({padded}, {exponent} + 1) || '.' || substr({padded}, {exponent} + 2)"
    small = f"'0.' || repeat('0', -{exponent} - 1) || {digits}"
    expanded = (
        f"if(startswith({text}, '-'), '-', '') || if({exponent} < 0, {small}, {large})"
    )
    return f"if(contains({text}, 'E'), {expanded}, {text})"
