"""JSON parsing and serialization for ping messages and route files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_like,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from lanewise.functions.geo import is_valid_position
from lanewise.functions.parsing import (
    evaluate_once,
    finite_or_null,
    parse_time,
    plain_decimal_sql,
)

MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
MESSAGE_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?\z"
MESSAGE_FIELDS = "lat string, lon string, speed double, car_id bigint, timestamp string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

OK = "ok"
MALFORMED = "malformed"
BAD_POSITION = "bad_position"

_END_SENTINEL = "end_of_document_7c1e9b52"


def _parse_strict_json(
    json_col: str,
    opening_char: str,
    schema: str,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse a string as exactly one JSON value starting with ``opening_char``, or return null.

    ``from_json`` stops after the first value and ignores trailing content. The input is therefore wrapped in
    an array with a sentinel, which is the second element only if the value is complete and nothing follows it.
    """
    wrapped = concat(lit('{"values":['), json_col, lit(f",{sentinel}]}}"))
    has_opening_char = regexp_like(json_col, lit(rf"^[ \t\r\n]*\{opening_char}"))
    values = when(
        has_opening_char,
        from_json(wrapped, f"values array<{schema}>", STRICT_JSON)["values"],
    )
    validated = transform(
        array(values), lambda parsed: when(is_sentinel(get(parsed, 1)), get(parsed, 0))
    )
    return evaluate_once(validated[0])


def parse_json_object(json_col: str, fields: str) -> Column:
    """Parse ``fields`` from exactly one complete JSON object, or return null. For use in ``withColumn``."""
    return _parse_strict_json(
        json_col,
        "{",
        f"struct<{fields}, {_END_SENTINEL} boolean>",
        f'{{"{_END_SENTINEL}":true}}',
        lambda value: value[_END_SENTINEL],
    )


def parse_json_array(json_col: str) -> Column:
    """Parse exactly one complete JSON array into a string per element, or return null. For use in ``withColumn``."""
    return _parse_strict_json(
        json_col,
        "[",
        "array<string>",
        f'["{_END_SENTINEL}"]',
        lambda value: array_contains(value, _END_SENTINEL),
    )


def nullify_string_elements(elements_col: str, json_col: str) -> Column:
    """Null out JSON string elements: :func:`parse_json_array` unquotes them, so they could be mistaken for objects."""
    variants = from_json(json_col, "array<variant>", STRICT_JSON)
    non_strings = zip_with(
        elements_col,
        variants,
        lambda element, variant: when(schema_of_variant(variant) != "STRING", element),
    )
    return when(
        isnotnull(elements_col) & col(json_col).rlike(r'"(?:\{|\\u007[bB])'),
        non_strings,
    ).otherwise(col(elements_col))


def coordinate_text(parsed_col: str, json_col: str, key: str) -> Column:
    """Extract field ``key`` as a string: JSON strings unchanged, numbers as plain decimals, otherwise null.

    When parsing a field as a string, Spark stringifies booleans, objects and arrays, rounds long numbers and uses
    scientific notation for tiny ones. Only potentially affected values are checked against the raw ``json_col``.
    """
    value = f"{parsed_col}.{key}"
    validated_sql = rf"""CASE WHEN schema_of_variant(exact) <=> 'STRING' THEN {value}
        WHEN schema_of_variant(exact) RLIKE r'^DECIMAL\((1[6-9]|[23]\d)' THEN
            string(exact) || if(contains(string(exact), '.') OR NOT contains({value}, '.'), '', '.0')
        WHEN {value} RLIKE r'^-?\d[\d.E-]*$' THEN {plain_decimal_sql(value)} END"""
    is_quoted = f"""contains({json_col}, '"' || {value} || '"')"""
    is_string = f"{is_quoted} AND ascii({value}) NOT IN (ascii('t'), ascii('f'), ascii('{{'), ascii('['))"
    variant_sql = f"try_variant_get(try_parse_json({json_col}), '$.{key}')"
    # The lambda keeps the rare case out of the generated code, which would otherwise be too large to compile.
    return expr(
        f"if({is_string} OR {value} IS NULL, {value}, transform(array({variant_sql}), exact -> {validated_sql})[0])"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` into the five ping fields and a ``status``, in batch or streaming.

    Missing, mistyped or invalid fields become null without affecting the others. The status distinguishes
    usable pings, pings without a valid position, and payloads that are not JSON objects.
    """
    parsed = messages.withColumn("_ping", parse_json_object("payload", MESSAGE_FIELDS))
    decoded = parsed.withColumns(
        {
            "car_id": col("_ping.car_id"),
            "ts": parse_time("_ping.timestamp", MESSAGE_TIME_PATTERN),
            "lat": coordinate_text("_ping", "payload", "lat"),
            "lon": coordinate_text("_ping", "payload", "lon"),
            "speed": finite_or_null(col("_ping.speed")),
        }
    )
    status = (
        when(isnull("_ping"), MALFORMED)
        .when(is_valid_position(), OK)
        .otherwise(BAD_POSITION)
    )
    return decoded.withColumn("status", status).drop("_ping")


def encode_ping() -> Column:
    """Serialize a ping as one line of JSON. Timestamps keep microsecond precision because they identify the ping."""
    message = struct("lat", "lon", "speed", "car_id", col("ts").alias("timestamp"))
    return to_json(message, {"timestampNTZFormat": MESSAGE_TIME_FORMAT})
