"""Tests for column expressions against hand-calculated expected values."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from lanewise import schemas
from lanewise.accidents.enrich import ADDED_COLUMNS, enrich_accidents
from lanewise.functions import clock, geo, line_protocol, parsing, traffic
from lanewise.functions.messages import decode_messages, encode_ping
from tests.support import assert_rows, at, frame


def values(df, column):
    return df.select(column).toArrow().column(0).to_pylist()


def test_enrich_accidents_adds_calendar_season_and_celsius_columns(spark):
    reports = [
        (datetime(2021, 12, 31, 5, 59, 59), 32.0),
        (datetime(2022, 3, 1, 23, 30), 68.0),
        (datetime(2023, 11, 30, 6), None),
        (None, 50.0),
    ]
    enriched = enrich_accidents(
        frame(spark, reports, "start_time timestamp_ntz, temperature_f double")
    )
    assert_rows(
        enriched.select(*ADDED_COLUMNS),
        [
            (date(2021, 12, 31), "Fri", 12, "2021", 5, "PART_2", 1, 0.0),
            (date(2022, 3, 1), "Tue", 3, "2022", 23, "PART_1", 2, 20.0),
            (date(2023, 11, 30), "Thu", 11, "2023", 6, "PART_1", 4, None),
            (None, None, None, None, None, "PART_2", None, 10.0),
        ],
    )


def test_timestamp_arithmetic_ignores_dst_and_floors_pre_epoch_values(spark):
    ts_df = frame(
        spark,
        [(at(1815.5),), (datetime(1969, 12, 31, 23, 59, 55),)],
        "ts timestamp_ntz",
    )
    assert values(ts_df, clock.floor_time("ts", 10 * clock.SECOND)) == [
        at(1810),
        datetime(1969, 12, 31, 23, 59, 50),
    ]
    micros_df = ts_df.select(clock.epoch_micros("ts").alias("micros"))
    assert values(micros_df, "micros") == [1_710_037_815_500_000, -5_000_000]
    assert values(micros_df, clock.from_epoch_micros("micros")) == values(ts_df, "ts")
    assert values(micros_df, clock.interval_index("micros", clock.MINUTE)) == [
        28_500_630,
        -1,
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "double",
            {
                " -1.5e1 ": -15.0,
                ".5": 0.5,
                "5.": 5.0,
                "NaN": None,
                "1d": None,
                "0x1p2": None,
                "1,5": None,
                "": None,
            },
        ),
        (
            "bigint",
            {"12": 12, "-3": -3, "1.0": None, "R1": None, "9223372036854775808": None},
        ),
        ("boolean", {"True": True, "false": False, "1": None, "yes": None}),
        (
            "timestamp_ntz",
            {
                "2024-03-10T02:00:01.123456789": at(1.123456),
                "2024-02-30 00:00:00": None,
                "2024-03-10": None,
            },
        ),
    ],
)
def test_parse_as_returns_null_for_invalid_strings(spark, data_type, expected):
    df = frame(spark, [(text,) for text in expected], "text string")
    assert values(df, parsing.parse_as("text", data_type)) == list(expected.values())


def test_is_valid_position_is_consistent_with_located(spark):
    expected = {
        ("90", "-180"): True,
        (" 1 ", "+1e1"): True,
        ("90.1", "0"): False,
        ("1", None): False,
        ("1\n", "1"): False,
    }
    df = frame(spark, expected, "lat string, lon string")
    assert values(df, geo.is_valid_position()) == list(expected.values())
    assert_rows(
        geo.located(df), [("90", "-180", 90.0, -180.0), (" 1 ", "+1e1", 1.0, 10.0)]
    )


def test_haversine_sql_function_accepts_numbers_and_strings(spark):
    geo.register_distance_function(spark)
    expected = {
        "0, 0, 0, 0": 0,
        "0, 0, '0', ' 1 '": 111.194927,
        "0, 179.5, 0, -179.5": 111.194927,
        "0, 0, 90, 0": 10007.543398,
        "0.08, 0, -0.08, 180": 20015.086796,
        "1e-5D, 0, 0, 0": 0.001112,
        "NULL, 0, 0, 0": None,
        "'n/a', 0, 0, 0": None,
        "91, 0, 0, 0": None,
    }
    row = spark.sql(
        "SELECT "
        + ", ".join(f"round(haversine_km({arguments}), 6)" for arguments in expected)
    ).first()
    assert list(row) == list(expected.values())


def test_traffic_flags_are_false_for_nulls(spark):
    pings = frame(
        spark,
        [(60.0, 50.0), (60.1, 50.0), (0.0, 50.0), (None, 50.0), (200.0, None)],
        "speed double, speed_limit double",
    )
    assert values(pings, traffic.is_speeding()) == [False, True, False, False, False]
    assert values(pings, traffic.is_stopped()) == [False, False, True, False, False]


def test_ping_encode_decode_round_trip(spark):
    pings = [
        (1, at(0), 2**62, at(1800.000001), " 1.50 ", 'a"\\\n🚗', 1e-7),
        (2, at(0), None, None, None, "", None),
    ]
    pings_df = frame(spark, pings, schemas.PINGS_SCHEMA)
    messages = pings_df.select("ping_id", "received_at", encode_ping().alias("payload"))
    assert (
        json.loads(values(messages, "payload")[0])["timestamp"]
        == "2024-03-10T02:30:00.000001"
    )
    assert_rows(decode_messages(messages).select(pings_df.columns), pings)


def test_decode_converts_json_numbers_to_decimal_strings_and_preserves_strings(spark):
    expected = {
        "0.0005": "0.0005",
        "-1.25e7": "-12500000.0",
        "10": "10",
        '"5.0E-4"': "5.0E-4",
        '"true"': "true",
        "true": None,
        '["E"]': None,
    }
    messages = frame(
        spark, [(f'{{"lat": {value}}}',) for value in expected], "payload string"
    )
    assert values(decode_messages(messages), "lat") == list(expected.values())


def test_doubles_are_formatted_without_scientific_notation(spark):
    expected = {
        64.0: "64.0",
        0.1: "0.1",
        1e7: "10000000.0",
        -1.25e10: "-12500000000.0",
        12345678.5: "12345678.5",
        2.5e-5: "0.000025",
    }
    df = frame(spark, [(number,) for number in expected], "number double")
    assert values(df, expr(parsing.plain_decimal_sql("string(number)"))) == list(
        expected.values()
    )


def test_line_protocol_escapes_special_characters_and_omits_nulls(spark):
    rows = [
        ("a b,c=d\n", 'say "x"\\', 3, at(0)),
        ("", None, 4, None),
        ("no field", None, None, at(0)),
    ]
    df = frame(spark, rows, "road string, note string, cars bigint, ts timestamp_ntz")
    points = df.select(
        *line_protocol.point(
            "m", {"road": "road"}, {"note": "note", "cars": "cars"}, "ts"
        )
    )
    assert values(line_protocol.with_line_protocol(points), col("line")) == [
        'm,road=a\\ b\\,c\\=d\\  note="say \\"x\\"\\\\",cars=3i 1710036000000000000',
        "m cars=4i",
    ]
