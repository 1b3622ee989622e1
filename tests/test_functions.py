"""Tests for column expressions, using synthetic edge-case strings and bytes."""

import math
import random
import struct
from datetime import date

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.binary import decode_double, decode_text, encode_double
from gaugeline.functions.days import real_day, utc_day
from gaugeline.functions.geo import EARTH_RADIUS_KM, great_circle_distance_km, to_point
from gaugeline.functions.text import to_number, trim_blanks
from gaugeline.workspace import create_small_dataframe
from tests.support.made_up import make_utc_timestamp

VALID_NUMBER_CASES = {
    "7": 7.0,
    "7.": 7.0,
    ".5": 0.5,
    "+1.5e2": 150.0,
    "1.5d": 1.5,
    "2F": 2.0,
    "0x1p3": 8.0,
    "\t -4 \x00": -4.0,
    "1e999": math.inf,
    "-Infinity": -math.inf,
    " NaN": math.nan,
    "-NaN": math.nan,
}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "NA",
    "nan",
    "inf",
    "-inf",
    "INFINITY",
    "Infinityd",
    "+-1",
    "１",
    "1\xa0",
    "0x10",
    None,
]


def evaluate_expression(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_to_number_parses_valid_numbers_and_returns_null_otherwise(spark, either_mode):
    assert list(
        map(repr, evaluate_expression(spark, to_number, VALID_NUMBER_CASES))
    ) == list(map(repr, VALID_NUMBER_CASES.values()))
    assert evaluate_expression(spark, to_number, INVALID_NUMBERS) == [None] * len(
        INVALID_NUMBERS
    )


def test_trim_blanks_strips_control_characters_but_not_unicode_whitespace(spark):
    assert evaluate_expression(
        spark, trim_blanks, ["\x00\t a b\r\n", "\xa0a\x7f", " ", None]
    ) == ["a b", "\xa0a\x7f", "", None]


def test_real_day_parses_only_valid_iso_dates(spark, either_mode):
    valid_dates = ["2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid_dates = [
        "2021-02-29",
        "0000-01-01",
        "2020-1-05",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T",
        "2020",
        "",
        None,
    ]
    assert evaluate_expression(spark, real_day, valid_dates) == [
        date.fromisoformat(text) for text in valid_dates
    ]
    assert evaluate_expression(spark, real_day, invalid_dates) == [None] * len(
        invalid_dates
    )


def test_utc_day_ignores_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        make_utc_timestamp(2024),
        make_utc_timestamp(2024, microseconds=-1),
        make_utc_timestamp(1970, microseconds=-1),
    ]
    assert evaluate_expression(spark, utc_day, timestamps, "timestamp") == [
        date(2024, 1, 1),
        date(2023, 12, 31),
        date(1969, 12, 31),
    ]


def test_double_encoding_and_decoding_match_ieee_754(spark, either_mode):
    rng = random.Random(0)
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    doubles = [0.0, -0.0, math.inf, -math.inf, math.nan, *powers]
    doubles += [
        -math.nextafter(power, direction)
        for power in powers
        for direction in (0, math.inf)
    ]
    doubles += [
        value
        for _ in range(5000)
        if not math.isnan(value := struct.unpack(">d", rng.randbytes(8))[0])
    ]
    encoded_doubles = [struct.pack(">d", value) for value in doubles]

    assert (
        evaluate_expression(spark, encode_double, doubles, "double") == encoded_doubles
    )
    assert list(
        map(repr, evaluate_expression(spark, decode_double, encoded_doubles, "binary"))
    ) == list(map(repr, doubles))


def test_malformed_bytes_decode_to_null(spark):
    assert (
        evaluate_expression(
            spark, decode_double, [b"", b"1234567", b"123456789", None], "binary"
        )
        == [None] * 4
    )
    encoded_strings = ["Köln".encode(), b"", b"\xff", b"\xc0\x80", b"\xed\xa0\x80"]
    assert evaluate_expression(spark, decode_text, encoded_strings, "binary") == [
        "Köln",
        "",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("here", "there", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((10, 20), (10, 20), 0),
        ((0, 0), (0, 180), 180),
    ],
)
def test_great_circle_distance(spark, here, there, degrees):
    points_df = spark.range(1).select(
        to_point(*map(F.lit, here)).alias("a"), to_point(*map(F.lit, there)).alias("b")
    )
    expected = math.radians(degrees) * EARTH_RADIUS_KM
    assert points_df.select(great_circle_distance_km("a", "b")).first()[
        0
    ] == pytest.approx(expected, abs=1e-6)
