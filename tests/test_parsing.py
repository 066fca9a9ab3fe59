"""Strict typing of raw text: valid values convert, everything else becomes NULL."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from ridemart.functions import (
    age_by_days, age_by_year, elapsed_minutes, half_up_ratio, parse_decimal, parse_flag, parse_float, parse_int,
    parse_iso_date, parse_timestamp, pattern_regex, range_bucket,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_pattern_regex_is_exact():
    assert pattern_regex("dd/MM/yyyy HH:mm") == r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\ [0-9]{2}:[0-9]{2}\z"


@pytest.mark.parametrize("text, expected", [
    ("01/03/2021 08:05", datetime.datetime(2021, 3, 1, 8, 5)),
    ("29/02/2024 23:59", datetime.datetime(2024, 2, 29, 23, 59)),
    ("31/02/2021 08:05", None),
    ("1/3/2021 8:05", None),
    ("01/03/2021 08:05:00", None),
    ("2021-03-01 08:05:00", None),
    ("bad", None),
    (None, None),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("42", 42), (" 42 ", 42), ("-7", -7), ("2147483647", 2147483647), ("2147483648", None),
    ("12.7", None), ("guest", None), ("", None), (None, None),
])
def test_parse_int(spark, text, expected):
    assert one(spark, parse_int, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("2021-01-05", datetime.date(2021, 1, 5)), ("2021-02-31", None), ("2021-1-5", None),
    ("05/01/2021", None), ("2021-01-05 10:00", None), ("bad", None), (None, None),
])
def test_parse_iso_date(spark, text, expected):
    assert one(spark, parse_iso_date, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("12.345", decimal.Decimal("12.35")), ("-12.345", decimal.Decimal("-12.35")), ("15.005", decimal.Decimal("15.01")),
    ("9", decimal.Decimal("9.00")), ("1e3", None), ("12345678901234567.89", None), ("abc", None), (None, None),
])
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("True", True), ("TRUE", True), (" false ", False), ("t", True), ("no", False), ("1", True), ("0", False),
    ("maybe", None), (None, None),
])
def test_parse_flag(spark, text, expected):
    assert one(spark, parse_flag, text) == expected


@pytest.mark.parametrize("text, expected", [("-87.884968", -87.884968), ("41.5", 41.5), ("north", None), (None, None)])
def test_parse_float(spark, text, expected):
    got = one(spark, parse_float, text)
    assert (got is None and expected is None) or abs(got - expected) < 1e-5


def test_elapsed_minutes_truncates_toward_zero(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00", "2021-01-01 00:09:59"), ("2021-01-01 00:10:00", "2021-01-01 00:04:30")],
                               "s string, e string").select(F.to_timestamp("s").alias("s"), F.to_timestamp("e").alias("e"))
    assert [r[0] for r in df.select(elapsed_minutes("s", "e")).collect()] == [9, -5]


def test_two_ages(spark):
    df = spark.createDataFrame([(datetime.date(2021, 3, 1), datetime.date(2000, 3, 5))], "on date, birth date")
    r = df.select(age_by_days("on", "birth").alias("d"), age_by_year("on", "birth").alias("y")).collect()[0]
    assert (r["d"], r["y"]) == (21, 21)


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 2)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]


def test_range_bucket_defaults_null_and_out_of_range(spark):
    df = spark.createDataFrame([("01",), ("05",), ("12",), (None,)], "m string")
    got = [r[0] for r in df.select(range_bucket("m", [(1, 3, 1), (4, 6, 2), (7, 9, 3)], 4)).collect()]
    assert got == [1, 2, 4, 4]


def test_line_breaks_and_far_years_give_null(spark):
    from pyspark.sql import functions as F

    from ridemart.functions import calendar, parsing

    row = spark.range(1).select(
        parsing.parse_iso_date(F.lit("2021-01-05\n")).alias("a"), parsing.parse_timestamp(F.lit("05/01/2021 08:00\n")).alias("b"),
        calendar.elapsed_minutes(F.lit("2021-01-05 08:00:00").cast("timestamp"), F.lit("9021-01-05 08:00:00").cast("timestamp")).alias("c")).first()
    assert tuple(row) == (None, None, None)
