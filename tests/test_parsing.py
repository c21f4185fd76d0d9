"""Column parsers: file names, request dates, reading times and values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeromaint.functions import parsing as P


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,day", [
    ("01-03-15", dt.date(2015, 3, 1)), ("1-3-15", dt.date(2015, 3, 1)), ("31-12-68", dt.date(2068, 12, 31)),
    ("12-01-69", dt.date(1969, 1, 12)), ("5-6-99", dt.date(1999, 6, 5)), ("29-02-24", dt.date(2024, 2, 29)),
    ("31-02-23", None), ("29-02-23", None), ("00-01-23", None), ("12-13-23", None), ("01-03-2023", None),
    ("2023-03-01", None), (" 01-03-23", None), ("01-03-23 ", None), ("", None), (None, None),
    ("next monday", None), ("001-03-23", None),
])
def test_request_day(spark, text, day):
    assert _one(spark, P.parse_request_day, text) == day


@pytest.mark.parametrize("name,day,aircraft", [
    ("010315-AAA-BBB-1001-XY-AAA.csv", dt.date(2015, 3, 1), "XY-AAA"),
    ("310199-AAA-BBB-1001-XY-AAA.csv", dt.date(1999, 1, 31), "XY-AAA"),
    ("300223-AAA-BBB-1001-QH-TKZ.csv", None, "QH-TKZ"),
    ("x10315-AAA-BBB-1001-XY-AAA.csv", None, "XY-AAA"),
    ("0103", None, ""),
])
def test_file_name_parts(spark, name, day, aircraft):
    assert _one(spark, P.day_from_filename, name) == day
    assert _one(spark, P.aircraft_from_filename, name) == aircraft


@pytest.mark.parametrize("text,ts", [
    ("2015-03-01 08:00:00.000", dt.datetime(2015, 3, 1, 8, 0, 0)),
    ("2015-03-01 23:59:59", dt.datetime(2015, 3, 1, 23, 59, 59)),
    ("2015-02-30 08:00:00.000", None), ("2015-03-01 25:00:00.000", None), ("2015-3-1 08:00:00", None),
    ("82.66", None), ("", None), (None, None), ("2015-03-01T08:00:00", None),
])
def test_reading_time(spark, text, ts):
    assert _one(spark, P.parse_reading_time, text) == ts


@pytest.mark.parametrize("text,value", [
    ("10", 10.0), (" 85.17", 85.17), ("85.17 ", 85.17), ("\t7.5\t", 7.5), ("-3.25", -3.25), ("+2", 2.0),
    (".5", 0.5), ("5.", 5.0), ("", None), ("  ", None), ("NaN", None), ("--", None), ("ERR", None),
    ("70,15", None), ("1e5", None), ("Infinity", None), ("1.5d", None), (None, None),
])
def test_usable_value(spark, text, value):
    assert _one(spark, P.usable_value, text) == value


def test_truncation_toward_zero(spark):
    df = spark.createDataFrame([("10.9",), ("-10.9",), ("0.5",)], "v string").select(
        P.truncate_to_long(F.col("v").cast("decimal(9,2)")).alias("r"))
    assert [r["r"] for r in df.collect()] == [10, -10, 0]


def test_request_day_round_trips_every_day_of_the_century(spark):
    # Every calendar day from 1969 to 2068, typed unpadded and padded.
    days = spark.range(0, 36525).select(
        F.date_add(F.lit(dt.date(1969, 1, 1)), F.col("id").cast("int")).alias("d"))
    typed = days.select(
        "d",
        F.format_string("%d-%d-%02d", F.dayofmonth("d"), F.month("d"), F.year("d") % 100).alias("short"),
        F.date_format("d", "dd-MM-yy").alias("padded"),
    )
    bad = typed.where(
        (P.parse_request_day("short") != F.col("d")) | (P.parse_request_day("padded") != F.col("d"))
        | P.parse_request_day("short").isNull()
    ).count()
    assert bad == 0


def test_name_day_token_round_trips(spark):
    days = spark.range(0, 36525).select(
        F.date_add(F.lit(dt.date(1969, 1, 1)), F.col("id").cast("int")).alias("d"))
    names = days.select("d", F.concat(P.day_token("d"), F.lit("-AAA-BBB-1000-XY-AAA.csv")).alias("n"))
    assert names.where(P.day_from_filename("n") != F.col("d")).count() == 0


def test_line_breaks_and_overflowing_numbers_are_refused(spark):
    rows = spark.createDataFrame([("01-03-15\n", "9" * 400), ("01-03-15", " 1.5")], "day string, value string")
    got = rows.select(P.parse_request_day("day"), P.usable_value("value")).collect()
    assert tuple(got[0]) == (None, None)
    assert str(got[1][0]) == "2015-03-01" and got[1][1] == 1.5
