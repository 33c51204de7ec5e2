"""Column expressions on hand-picked text values, odd ones included; all values are made up."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from curbstats.functions import (
    canonical_make,
    compact_date,
    county_code,
    date_month,
    date_year,
    decimal_value,
    hour_bucket,
    known_spelling,
    month_name,
    non_empty,
    normalize_street,
    real_date,
    strict_int,
)
from curbstats.functions.csvline import csv_field_count, csv_fields, has_open_quote, is_good_line


def values(spark, expr, inputs):
    df = spark.createDataFrame([(x,) for x in inputs], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_int(spark):
    got = values(spark, strict_int, ["08", "+8", "-0", " 8", "8.", "", None, "x1", "99999999999"])
    assert got == [8, 8, 0, None, None, None, None, None, None]


def test_decimal_value(spark):
    got = values(spark, decimal_value, ["40.7", " 12 ", "-73.9", "1e3", "NaN", "Infinity", "1.5d",
                                        "", None, "N/A", ".5", "5."])
    assert got == [40.7, 12.0, -73.9, 1000.0, None, None, None, None, None, None, 0.5, 5.0]


def test_hour_bucket_and_parts(spark):
    assert values(spark, hour_bucket, ["0841A", "09XXZ", "+841A", "1"]) == ["0800A", "0900Z", "+800A", "100"]
    assert values(spark, date_month, ["06/14/2016", "XX/01/2015", "1/5/2015"]) == [6, None, None]
    assert values(spark, date_year, ["06/14/2016", "03/01/20X5", "06/14/2016 12:00:00 AM"]) == [2016, None, 2016]


def test_real_dates(spark):
    got = values(spark, real_date, ["06/14/2016", "02/29/2013", "02/29/2016", "11/31/2014",
                                     "1/5/2015", "2015-01-05", "06/14/2016 12:00:00 AM", None])
    assert got == [dt.date(2016, 6, 14), None, dt.date(2016, 2, 29), None, None, None, None, None]
    assert values(spark, compact_date, ["20190410", "88888888", "88880088", "0", "20150231"]) == \
        [dt.date(2019, 4, 10), None, None, None, None]


def test_month_names(spark):
    df = spark.createDataFrame([(m,) for m in [1, 12, 13, 0, None]], "m int")
    assert [r[0] for r in df.select(month_name("m")).collect()] == ["Jan", "Dec", None, None, None]


@pytest.mark.parametrize("raw,main,make", [
    ("BX", "BX", "BX"), ("NY", "NY", "NY"), ("K", "K", "K"), ("Q", "Q", "Q"), ("R", "R", "R"),
    ("RICH", "R", "R"), ("RC", "R", "R"), ("QUEEN", "Q", "Q"), ("BRONX", "BX", "BX"),
    ("KINGS", "K", "K"), ("KI", "K", "K"), ("Queens", "NY", "Q"), ("kings", "NY", "K"),
    ("Richmond", "NY", "R"), ("bronx", "NY", "BX"), ("BRONX ", "NY", "NY"), (" K", "NY", "NY"),
    ("ZZ", "NY", "NY"), ("MN", "NY", "NY"), ("", None, None), (None, None, None),
])
def test_county_readings(spark, raw, main, make):
    df = spark.createDataFrame([(raw,)], "v string")
    r = df.select(county_code("v"), county_code("v", full_names=True), known_spelling("v")).first()
    assert (r[0], r[1]) == (main, make)


def test_text_normalisers(spark):
    assert values(spark, normalize_street, ["  broadway ", "E  34th\tST", None]) == ["BROADWAY", "E 34TH ST", None]
    assert values(spark, canonical_make, ["FORD ", " Toyota", "ME/BE"]) == ["FORD", "TOYOTA", "ME/BE"]
    assert values(spark, non_empty, ["a", "", None, " "]) == [True, False, False, True]


def test_csv_line_tests(spark):
    lines = ['a,b,"c,d",e', 'a,"b', "", 'x,"",y', 'a,"b,c,d', 'a,5" PIPE,c', '"a"",b,c', '"say ""a,b""",c']
    assert values(spark, csv_field_count, lines) == [4, 2, 1, 3, 2, 3, 1, 2]
    assert values(spark, has_open_quote, lines) == [False, True, False, False, True, False, True, False]
    assert values(spark, is_good_line, lines) == [False] * len(lines)


def test_lines_without_quotes_are_tested_quickly(spark):
    # Made-up lines of 51 fields; their test may not take much longer than reading the fields.
    lines = spark.range(0, 300_000, 1, 4).select(F.concat(F.col("id").cast("string"), F.lit(",some text" * 50)).alias("value"))

    def seconds(df):
        start = time.perf_counter()
        df.write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    tested, read = lines.where(is_good_line("value")), lines.select(csv_fields("value"))
    assert tested.count() == 300_000
    assert min(seconds(tested) for _ in range(3)) < 3 * min(seconds(read) for _ in range(3))
