"""Cleaning and predicate expressions on hand-made values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions import (
    clean_text,
    floor_bucket,
    format_slash_date,
    has_day_first_shape,
    has_iso_shape,
    is_missing,
    is_negative,
    parse_clock_time,
    parse_day_first_date,
    parse_decimal_text,
    parse_whole_dollars,
    recode,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def evaluate(spark, values, expr, dtype=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


D = dt.date


@pytest.mark.parametrize("text,expected", [
    ("10/1/94", D(1994, 1, 10)), ("2/8/16", D(2016, 8, 2)), ("1/1/25", D(2025, 1, 1)),
    ("1/1/26", D(1926, 1, 1)), ("29/2/00", D(2000, 2, 29)), ("29/2/01", None),
    ("1/1/1800", D(1800, 1, 1)), ("5/6/1994", D(1994, 6, 5)), (" 05/06/94 ", D(1994, 6, 5)),
    ("31/4/90", None), ("1/13/90", None), ("0/1/90", None), ("2016-08-02", None), ("nan", None),
    ("", None), (None, None), ("2/8/16 10:00", None), ("1/1/123", None),
])
def test_day_first_dates(session, text, expected):
    assert evaluate(session, [text], parse_day_first_date) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("143207", "14:32:07"), ("93015", "09:30:15"), ("512", "00:05:12"), ("0", "00:00:00"),
    (" 235959 ", "23:59:59"), ("246000", None), ("126000", None), ("120060", None),
    ("1234567", None), ("", None), (None, None), ("12:30", None), ("-1", None),
])
def test_clock_times(session, text, expected):
    assert evaluate(session, [text], parse_clock_time) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("17819.05", 17819.05), ("115035495.1", 115035495.1), (" 7 ", 7.0), ("-5", -5.0),
    ("1e3", 1000.0), (".5", 0.5), ("abc", None), ("", None), ("1,200.00", None), ("n/a", None),
    (None, None),
])
def test_decimal_text(session, text, expected):
    assert evaluate(session, [text], parse_decimal_text) == [expected]


@pytest.mark.parametrize("text", ["nan", "NaN", " NAN "])
def test_decimal_text_nan(session, text):
    assert math.isnan(evaluate(session, [text], parse_decimal_text)[0])


@pytest.mark.parametrize("text,expected", [
    ("$2143", 2143), ("$-372", -372), ("-$372", -372), ("$12.7", 12), ("$-12.7", -12),
    ("$1,200", 1200), ("abc", None), ("$1e3", None), ("$3000000000", None), ("", None),
    ("$-2147483648", -2147483648), (None, None),
])
def test_whole_dollars(session, text, expected):
    assert evaluate(session, [text], parse_whole_dollars) == [expected]


def test_recode_is_exact(session):
    values = ["M", "F", "T", "m", " F", "Male", "", None]
    got = evaluate(session, values, lambda c: recode(c, {"M": "Male", "F": "Female"}, "Other"))
    assert got == ["Male", "Female", "Other", "Other", "Other", "Other", "Other", "Other"]


def test_floor_bucket_rounds_down(session):
    got = evaluate(session, [0, 364, 365, 730, -1, None], lambda c: floor_bucket(c, 365),
                   T.IntegerType())
    assert got == [0, 0, 1, 2, -1, None]


def test_clean_and_format(session):
    assert evaluate(session, ["  Single ", None], clean_text) == ["single", None]
    got = evaluate(session, [D(2024, 7, 1), None], format_slash_date, T.DateType())
    assert got == ["2024/07/01", None]


def test_missing_by_type(session):
    text = evaluate(session, [None, "nan", " NaN ", "", "unknown", "n/a"],
                    lambda c: is_missing(c, T.StringType()))
    assert text == [True, True, True, False, False, False]
    floats = evaluate(session, [None, float("nan"), 1.0], lambda c: is_missing(c, T.DoubleType()),
                      T.DoubleType())
    assert floats == [True, True, False]
    flags = evaluate(session, [None, True], lambda c: is_missing(c, T.BooleanType()), T.BooleanType())
    assert flags == [True, False]


def test_date_shapes(session):
    dmy = evaluate(session, ["1/1/94", "31/2/94", "on 1/1/94", "1/1/1800", "32/1/94", "1/13/94", None],
                   has_day_first_shape)
    assert dmy == [True, True, True, False, False, False, None]
    iso = evaluate(session, ["2016-8-2", "2016-02-31", "2016-08-02 10:00:00", "2016-08-02T10:00",
                             "2016-13-01", "2/8/16"], has_iso_shape)
    assert iso == [True, True, True, False, False, False]


def test_negative_text_and_numbers(session):
    text = evaluate(session, ["$-5", "-$1,200", "(5)", "-0", "$-0.0", "abc", "", None, "nan"],
                    lambda c: is_negative(c, T.StringType()))
    assert [bool(x) for x in text] == [True, True, False, False, False, False, False, False, False]
    nums = evaluate(session, [-1, 0, 3, None], lambda c: is_negative(c, T.IntegerType()),
                    T.IntegerType())
    assert nums == [True, False, False, None]


def test_negative_rejects_other_types(spark):
    with pytest.raises(ValueError):
        is_negative(F.col("x"), T.BooleanType())


def test_moment_of_a_line_parses_its_clock_time_once(spark):
    """Spark works out an expression again wherever it is repeated."""
    from tablesmith.functions import parse_clock_time
    from tablesmith.plans.loads import transaction_timestamp

    once = str(parse_clock_time("TransactionTime")).count("TransactionTime")
    assert once and str(transaction_timestamp()).count("TransactionTime") == once
