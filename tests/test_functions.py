"""Scalar behaviour of the column functions: dates, week labels, exact rates, labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverylens.functions import (
    parse_long_date,
    parse_short_date,
    pct,
    rounded_ratio,
    standard_label,
    sunday_week_start,
    week_label,
    weekday_text,
)

D = dt.date


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("01-Apr-22", D(2022, 4, 1)),
    ("1-APR-22", D(2022, 4, 1)),
    ("  07-mar-23 ", D(2023, 3, 7)),
    ("29-Feb-24", D(2024, 2, 29)),
    ("31-Dec-69", D(2069, 12, 31)),
    ("01-Jan-70", D(1970, 1, 1)),
    ("01-Apr-95", D(1995, 4, 1)),
    ("31-Feb-24", None),
    ("29-Feb-23", None),
    ("2023-07-14", None),
    ("n/a", None),
    ("", None),
    ("01-Apri-22", None),
    ("001-Apr-22", None),
    (None, None),
])
def test_short_dates(spark, text, expected):
    assert _one(spark, text, parse_short_date("v")) == expected


@pytest.mark.parametrize("text,expected", [
    ("Friday, March 3, 2023", D(2023, 3, 3)),
    (" Sunday, January 29, 2023 ", D(2023, 1, 29)),
    ("monday, july 31, 2023", D(2023, 7, 31)),
    ("Thursday,  December 5, 2024", D(2024, 12, 5)),
    ("Monday, March 3, 2023", D(2023, 3, 3)),
    ("Thursday, February 30, 2023", None),
    ("0000-00-00", None),
    ("TBD", None),
    ("", None),
    ("March 3, 2023", None),
    ("Friday, Mar 3, 2023", None),
    ("Friday, March 3, 23", None),
    (None, None),
])
def test_long_dates(spark, text, expected):
    assert _one(spark, text, parse_long_date("v")) == expected


@pytest.mark.parametrize("text,expected", [
    (" Sunday, January 29, 2023 ", "Sunday"),
    ("monday, july 31, 2023", "monday"),
    ("TBD", "TBD"),
    (None, None),
])
def test_weekday_text_is_copied(spark, text, expected):
    assert _one(spark, text, weekday_text("v")) == expected


@pytest.mark.parametrize("day,label", [
    (D(2022, 4, 2), "W 14"), (D(2022, 4, 3), "W 15"), (D(2022, 3, 5), "W 10"),
    (D(2022, 3, 6), "W 11"), (D(2022, 8, 30), "W 36"), (D(2022, 1, 1), "W 1"),
    (D(2022, 1, 2), "W 2"), (D(2000, 12, 31), "W 54"), (D(2023, 1, 1), "W 1"),
])
def test_week_labels(spark, day, label):
    assert _one(spark, day, week_label("v"), "v date") == label


def test_week_start_is_sunday(spark):
    assert _one(spark, D(2024, 12, 5), sunday_week_start("v"), "v date") == D(2024, 12, 1)
    assert _one(spark, D(2024, 12, 1), sunday_week_start("v"), "v date") == D(2024, 12, 1)


@pytest.mark.parametrize("n,d,expected", [
    (23, 160, 14.38),       # floating point would give 14.37
    (1, 3, 33.33), (2, 3, 66.67), (1, 8, 12.5), (0, 5, 0.0), (5, 5, 100.0),
    (0, 0, None), (None, 4, None), (4, None, None),
    (-1, 8, -12.5), (1, -8, -12.5), (-23, 160, -14.38),
    (19999, 25000, 80.0),
])
def test_pct_is_exact(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(pct("n", "d").alias("r")).first()["r"] == expected


def test_pct_matches_exact_rational_rounding(spark):
    from fractions import Fraction
    rows = [(n, d) for d in range(1, 120) for n in range(0, d + 1)]
    df = spark.createDataFrame(rows, "n long, d long").select("n", "d", pct("n", "d").alias("r"))
    for n, d, r in df.collect():
        x = Fraction(100 * n, d)
        expected = int(x * 100 + Fraction(1, 2)) / 100
        assert r == expected, (n, d, r, expected)


def test_rounded_ratio_four_places(spark):
    df = spark.createDataFrame([(19999, 25000)], "n long, d long")
    assert df.select(rounded_ratio("n", "d", 4, 100).alias("r")).first()["r"] == 79.996


@pytest.mark.parametrize("text,expected", [
    (" dairy", "Dairy"), ("DAIRY ", "Dairy"), ("Personal  Care", "Personal Care"),
    ("beverages", "Beverages"), (None, None), ("", ""), ("o'neil  STORES", "O'neil Stores"),
])
def test_standard_label(spark, text, expected):
    assert _one(spark, text, standard_label("v")) == expected


def test_standard_label_is_idempotent(spark):
    df = spark.createDataFrame([("  mIxEd   CASE label ",)], "v string")
    once = df.select(standard_label("v").alias("v"))
    twice = once.select(standard_label("v").alias("v"))
    assert once.first()["v"] == twice.first()["v"] == "Mixed Case Label"


def test_bound_string_fails_on_long_values(spark):
    from deliverylens.operators.cleaning import bound_string
    ok = spark.createDataFrame([("W 10",), ("W 54",)], "week_no string")
    assert [r.week_no for r in bound_string(ok, "week_no", 5).collect()] == ["W 10", "W 54"]
    bad = spark.createDataFrame([("W 10",), ("W 123456",)], "week_no string")
    with pytest.raises(Exception, match="longer than 5"):
        bound_string(bad, "week_no", 5).collect()


def test_repair_headers_drops_byte_order_marks_and_aliases(spark):
    from deliverylens.sources.tables import repair_headers
    df = spark.createDataFrame([(1, 2)], "`ï»¿customer_id` long, `ontime_target%` int")
    assert repair_headers(df).columns == ["customer_id", "ontime_target_pct"]
