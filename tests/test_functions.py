"""Column helpers on hand-built values."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_bounds_millis
from tillroll.functions.money import cents, exact_sum
from tillroll.functions.text import (literal_pattern, plain_path_segment, split_drop_trailing_empty,
                                     split_keep_empty, strip_enclosing_quotes)


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first().r


def test_separators_are_taken_literally(spark):
    assert literal_pattern("|") == "\\|" and literal_pattern(".") == "\\."
    assert one(spark, lambda c: split_keep_empty(c, "|"), "a|b||") == ["a", "b", "", ""]
    assert one(spark, lambda c: split_drop_trailing_empty(c, "."), "a..b..") == ["a", "", "b"]
    assert one(spark, lambda c: split_drop_trailing_empty(c, ":"), "") == []
    assert one(spark, lambda c: split_drop_trailing_empty(c, ":"), ":a") == ["", "a"]


def test_enclosing_quotes_are_removed_once(spark):
    assert one(spark, strip_enclosing_quotes, '"a, b"') == "a, b"
    assert one(spark, strip_enclosing_quotes, '""x""') == '"x"'
    assert one(spark, strip_enclosing_quotes, '"') == '"'
    assert one(spark, strip_enclosing_quotes, 'a"') == 'a"'


def test_plain_path_segments(spark):
    good = ["CA", "ca", "N.Y.", "a-b_c"]
    bad = ["", " CA", "CA ", "a/b", "a\\b", ".", "..", "a\tb\n", None]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = {r.v: r.ok for r in df.select("v", plain_path_segment(F.col("v")).alias("ok")).collect()}
    assert all(got[v] for v in good)
    assert not any(got[v] for v in bad)


def test_dates(spark):
    assert month_bounds_millis("2013-12") == (1385856000000, 1388534400000)
    assert month_bounds_millis("2012-02")[1] - month_bounds_millis("2012-02")[0] == 29 * 86_400_000
    assert str(one(spark, day_of, "2013-07-25 00:00:00.0")) == "2013-07-25"
    assert one(spark, day_of, "2013-02-29 00:00:00.0") is None
    assert one(spark, day_of, "7/25/2013") is None


def test_money_is_exact_and_rounds_half_up(spark):
    df = spark.createDataFrame([(0.1,)] * 3 + [(None,)], "v double")
    assert df.agg(exact_sum("v").alias("s")).first().s == Decimal("0.3000000000")
    vals = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (0.125,)], "v double")
    assert [r.c for r in vals.select(cents(F.col("v")).alias("c")).collect()] == [1.01, -1.01, 2.68, 0.13]
