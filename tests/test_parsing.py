"""Column parsing: timestamps, decimals, labels and title case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketry.functions import normalize_label, parse_decimal, parse_timestamp, strip_ws, week_label
from basketry.functions.text import title_words


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_timestamp_accepts_iso_forms_only(spark):
    values = [
        "2024-01-05", "2024-01-05 10:11:12", "2024-01-05T10:11:12", " 2024-01-05 ",
        "2024-01-05 10:11:12.5", "2024-02-30", "31/12/2023", "not a date", None, "2024-1-5", "2024-01-05 25:00:00",
    ]
    got = _one_column(spark, values, parse_timestamp)
    assert got[:5] == [
        dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11, 12),
        dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12, 500000),
    ]
    assert got[5:] == [None] * 6


def test_parse_timestamp_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _one_column(spark, ["2024-03-10 02:30:00"], parse_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_parse_decimal_rounds_half_up_and_zeroes_bad_text(spark):
    values = ["84.99", " 3 ", "1.00005", "-0.00005", "1e2", "abc", "1 299.00", "5%", None, "", "-15.00", "5"]
    got = _one_column(spark, values, lambda c: parse_decimal(c, 14, 4))
    assert got == [
        Decimal("84.9900"), Decimal("3.0000"), Decimal("1.0001"), Decimal("-0.0001"), Decimal("100.0000"),
        Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0"), Decimal("-15.0000"), Decimal("5.0000"),
    ]


def test_parse_decimal_fails_on_overflow(spark):
    df = spark.createDataFrame([("123456789012",)], "s string")
    with pytest.raises(PySparkException):
        df.select(parse_decimal(F.col("s"), 12, 3)).collect()


def test_normalize_label_default_then_case_then_strip(spark):
    values = [" cancelled\t", "CANCELLED", "canceled", None, "   ", "Completed ", "\n pending \r\n", "in  transit"]
    got = _one_column(spark, values, lambda c: normalize_label(c, "completed", "lower"))
    assert got == ["cancelled", "cancelled", "canceled", "completed", "", "completed", "pending", "in  transit"]


def test_normalize_label_keeps_case_when_asked(spark):
    got = _one_column(spark, [" AstMark ", None], lambda c: normalize_label(c, "unknown", None))
    assert got == ["AstMark", "unknown"]


def test_strip_removes_unicode_whitespace_only_at_the_ends(spark):
    got = _one_column(spark, ["  a b 　", "\x1fx\x1c"], strip_ws)
    assert got == ["a b", "x"]


def test_title_words_capitalises_each_letter_run(spark):
    got = _one_column(spark, ["paid_search", "ORGANIC", "e-mail 2x", None], title_words)
    assert got == ["Paid_Search", "Organic", "E-Mail 2X", None]


def test_week_label_is_monday_to_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 8),), (dt.datetime(2024, 12, 30),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(week_label("t")).collect()]
    assert got == ["2024-12-30/2025-01-05", "2024-12-30/2025-01-05", "NaT"]


def test_format_number_rounds_like_python(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1376.89,)], "x double")
    got = [r[0] for r in df.select(F.format_number("x", 2)).collect()]
    assert got == [f"{0.125:,.2f}", f"{2.675:,.2f}", f"{1376.89:,.2f}"]
