"""Column rules on hand-picked values, including the surprising ones.

Every name, date and number below is made up for the tests.
"""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tidyframe.functions import (
    display_name,
    key_text,
    parse_date,
    parse_double,
    parse_int,
    strict_display_name,
    title_case,
    trim_spaces,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_only_plain_spaces(spark):
    values = ["  a  ", "\ta\t", " a ", "a\n", "   ", "", None, " a b "]
    assert one_column(spark, values, trim_spaces) == ["a", "\ta\t", " a ", "a\n", "", "", None, "a b"]


def test_key_text_keeps_leading_zeros(spark):
    assert one_column(spark, [" 0012 ", "7", None, "  "], key_text) == ["0012", "7", None, ""]
    assert one_column(spark, [7, None], key_text, "int") == ["7", None]


def test_title_case_starts_words_only_after_spaces(spark):
    values = ["O'NEIL", "SMITH-JONES", "price iii", " ana ", " ana", "ZOË", "de la cruz", "ǆx ßa", None]
    expected = ["O'neil", "Smith-jones", "Price Iii", "Ana", " ana", "Zoë", "De La Cruz", "Ǆx SSa", None]
    assert one_column(spark, values, title_case) == expected


def _names(spark, rows, build):
    df = spark.createDataFrame(rows, "last string, first string, middle string")
    return [r[0] for r in df.select(build(F.col("last"), F.col("first"), F.col("middle"))).collect()]


def test_display_name_skips_null_parts_but_not_empty_ones(spark):
    rows = [
        ("Doe", "Jo", "M"),
        (None, None, None),
        (None, None, "Q"),
        ("Doe", "", None),
        ("", "Jo", None),
        ("Doe", None, "M"),
    ]
    assert _names(spark, rows, display_name) == ["Doe, Jo M", "", "Q", "Doe,", ", Jo", "Doe M"]


def test_strict_display_name_is_null_when_a_part_is_missing(spark):
    rows = [("Doe", "Jo", "M"), ("Doe", "Jo", None), ("", "", ""), ("Doe", "Jo", "")]
    assert _names(spark, rows, strict_display_name) == ["Doe,Jo M", None, ",", "Doe,Jo"]


def test_dates_need_the_exact_shape_and_a_real_day(spark):
    values = ["01/05/2020", "1/5/2020", "01/05/20", "02/30/2020", "2020-01-05", "01/05/2020 10:00",
              " 01/05/2020", "02/29/2020", "13/01/2020", "01/05/20201", None, ""]
    expected = [date(2020, 1, 5), None, None, None, None, None, None, date(2020, 2, 29), None, None, None, None]
    assert one_column(spark, values, parse_date) == expected


def test_ints_accept_sign_digits_and_leading_zeros_only(spark):
    values = ["007", "+5", "-3", "12.0", "1e3", "1,000", "2147483648", "-2147483648", "\t4", "4 ", "N/A", "", None]
    expected = [7, 5, -3, None, None, None, None, -2147483648, None, None, None, None, None]
    assert one_column(spark, values, parse_int) == expected


def test_doubles_accept_decimal_exponent_and_special_values(spark):
    values = ["41.88", "4.1e1", ".5", "5.", "-0.25", "NaN", "nan", "inf", "-Infinity", "INFINITY",
              "north", "41,88", "1.5d", "0x1p3", "\t4.0", None]
    got = one_column(spark, values, parse_double)
    assert got[:5] == [41.88, 41.0, 0.5, 5.0, -0.25]
    assert math.isnan(got[5]) and math.isnan(got[6])
    assert got[7:10] == [math.inf, -math.inf, math.inf]
    assert got[10:] == [None] * 6


@pytest.mark.parametrize("expr", [parse_date, parse_int, parse_double, title_case, display_name])
def test_no_python_in_the_plan(spark, expr):
    df = spark.createDataFrame([("a", "b", "c")], "a string, b string, c string")
    column = expr(F.col("a"), F.col("b"), F.col("c")) if expr is display_name else expr(F.col("a"))
    plan = df.select(column)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_dates_do_not_depend_on_the_parser_policy(spark):
    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
        assert one_column(spark, ["02/30/2020", "02/29/2020", "13/01/2020"], parse_date) == [
            None,
            date(2020, 2, 29),
            None,
        ]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)
