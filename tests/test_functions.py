"""Tests for column expressions on edge cases that naive casts and splits mishandle."""

from datetime import date, datetime, timezone

from pyspark.sql.functions import lit

from reelwise.functions.dates import utc_month
from reelwise.functions.numbers import (
    is_finite,
    leading_decimal,
    leading_integer,
    whole_integer,
)
from reelwise.functions.vectors import divide_vector, dot
from reelwise.runtime import create_local_table
from tests.support.sessions import settings


def evaluate_function(spark, function, inputs, data_type="STRING"):
    df = create_local_table(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(zip(inputs, (row[0] for row in df.select(function("value")).collect())))


def test_leading_integer(spark):
    expected = {
        **dict.fromkeys(
            ["12", " 12", "\u00a0\u300012", "+12", "0012", "12.9", "12e2", "12a"], 12
        ),
        **dict.fromkeys(
            [None, "", "abc", ".5", "- 1", "\uff11\uff12", "\x0112", str(2**63)]
        ),
        str(-(2**63)): -(2**63),
    }
    assert evaluate_function(spark, leading_integer, expected) == expected


def test_leading_decimal(spark):
    expected = {
        ".5": 0.5,
        "4.": 4,
        "35e-1": 3.5,
        "4 stars": 4,
        "4e": 4,
        "\t-1.5x": -1.5,
        "0x10": 0,
    }
    expected |= dict.fromkeys([None, "", ".", "e5", "NaN", "Infinity"])
    assert evaluate_function(spark, leading_decimal, expected) == expected


def test_whole_integer(spark):
    expected = dict.fromkeys([" 12", "+12", "0012", "12\n"], 12)
    expected |= dict.fromkeys(
        [None, "", "12.9", "12abc", "12e2", "\u00a012", "1 2", str(2**63)]
    )
    assert evaluate_function(spark, whole_integer, expected) == expected


def test_is_finite(spark):
    inputs = [0.0, -1e308, float("nan"), float("inf"), float("-inf"), None]
    actual = evaluate_function(spark, is_finite, inputs, "DOUBLE").values()
    assert list(actual) == [True, True, False, False, False, None]


def test_utc_month_ignores_session_time_zone(spark):
    expected = {
        datetime(2023, 1, 31, 23, 59, 59, 999_999, timezone.utc): date(2023, 1, 1),
        datetime(2023, 2, 1, tzinfo=timezone.utc): date(2023, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc): date(1969, 12, 1),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert evaluate_function(spark, utc_month, expected, "TIMESTAMP") == expected


def test_vector_arithmetic_uses_double_precision(spark):
    df = create_local_table(
        spark, [([2.0**12, 1.0, 9.0],)], "v ARRAY<FLOAT>"
    ).withColumn("n", lit(3))
    dot_product, quotient = df.select(
        dot("v", "v", 2), divide_vector("v", "n", 3)
    ).first()
    assert dot_product == 2**24 + 1
    assert quotient == [2**12 / 3, 1 / 3, 3]
