"""Tests for the column expression helpers."""

import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from orderflow.functions.conversion import convert, first_failed_rule
from orderflow.functions.money import money_sum
from orderflow.functions.text import normalize_name, is_blank
from orderflow.functions.times import (
    parse_time,
    parse_wire_time,
    period_start,
    utc_date,
)
from tests.support import parse_utc, make_df


@pytest.fixture(params=[("UTC", "true"), ("America/St_Johns", "false")], autouse=True)
def any_session(request, configure):
    time_zone, ansi_enabled = request.param
    configure(
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        }
    )


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


def test_parse_time_accepts_supported_formats(spark):
    expected = {
        "2026-03-08 02:30:00": parse_utc("2026-03-08 02:30:00"),
        "2026-07-03": parse_utc("2026-07-03 00:00:00"),
        "2026-07-03T10:00:00": parse_utc("2026-07-03 10:00:00"),
        "2026-07-03T10:00:00.25Z": parse_utc("2026-07-03 10:00:00.250"),
        "2026-07-03T03:00:00+07:00": parse_utc("2026-07-02 20:00:00"),
        "2026-07-03T03:00-0130": parse_utc("2026-07-03 04:30:00"),
        "20260703T100000Z": parse_utc("2026-07-03 10:00:00"),
        "2026-07-03T10:00:00,5+02": parse_utc("2026-07-03 08:00:00.500"),
        "2026-07-03T10:00": parse_utc("2026-07-03 10:00:00"),
        "1969-12-31 23:59:59": parse_utc("1969-12-31 23:59:59"),
    }
    assert evaluate_expression(spark, parse_time("value"), expected) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "now",
        "2026",
        "10:30",
        "03/07/2026 10:00",
        "2026-02-30",
        "0000-01-01",
    ]
    invalid_values += [
        "2026-07-03 24:00:00",
        "2026-07-03 10:00:60",
        "2026-07-03 10:00:00 soon",
    ]
    invalid_values += ["2026-07-03 10:00", "2026-02-30T10:00:00Z"]
    assert evaluate_expression(
        spark, parse_time("value"), invalid_values
    ) == dict.fromkeys(invalid_values)


def test_parse_wire_time_requires_exact_format(spark):
    invalid_values = [
        "2026-07-03",
        "2026-07-03T10:00:00",
        "2026-7-3 10:00:00",
        "2026-07-03 10:00:00\n",
    ]
    expected = {
        **dict.fromkeys(invalid_values),
        "2026-07-03 10:00:00": parse_utc("2026-07-03 10:00:00"),
    }
    assert evaluate_expression(spark, parse_wire_time("value"), expected) == expected


@pytest.mark.parametrize(
    "grain, start",
    [
        ("hour", "2026-05-03 01:00"),
        ("day", "2026-05-03"),
        ("week", "2026-04-27"),
        ("month", "2026-05-01"),
        ("quarter", "2026-04-01"),
        ("year", "2026-01-01"),
    ],
)
def test_period_start_truncates_in_utc(spark, grain, start):
    expected = {parse_utc("2026-05-03 01:15:00"): parse_utc(start), None: None}
    assert (
        evaluate_expression(spark, period_start("value", grain), expected, "timestamp")
        == expected
    )


def test_period_start_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        period_start("value", "fortnight")


def test_utc_date_floors_pre_epoch_timestamps(spark):
    expected = {parse_utc("1969-12-31 23:59:59.999999"): date(1969, 12, 31)}
    assert (
        evaluate_expression(spark, utc_date("value"), expected, "timestamp") == expected
    )


def test_convert_to_double_accepts_only_finite_decimal_numbers(spark):
    expected = {"12.50": 12.5, "-3": -3.0, "1e3": 1000.0}
    expected |= dict.fromkeys(
        [None, "", "tbd", "$1,250.00", "12,50", "NaN", "inf", "3d", "0x1p3"]
    )
    expected |= dict.fromkeys(["1e999", "-1e999"])
    assert evaluate_expression(spark, convert("value", "double"), expected) == expected


def test_convert_to_int_accepts_only_in_range_integers(spark):
    expected = {
        "2147483647": 2**31 - 1,
        "-5": -5,
        "2147483648": None,
        "12.7": None,
        "guest": None,
    }
    assert evaluate_expression(spark, convert("value", "int"), expected) == expected


def test_first_failed_rule_returns_rule_name(spark):
    value = col("value")
    reason = first_failed_rule({"positive": value > 0, "even": value % 2 == 0})
    expected = {None: "positive", -1: "positive", 1: "even", 2: None}
    assert evaluate_expression(spark, reason, expected, "int") == expected


def test_is_blank_matches_empty_and_whitespace_only_strings(spark):
    expected = {"": True, " \t\r": True, "\u00a0": True, " x": False}
    assert evaluate_expression(spark, is_blank("value"), expected) == expected


def test_normalize_name_matches_python_reference(spark):
    names = [
        "  CAFE\u0301\u00a0 au\tLait ",
        "\u212b",
        "\u1112\u1161\u11ab",
        "I\u0130",
        "\ufb01",
    ]
    names += [
        "a\u0323\u0302",
        "a\u0302\u0323",
        "\u3000",
        "",
        "null",
        "x" * 5000 + "\u2003Y",
    ]
    expected = {
        name: re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip()
        or None
        for name in names
    }
    assert evaluate_expression(spark, normalize_name("value"), [None, *names]) == {
        None: None,
        **expected,
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact(spark, partitions):
    prices_df = spark.range(30_000, numPartitions=partitions).withColumn(
        "price", col("id") / 100
    )
    assert prices_df.agg(money_sum("price")).first()[0] == 4_499_850.0


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_preserves_small_amounts_in_large_totals(spark, partitions):
    price = when(col("id") < 1000, 1e12).otherwise(0.01)
    prices_df = spark.range(1000 + 6400, numPartitions=partitions).withColumn(
        "price", price
    )
    assert prices_df.agg(money_sum("price")).first()[0] == 1e15 + 64


def test_money_sum_does_not_overflow_on_extreme_price(spark):
    prices_df = make_df(spark, "price double", [(1e30,), (1.0,), (None,)])
    assert prices_df.agg(money_sum("price")).first()[0] == pytest.approx(1e30)
