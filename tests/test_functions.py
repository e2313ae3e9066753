"""Tests comparing column expressions with pure Python reference results."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallbook.functions import dates, payloads
from stallbook.functions.money import (
    clamp_to_zero,
    cast_money_or_fail,
    percent_change,
    rounded_ratio,
)
from stallbook.functions.sizes import format_bytes
from tests.support import settings

X, Y = "x", "y"


def evaluate_expression(spark, expression, data_type, *columns):
    schema = ", ".join(f"{name} {data_type}" for name in (X, Y)[: len(columns)])
    df = spark.createDataFrame(list(zip(*columns, strict=True)), schema)
    return [value for (value,) in df.select(expression).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize("places", [0, 2])
def test_rounded_ratio_is_exact(spark, either_sql_mode, places):
    rng = random.Random(places)
    cents = [
        (5, 10),
        (-5, 10),
        (5, -10),
        (1, 200),
        (4_999_996, 10**7),
        (10**27 + 5, 10),
        (7, 0),
    ]
    cents += [
        (rng.randint(-(10**24), 10**24), rng.randint(1, 10**n)) for n in range(25)
    ]

    def compute_expected(numerator, denominator):
        if denominator == 0:
            return None
        exact = Fraction(numerator, denominator)
        magnitude = Fraction(
            floor(abs(exact) * 10**places + Fraction(1, 2)), 10**places
        )
        return magnitude if exact >= 0 else -magnitude

    columns = (
        [Decimal(f"{value}e-2") for value in operands]
        for operands in zip(*cents, strict=True)
    )
    actual = evaluate_expression(
        spark, rounded_ratio(F.col(X), F.col(Y), places), "decimal(38,2)", *columns
    )
    assert actual == [compute_expected(*pair) for pair in cents]


def test_percent_change_rounds_half_away_from_zero(spark):
    new = [Decimal("200.01"), Decimal("199.99"), Decimal(5), Decimal(5)]
    old = [Decimal(200), Decimal(200), Decimal(0), None]
    actual = evaluate_expression(
        spark, percent_change(F.col(X), F.col(Y)), "decimal(38,2)", new, old
    )
    assert actual == [Decimal("0.01"), Decimal("-0.01"), None, None]


def test_money_cast_raises_on_overflow(spark, either_sql_mode):
    max_amount = Decimal("9999999999999.99")
    assert evaluate_expression(
        spark, cast_money_or_fail(F.col(X)), "decimal(38,2)", [max_amount]
    ) == [max_amount]
    with pytest.raises(PySparkException, match="does not fit"):
        evaluate_expression(
            spark, cast_money_or_fail(F.col(X)), "decimal(38,2)", [Decimal(10**13)]
        )


def test_clamp_to_zero_preserves_null(spark):
    assert evaluate_expression(
        spark, clamp_to_zero(F.col(X)), "int", [-1, 0, 4, None]
    ) == [0, 0, 4, None]


def test_calendar_expressions_cover_a_leap_year(spark):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    date_parts = F.struct(
        dates.month_name(X),
        dates.day_name(X),
        dates.day_of_week(X),
        dates.month_start(X),
        dates.month_number(dates.month_name(X)),
        dates.weekday_name(dates.day_of_week(X)),
    )
    assert evaluate_expression(spark, date_parts, "date", days) == [
        (
            f"{day:%B}".ljust(9),
            f"{day:%A}".ljust(9),
            day.isoweekday() % 7,
            day.replace(day=1),
            day.month,
            f"{day:%A}".ljust(9),
        )
        for day in days
    ]


def test_ntz_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    end_time = dates.timestamp_ntz_literal(dst_gap_time + timedelta(hours=1))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        elapsed = dates.micros_between(
            dates.timestamp_ntz_literal(dst_gap_time), end_time
        )
        assert spark.range(1).select(elapsed).first()[0] == 3_600_000_000


def test_period_boundaries_and_day_counts():
    assert dates.Period.months(2024, 2).days == 29
    assert dates.Period.months(2026, 1, 3) == dates.Period(
        date(2025, 11, 1), date(2026, 1, 31)
    )
    assert dates.Period.months(2026, 12, 12) == dates.Period.year(2026)
    assert dates.Period(date(2026, 2, 1), date(2026, 1, 1)).days == 0


def test_format_bytes_switches_units_at_thresholds(spark):
    expected = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10751: "10 kB",
        10752: "11 kB",
        -10752: "-11 kB",
        10485247: "10239 kB",
        10485248: "10 MB",
        2**40: "1024 GB",
        2**63 - 1: "8192 PB",
        None: None,
    }
    assert evaluate_expression(
        spark, format_bytes(F.col(X)), "bigint", expected
    ) == list(expected.values())


@pytest.fixture(scope="module")
def mangled_json():
    """Map synthetic JSON payloads to `[parsed_value]`, or to `[]` if strict parsing fails."""
    rng = random.Random(3)
    valid_payloads = [
        '{"a": "x\\"y", "b": [1, -2.5e3, {"a": null}], "a": 7}',
        '[true, "\\u06af"]',
        " 12 ",
    ]
    texts = [
        "",
        " ",
        "NaN",
        "{'a': 1}",
        '1],"seal":1}',
        "1,2",
        "{},{}",
        "﻿{}",
        "null",
        '""',
    ]
    for _ in range(3000):
        text = rng.choice(valid_payloads)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \t\n0.e-+/'])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]

    def reject_constant(constant):
        raise ValueError(constant)

    def try_parse(text):
        try:
            return [json.loads(text, parse_constant=reject_constant)]
        except ValueError:
            return []

    return {text: try_parse(text) for text in texts}


def test_json_validity_matches_strict_parser(spark, mangled_json):
    actual = evaluate_expression(
        spark, payloads.is_json(F.col(X)), "string", mangled_json
    )
    assert dict(zip(mangled_json, actual, strict=True)) == {
        text: bool(parsed) for text, parsed in mangled_json.items()
    }


def test_json_fields_match_strict_parser(spark, mangled_json):
    actual = evaluate_expression(
        spark, payloads.parse_json_fields(F.col(X), ["a"]), "string", mangled_json
    )
    for (text, parsed), fields in zip(mangled_json.items(), actual, strict=True):
        assert (fields is not None) == any(
            isinstance(item, dict) for item in parsed
        ), text
        if fields is not None:
            expected = parsed[0].get("a")
            is_string_or_null = expected is None or isinstance(expected, str)
            assert (
                fields.a if is_string_or_null else json.loads(fields.a)
            ) == expected, text


def test_parse_integer_does_not_coerce_invalid_input(spark, either_sql_mode):
    expected = {"7": 7, " +007 ": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    expected |= dict.fromkeys(
        ["2147483648", "1.0", "1e2", "", "-", "1 2", "\t1", "1\n", "۱۲", None]
    )
    actual = evaluate_expression(
        spark, payloads.parse_integer(F.col(X), "int"), "string", expected
    )
    assert actual == list(expected.values())


def test_json_strings_are_distinguished_from_other_types(spark):
    expected = {
        '{"a": "12"}': "12",
        '{"a": 12}': None,
        '{"a": "true"}': "true",
        '{"a": true}': None,
        '{"a": "[1]"}': "[1]",
        '{"a": [1]}': None,
        '{"a": 1e999}': None,
        '{"a": "1", "a": {"b": 1, "b": 2}}': None,
        '{"a": 1, "a": "1"}': "1",
        '{"a": ""}': "",
    }
    value = payloads.parse_json_fields(F.col(X), ["a"])["a"]
    actual = evaluate_expression(
        spark, payloads.json_string_or_null(F.col(X), "a", value), "string", expected
    )
    assert actual == list(expected.values())
