"""Tests for column expressions against hand-computed results. The malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, lit

from pumpcast.functions import dates, metrics, numbers, text
from tests.awkward_tables import INVALID_FEED_DATES, INVALID_QUOTE_DATES, days, dutch
from tests.support import session_options


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply


def test_finite_keeps_zero_and_negative_values(evaluate):
    values = [0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite, values, "double") == [
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
    ]


def test_convert_currency_divides_by_rate(evaluate):
    euros = evaluate(
        lambda rate: numbers.convert_currency(lit(88.0), rate),
        [2.0, 0.0, None],
        "double",
    )
    assert euros == [44.0, None, None]


def test_round_exact_uses_binary_float_value(evaluate):
    values = [2.675, 2.665, 0.125, 0.375, -2.675, math.inf, None]
    expected = [2.67, 2.67, 0.12, 0.38, -2.67, math.inf, None]
    assert evaluate(lambda x: numbers.round_exact(x, 2), values, "double") == expected


@pytest.mark.parametrize("digits", [0, 2, 3, 11])
def test_round_exact_matches_python_round(evaluate, digits):
    rng = random.Random(digits)
    ties = [(n + 0.5) / 10**digits for n in range(-3000, 3000)]
    values = ties + [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    values += [
        rng.uniform(-1, 1) * 10.0**exponent
        for exponent in range(-20, 25)
        for _ in range(200)
    ]
    values += [1e308, 5e-324]
    rounded = evaluate(lambda x: numbers.round_exact(x, digits), values, "double")
    assert rounded == [round(value, digits) for value in values]


def test_format_decimal_uses_fixed_point_notation(evaluate):
    cases = {
        0.05: "0.05",
        1.0: "1.0",
        -0.0: "0.0",
        100.0: "100.0",
        -2e7: "-20000000.0",
        None: "nan",
    }
    assert evaluate(lambda x: numbers.format_decimal(x, 3), cases, "double") == list(
        cases.values()
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    values = ["\t\u00a0a  b\u3000\n", " ", "\u200bx", None]
    assert evaluate(text.strip, values, "string") == ["a  b", "", "\u200bx", None]


def test_replace_tokens_is_case_sensitive(evaluate):
    translations = dates.WEEKDAYS | dates.MONTHS
    values = ["zondag 1 januari", "Zondag 1 MEI"]
    translated = evaluate(
        lambda x: text.replace_tokens(x, translations), values, "string"
    )
    assert translated == ["Sunday 1 January", "Zondag 1 MEI"]


def test_parses_every_day_of_leap_year_in_all_formats(evaluate):
    expected = [
        *days(date(2024, 1, 1), date(2024, 12, 31)),
        date(1678, 1, 1),
        date(2261, 12, 31),
    ]
    assert evaluate(dates.feed_date, map(dutch, expected), "string") == expected
    for pattern in (
        "{0:%m/%d/%Y}",
        "{0.month}/{0.day}/{0.year}",
        "{0:%b %d, %Y}",
        "{0:%b} {0.day}, {0:%Y}",
    ):
        assert (
            evaluate(dates.quote_date, map(pattern.format, expected), "string")
            == expected
        )


def test_feed_date_ignores_extra_whitespace_and_wrong_weekday(evaluate):
    values = ["\t2023 maandag 6 maart\u00a0", "2023  vrijdag  06   maart"]
    assert evaluate(dates.feed_date, values, "string") == [date(2023, 3, 6)] * 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_parse_to_null(spark, evaluate, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(evaluate(dates.feed_date, INVALID_FEED_DATES, "string")) == {None}
        assert set(evaluate(dates.quote_date, INVALID_QUOTE_DATES, "string")) == {None}


def test_strict_parsing_error_includes_invalid_value(evaluate):
    def parse_strict(column):
        return dates.parse_dates(column, ["yyyy-MM-dd"], strict=True)

    assert evaluate(parse_strict, ["2023-03-06"], "string") == [date(2023, 3, 6)]
    with pytest.raises(Exception, match="unreadable date: 'junk'"):
        evaluate(parse_strict, ["junk"], "string")


def test_parses_dutch_dates_with_custom_format(evaluate):
    values = ["maandag 6 maart 2023", "6 mei 2023 ", "2023 maandag 6 maart"]
    parsed = evaluate(
        lambda x: dates.parse_dutch_date(x, ["d MMMM yyyy"]), values, "string"
    )
    assert parsed == [date(2023, 3, 6), date(2023, 5, 6), None]


@pytest.mark.parametrize(
    ("predict_days", "expected"),
    [
        (14, ["08-20", "08-21", "08-28", "09-10"]),
        (7, ["08-27", "08-28", "09-04", "09-10"]),
    ],
)
def test_holdout_dates_are_constant_from_sunday_to_saturday(
    evaluate, predict_days, expected
):
    as_of_dates = [date(2023, 9, 17) + timedelta(n) for n in range(7)]
    actual = evaluate(
        lambda x: array(*dates.compute_holdout_dates(x, predict_days, 7, 14)),
        as_of_dates,
        "date",
    )
    assert actual == [[date.fromisoformat(f"2023-{day}") for day in expected]] * 7


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    timestamp = datetime(2023, 3, 12, 2, 30)
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            spark.range(1).select(dates.timestamp_ntz_literal(timestamp)).first()[0]
            == timestamp
        )


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3], [2, 3, 4], (1, 1, -0.5, 1, 1)),
        ([2, 2], [2, 2], (0, 0, 1, 0, 0)),
        ([2, 2], [0, 4], (2, 4, 0, 2, 0)),
        ([2], [1], (1, 1, None, 1, -1)),
    ],
)
def test_regression_metrics(spark, actual, predicted, expected):
    pairs = [(float(a), float(p)) for a, p in zip(actual, predicted)]
    df = spark.createDataFrame(pairs, "actual double, prediction double")
    assert df.agg(
        *metrics.scores(), metrics.rmse(), metrics.bias()
    ).first() == pytest.approx(expected)
