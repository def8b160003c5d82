"""Date parsing for source data and date arithmetic for the holdout split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    date_sub,
    find_in_set,
    format_string,
    lit,
    next_day,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    trunc,
    try_to_date,
    when,
)

from pumpcast.functions.text import strip, replace_tokens

# Dutch weekday and month names used in the feed, mapped to English.
WEEKDAYS = {
    "maandag": "Monday",
    "dinsdag": "Tuesday",
    "woensdag": "Wednesday",
    "donderdag": "Thursday",
    "vrijdag": "Friday",
    "zaterdag": "Saturday",
    "zondag": "Sunday",
}
MONTHS = {
    "januari": "January",
    "februari": "February",
    "maart": "March",
    "april": "April",
    "mei": "May",
    "juni": "June",
    "juli": "July",
    "augustus": "August",
    "september": "September",
    "oktober": "October",
    "november": "November",
    "december": "December",
}

# Dates outside this range are treated as invalid. This caps every daily series at 213,301 rows,
# so a whole series can safely be processed in a single task.
FIRST_DAY = date(1678, 1, 1)
LAST_DAY = date(2261, 12, 31)

# The feed publishes a week's prices up to this many days after the week ends.
PUBLICATION_DELAY_DAYS = 7

_PADDING = r"\p{IsWhite_Space}*+"
_FEED_DATE = rf"\A{_PADDING}([0-9]{{4}} ++(?:{'|'.join(WEEKDAYS)}) ++[0-9]{{1,2}} ++[a-z]++){_PADDING}\z"
_SHORT_MONTHS = "|".join(name[:3] for name in MONTHS.values())
_QUOTE_DATE = (
    rf"\A(?:[0-9]{{1,2}}/[0-9]{{1,2}}/|(?:{_SHORT_MONTHS}) [0-9]{{1,2}}, )[0-9]{{4}}\z"
)
QUOTE_DATE_FORMATS = ("M/d/yyyy", "MMM d, yyyy")


def _null_if_out_of_range(day: Column) -> Column:
    return when(day.between(FIRST_DAY, LAST_DAY), day)


def parse_dates(text: Column, formats: Sequence[str], strict: bool = False) -> Column:
    """Parse with the first matching Spark pattern. Invalid dates become null, or raise if ``strict``."""
    parsed_date = _null_if_out_of_range(
        coalesce(*[try_to_date(text, pattern) for pattern in formats])
    )
    if not strict:
        return parsed_date
    return coalesce(
        parsed_date, raise_error(format_string("unreadable date: '%s'", text))
    )


def quote_date(text: Column) -> Column:
    """Parse ``09/04/2023``, ``9/4/2023`` (month first) or ``Sep 04, 2023``; return null otherwise."""
    return parse_dates(when(text.rlike(_QUOTE_DATE), text), QUOTE_DATE_FORMATS)


def feed_date(text: Column) -> Column:
    """Read ``2023 maandag 6 maart``, however it is padded; null otherwise.

    The weekday must be one, but need not be the right one. This runs on every row of the
    largest table, so it matches one pattern and then cuts the parts out by position.
    """
    date_text = regexp_extract(text, _FEED_DATE, 1)
    month_name = substring_index(date_text, " ", -1)
    year = substring_index(date_text, " ", 1)
    month = find_in_set(month_name, lit(",".join(MONTHS)))
    day = substring_index(rtrim(replace(date_text, month_name)), " ", -1)
    return _null_if_out_of_range(concat_ws("-", year, month, day).try_cast("date"))


def parse_dutch_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse Dutch dates, applying ``formats`` to the English translation with the weekday removed."""
    english_text = replace_tokens(text, {**dict.fromkeys(WEEKDAYS, ""), **MONTHS})
    return parse_dates(regexp_replace(strip(english_text), " +", " "), formats)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the Python and Spark time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def last_sunday(day: Column) -> Column:
    """Return the latest Sunday on or before ``day``."""
    return date_sub(next_day(day, "Sunday"), 7)


def week_start(day: Column | str) -> Column:
    """Return the latest Monday on or before ``day``."""
    return trunc(day, "week")


def last_published_day(as_of: Column) -> Column:
    """Return the latest Sunday whose price is guaranteed to be published by ``as_of``."""
    return date_sub(last_sunday(as_of), PUBLICATION_DELAY_DAYS)


class HoldoutDates(NamedTuple):
    """Inclusive train/test split boundaries. Dates in the embargo period belong to neither split."""

    train_end: Column
    embargo_start: Column
    test_start: Column
    test_end: Column


def compute_holdout_dates(
    as_of: Column,
    predict_days: Column | int,
    rolling_days: Column | int,
    long_lag_days: Column | int,
) -> HoldoutDates:
    """Compute the train/test split boundaries for a run on ``as_of``.

    The test period ends on the last published day. An embargo of one rolling window precedes
    the period, so that no rolling mean spans both splits.
    """
    train_end = date_sub(last_sunday(as_of), predict_days + long_lag_days)
    embargo_start = date_add(train_end, 1)
    test_start = date_add(embargo_start, rolling_days)
    return HoldoutDates(train_end, embargo_start, test_start, last_published_day(as_of))
