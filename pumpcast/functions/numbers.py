"""Missing values, currency conversion, rounding and number formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnan,
    regexp_replace,
    rint,
    signum,
    try_divide,
    when,
)

# Factor for splitting a double into high and low parts whose products are exact (Dekker, 1971).
_SPLITTER = 2.0**27 + 1
_MAX_DIGITS = 11


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def convert_currency(price: Column | str, rate: Column | str) -> Column:
    """Convert a price to local currency at ``rate`` foreign units per local unit; null if the rate is zero."""
    return finite(try_divide(price, rate))


def round_exact(value: Column, digits: int) -> Column:
    """Round a double by its exact binary value, with exact ties rounded to even, as Python does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they round
    2.675 (stored as 2.67499...) to 2.68. This function scales the value and, if the result is
    halfway between two integers, uses the exact multiplication error to pick the direction.
    """
    if not 0 <= digits <= _MAX_DIGITS:
        raise ValueError(f"digits must lie between 0 and {_MAX_DIGITS}")
    scale = 10.0**digits
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    nearest = rint(scaled)
    return (
        when(F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) * 0.5) / scale)
        .when(F.abs(scaled) < 2.0**53, nearest / scale)
        .otherwise(value)
    )


def format_decimal(value: Column, digits: int) -> Column:
    """Format a rounded value like ``0.05`` or ``1.0``, without scientific notation or negative zero.

    Null and NaN are formatted as ``nan``.
    """
    padded = format_string(f"%.{digits}f", value + 0.0)
    trimmed = regexp_replace(padded, r"(\.[0-9]+?)0+$", "$1")
    return when(value.isNull() | isnan(value), "nan").otherwise(trimmed)
