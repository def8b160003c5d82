"""Conversion of crude oil quotes from USD to EUR.

Quotes and exchange rates use the raw date string as their join key, so only the rate dates need
parsing. Quotes with a different date format are dropped; ``quotes_without_rate`` reports them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from pumpcast.config import DAY
from pumpcast.functions.dates import quote_date
from pumpcast.functions.numbers import convert_currency, finite, round_exact
from pumpcast.operators.calendar import preaggregate_daily, resample_daily
from pumpcast.operators.columns import with_column_no_pushdown

GRADE = ("grade_id",)
QUOTE_MEASURES = ("oil", "oil_usd", "eur_usd")
CENT_DIGITS = 2


def with_price_date(df: DataFrame) -> DataFrame:
    """Add ``price_date`` to quotes or rates, with null where ``date_text`` cannot be parsed."""
    return with_column_no_pushdown(df, DAY, quote_date(col("date_text")))


def _filter_valid_dates(df: DataFrame) -> DataFrame:
    return with_price_date(df).filter(col(DAY).isNotNull())


def join_rates(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner join quotes (``oil_usd``) to rates (``eur_usd``) on ``date_text``, dropping unparseable dates."""
    usd_quotes = quotes.select(*GRADE, "date_text", finite("price").alias("oil_usd"))
    dated_rates = _filter_valid_dates(rates).select(
        "date_text", DAY, finite("price").alias("eur_usd")
    )
    return usd_quotes.join(dated_rates, "date_text").select(
        *GRADE, DAY, "oil_usd", "eur_usd"
    )


def _round_to_cents(prices: DataFrame) -> DataFrame:
    return prices.withColumn("oil", round_exact(col("oil"), CENT_DIGITS))


def convert_quotes(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the ``join_rates`` output with ``oil``, the quote in euros rounded to cents."""
    converted = join_rates(quotes, rates).withColumn(
        "oil", convert_currency("oil_usd", "eur_usd")
    )
    return _round_to_cents(converted).select(*GRADE, DAY, *QUOTE_MEASURES)


def convert_quotes_at_max(
    quotes: DataFrame, rates: DataFrame, rate_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each quote with its maximum matching rate and its maximum unrounded euro price.

    For rates of the same sign, price / rate is highest at the minimum or maximum rate. Rates can
    therefore be pre-aggregated to four values per date, so duplicates cause no join fan-out. With
    ``rate_keys``, each quote produces one row per group of matching rates.
    """
    rate_bounds = {
        f"{agg_func}_{sign}": f"{agg_func}(rate) FILTER (WHERE rate {comparison} 0)"
        for sign, comparison in (("negative", "<"), ("positive", ">"))
        for agg_func in ("min", "max")
    }
    rate_summary = (
        rates.withColumn("rate", finite("price"))
        .groupBy("date_text", *rate_keys)
        .agg(
            F.max("rate").alias("eur_usd"),
            *[F.expr(f"{expr} AS {name}") for name, expr in rate_bounds.items()],
        )
    )
    max_price = greatest(*[try_divide("price", name) for name in rate_bounds])
    converted = (
        quotes.drop(DAY)
        .join(_filter_valid_dates(rate_summary), "date_text")
        .withColumn("oil", max_price)
    )
    return converted.withColumnRenamed("price", "oil_usd").drop(*rate_bounds)


def daily_maxima(
    conversions: DataFrame, keys: Sequence[str] = GRADE, tasks: int | None = None
) -> DataFrame:
    """Compute the daily maxima of ``convert_quotes`` from the output of ``convert_quotes_at_max``.

    If ``tasks`` is set, repartition by ``keys`` into that many partitions, regardless of the file
    splits and the shuffle partition setting.
    """
    if tasks:
        conversions = preaggregate_daily(
            conversions, QUOTE_MEASURES, tasks, keys
        ).repartition(tasks, *keys)
    return _round_to_cents(resample_daily(conversions, QUOTE_MEASURES, keys))


def quotes_without_rate(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Count quotes with a valid date but no matching rate, per grade and day.

    ``cause`` is ``spelling`` if the day has a rate in a different date format, otherwise ``no_rate``.
    ``day_covered`` is true if another quote for that grade and day has a matching rate.
    """
    # A valid date has at most six string representations, so the collected sets stay small.
    rate_dates = (
        _filter_valid_dates(rates)
        .groupBy(DAY)
        .agg(collect_set("date_text").alias("spellings"))
    )
    has_rate = coalesce(array_contains("spellings", col("date_text")), lit(False))
    return (
        _filter_valid_dates(quotes.select(*GRADE, "date_text"))
        .join(rate_dates, DAY, "left")
        .groupBy(*GRADE, DAY)
        .agg(
            count_if(~has_rate).alias("n_lost"),
            when(count("spellings") > 0, "spelling")
            .otherwise("no_rate")
            .alias("cause"),
            bool_or(has_rate).alias("day_covered"),
        )
        .filter("n_lost > 0")
    )
