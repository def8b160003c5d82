"""Parse raw feed records with Dutch date strings into dated prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpcast.config import DAY, FUEL_COLUMNS, SERIES, TARGET, FeedLayout
from pumpcast.functions.dates import parse_dutch_date, feed_date
from pumpcast.functions.numbers import finite
from pumpcast.operators.calendar import resample_daily
from pumpcast.operators.columns import (
    drop_columns,
    rename_columns,
    require_columns,
    with_column_no_pushdown,
)

STANDARD_LAYOUT = FeedLayout()


def check_layout(df: DataFrame, layout: FeedLayout) -> None:
    """Raise ``SchemaError`` if the feed is missing an expected column, including any to rename or drop."""
    required_cols = [
        *SERIES,
        layout.date_column,
        layout.target_column,
        *layout.unused_columns,
    ]
    require_columns(df, required_cols, "the feed")


def with_dates(df: DataFrame, layout: FeedLayout = STANDARD_LAYOUT) -> DataFrame:
    """Add ``price_date``, which is null where the date string cannot be parsed."""
    require_columns(df, [layout.date_column], "the feed")
    date_text = col(layout.date_column)
    parsed_date = (
        parse_dutch_date(date_text, layout.date_formats)
        if layout.date_formats
        else feed_date(date_text)
    )
    return with_column_no_pushdown(df, DAY, parsed_date)


def select_target_prices(
    parsed_feed: DataFrame, layout: FeedLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Keep records with a valid date and rename the target to ``eu95``. Fail if a layout column is missing."""
    check_layout(parsed_feed, layout)
    unused_cols = [
        name
        for name in layout.unused_columns
        if name.lower() != layout.target_column.lower()
    ]
    prices = rename_columns(
        drop_columns(parsed_feed, unused_cols), {layout.target_column: TARGET}
    )
    return prices.filter(col(DAY).isNotNull()).withColumn(TARGET, finite(TARGET))


def normalize_feed(
    parsed_feed: DataFrame, layout: FeedLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Select the series key, date and target of records with a valid date, without deduplicating."""
    return select_target_prices(parsed_feed, layout).select(*SERIES, DAY, TARGET)


def select_fuel_prices(parsed_feed: DataFrame) -> DataFrame:
    """Keep records with a valid date, with prices in nullable ``eu95``, ``diesel`` and ``lpg`` columns."""
    price_cols = {fuel: finite(column) for fuel, column in FUEL_COLUMNS.items()}
    return (
        parsed_feed.filter(col(DAY).isNotNull())
        .withColumns(price_cols)
        .drop(*FUEL_COLUMNS.values())
    )


def aggregate_published_prices(prices: DataFrame) -> DataFrame:
    """Return the maximum non-null target price per series and date, without interpolation."""
    return resample_daily(prices.filter(col(TARGET).isNotNull()), [TARGET])
