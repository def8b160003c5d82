"""Rolling means and lag features for gap-free daily series, where row offsets equal day offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lag, when

from pumpcast.config import DAY, SERIES
from pumpcast.operators.calendar import date_ordered_window

# For windows up to this many days, summing lags is faster than a sliding frame and gives the same result.
MAX_LAGGED_DAYS = 31


def rolling_mean(
    daily_df: DataFrame,
    measures: Sequence[str],
    days: int,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
    suffix: str = "_smoothed",
) -> DataFrame:
    """Add each measure's trailing mean over ``days``, including the current day; null if any value is missing."""
    window = date_ordered_window(keys, date_col)
    dtypes = dict(daily_df.dtypes)
    frame = window.rowsBetween(1 - days, 0)

    def build_mean_expr(name: str) -> Column:
        if 1 <= days <= MAX_LAGGED_DAYS and dtypes.get(name) == "double":
            lags = [lag(name, offset).over(window) for offset in range(days - 1, 0, -1)]
            return sum([*lags, col(name)]) / days
        return when(count(name).over(frame) == days, avg(name).over(frame))

    return daily_df.withColumns(
        {name + suffix: build_mean_expr(name) for name in measures}
    )


def lag_delta(long_lag: Column, short_lag: Column) -> Column:
    """Return the long lag minus the short lag, which is negative when prices are rising."""
    return long_lag - short_lag


def add_lag_features(
    smoothed_df: DataFrame,
    measures: Sequence[str],
    horizon: int,
    spacing: int,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
) -> DataFrame:
    """Add ``_short_lag``, ``_long_lag`` and ``_delta`` features from each measure's rolling mean.

    The short lag is the rolling mean from ``horizon`` days earlier, the latest value available
    at forecast time. The long lag is offset by a further ``spacing`` days.
    """
    window = date_ordered_window(keys, date_col)
    lags, deltas = {}, {}
    for name in measures:
        short_col = f"{name}_short_lag"
        long_col = f"{name}_long_lag"
        lags[short_col] = lag(f"{name}_smoothed", horizon).over(window)
        lags[long_col] = lag(f"{name}_smoothed", horizon + spacing).over(window)
        deltas[f"{name}_delta"] = lag_delta(col(long_col), col(short_col))
    return smoothed_df.withColumns(lags).withColumns(deltas)
