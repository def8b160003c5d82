"""Build the feature table and train/test splits from daily observations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_sub, greatest, least, lit

from pumpcast.config import (
    FEATURE_TABLE_COLUMNS,
    MEASURES,
    SERIES,
    SPLIT_COLUMNS,
    Settings,
)
from pumpcast.functions.dates import HoldoutDates, compute_holdout_dates
from pumpcast.operators.calendar import interpolate_linear
from pumpcast.operators.columns import drop_incomplete, select_columns
from pumpcast.operators.lags import add_lag_features, rolling_mean
from pumpcast.operators.splits import holdout_split
from pumpcast.plans.daily import Market, aggregate_daily_maxima
from pumpcast.sources.splits import with_settings_metadata


def interpolate_days(
    observed: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = SERIES,
    *,
    start: Column | date | None = None,
    end: Column | date | None = None,
    extend: bool = False,
) -> DataFrame:
    """Interpolate each series to consecutive days, starting at the first date with all measures."""
    interpolated = interpolate_linear(
        observed, measures, keys, start=start, end=end, extend=extend
    )
    return drop_incomplete(interpolated, measures)


def with_lags(
    df: DataFrame, settings: Settings, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Add lagged rolling means of crude and pump prices and their deltas, which are null during warm-up."""
    smoothed = rolling_mean(df, MEASURES, settings.rolling_days, keys)
    return add_lag_features(
        smoothed, MEASURES, settings.predict_days, settings.short_lag_days, keys
    )


def build_features(market: Market, settings: Settings) -> DataFrame:
    """Build the features and target for every series and date in the full history."""
    return select_columns(
        with_lags(interpolate_days(aggregate_daily_maxima(market)), settings),
        FEATURE_TABLE_COLUMNS,
    )


def get_holdout_dates(settings: Settings, as_of: Column | None = None) -> HoldoutDates:
    """Return the split boundaries for ``settings.as_of``, or for a per-row ``as_of`` column if given."""
    return compute_holdout_dates(
        lit(settings.as_of) if as_of is None else as_of,
        settings.predict_days,
        settings.rolling_days,
        settings.long_lag_days,
    )


def interpolate_split_days(
    observed: DataFrame,
    settings: Settings,
    holdout: HoldoutDates,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Run ``interpolate_days`` over the train/test date range plus the lookback needed for lags."""
    first_day = least(lit(settings.first_training_date), holdout.test_start)
    start = date_sub(first_day, settings.warm_up_days)
    end = greatest(holdout.train_end, holdout.test_end)
    return interpolate_days(observed, MEASURES, keys, start=start, end=end)


def build_splits(
    observed: DataFrame,
    settings: Settings,
    keys: Sequence[str] = SERIES,
    as_of: Column | None = None,
) -> DataFrame:
    """Build the train/test splits with their features, keeping rows with null lags."""
    holdout = get_holdout_dates(settings, as_of)
    features = with_lags(
        interpolate_split_days(observed, settings, holdout, keys), settings, keys
    )
    return holdout_split(features, settings.first_training_date, holdout)


def build_output_splits(observed: DataFrame, settings: Settings) -> DataFrame:
    """Project the result of ``build_splits`` to the output schema and attach settings metadata."""
    return with_settings_metadata(
        select_columns(build_splits(observed, settings), SPLIT_COLUMNS), settings
    )


def prepare_sets(
    market: Market, settings: Settings, observed: DataFrame | None = None
) -> DataFrame:
    """Build the train/test splits for every series, ready to be saved.

    Pass ``observed`` to reuse the market's ``aggregate_daily_maxima``, which is independent of settings.
    """
    return build_output_splits(
        aggregate_daily_maxima(market) if observed is None else observed, settings
    )
