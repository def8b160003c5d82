"""Forecast prices beyond the last published date and build the forecast chart data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, date_add, date_sub, datediff, lit, when

from pumpcast.config import (
    COVARIATE,
    DAY,
    LAG_FEATURES,
    MEASURES,
    SERIES,
    TARGET,
    Settings,
)
from pumpcast.functions.dates import last_published_day
from pumpcast.operators.calendar import interpolate_linear
from pumpcast.operators.columns import slice_dates
from pumpcast.operators.regression import weighted_sum
from pumpcast.plans.daily import filter_listed_series
from pumpcast.plans.features import interpolate_days, with_lags
from pumpcast.plans.models import fit_models, holdout_predictions


def get_forecast_origin(settings: Settings) -> Column:
    """Return the last date whose prices a forecast may use."""
    return last_published_day(lit(settings.as_of))


def _forward_fill_from_origin(
    observed: DataFrame, start: Column, origin: Column, horizon_days: int
) -> DataFrame:
    """Interpolate daily prices up to the origin, then forward-fill for ``horizon_days``."""
    history = slice_dates(observed, end=origin)
    return interpolate_days(
        history, start=start, end=date_add(origin, horizon_days), extend=True
    )


def _build_forecast_splits(observed: DataFrame, settings: Settings) -> DataFrame:
    """Build splits with dates up to the origin as the training set and the horizon as the test set."""
    origin = get_forecast_origin(settings)
    first_day = lit(settings.first_training_date)
    start = date_sub(first_day, settings.warm_up_days)
    features = with_lags(
        _forward_fill_from_origin(observed, start, origin, settings.predict_days),
        settings,
    )
    split = when(col(DAY) <= origin, "train").otherwise("test")
    return slice_dates(features, start=first_day).withColumn("split", split)


def build_horizon_features(observed: DataFrame, settings: Settings) -> DataFrame:
    """Build features for the ``predict_days`` after the origin, forward-filling the crude price."""
    origin = get_forecast_origin(settings)
    daily = _forward_fill_from_origin(
        observed, date_sub(origin, settings.warm_up_days), origin, settings.predict_days
    )
    return slice_dates(with_lags(daily, settings), start=date_add(origin, 1))


def _without_same_day_features(settings: Settings) -> Settings:
    return replace(
        settings, features=tuple(f for f in settings.features if f in LAG_FEATURES)
    )


def forecast_ahead(observed: DataFrame, settings: Settings) -> DataFrame:
    """Forecast the ``predict_days`` after the origin, using lags that end on or before it."""
    settings = _without_same_day_features(settings)
    predictions = holdout_predictions(
        _build_forecast_splits(observed, settings), settings
    )
    return predictions.selectExpr(
        *SERIES, f"{DAY} AS target_date", "prediction", "n_fit AS n_obs"
    )


def recursive_forecast(
    observed: DataFrame, settings: Settings, n_horizons: int = 4
) -> DataFrame:
    """Forecast multiple horizons recursively, feeding earlier predictions into the lag features.

    The crude price is forward-filled from the origin. Each horizon adds one window pass over
    a few weeks of each series and reuses the existing partitioning.
    """
    settings = _without_same_day_features(settings)
    origin = get_forecast_origin(settings)
    horizon_days = settings.predict_days
    models = fit_models(_build_forecast_splits(observed, settings), settings)
    start = date_sub(origin, settings.warm_up_days - 1)
    round_no = ceil(datediff(DAY, origin) / horizon_days).cast("int")
    daily = (
        _forward_fill_from_origin(observed, start, origin, n_horizons * horizon_days)
        .join(models, list(SERIES))
        .select(*SERIES, DAY, *MEASURES, "coefficients", round_no.alias("round_no"))
    )
    prediction = weighted_sum(settings.features)
    for step in range(1, n_horizons + 1):
        price = when(col("round_no") == step, prediction).otherwise(col(TARGET))
        daily = (
            with_lags(daily, settings).withColumn(TARGET, price).select(daily.columns)
        )
    return daily.filter("round_no > 0").selectExpr(
        *SERIES, f"{DAY} AS target_date", "round_no", f"{TARGET} AS prediction"
    )


def forecast_overlay(
    observed: DataFrame, series: DataFrame, predictions: DataFrame, settings: Settings
) -> DataFrame:
    """Combine published prices, ``predict_backtest`` output and interpolated crude prices by series and date."""
    start = settings.first_training_date
    end = get_forecast_origin(settings)
    observed = filter_listed_series(observed, series)
    actuals = interpolate_linear(observed, MEASURES, start=start, end=end).selectExpr(
        *SERIES, DAY, f"if({TARGET}_imputed, NULL, {TARGET}) AS actual", COVARIATE
    )
    split_predictions = predictions.selectExpr(
        *SERIES,
        DAY,
        "if(fold IS NULL, NULL, prediction) AS validation_prediction",
        "if(fold IS NULL, prediction, NULL) AS test_prediction",
    )
    return (
        actuals.dropna(how="all", subset=["actual", COVARIATE])
        .join(split_predictions, [*SERIES, DAY], "left")
        .select(
            *SERIES,
            DAY,
            "actual",
            "validation_prediction",
            "test_prediction",
            COVARIATE,
        )
    )
