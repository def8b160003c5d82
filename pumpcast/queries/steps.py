"""Queries that each demonstrate a single operator on a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lag, to_date

from pumpcast.config import COVARIATE, DAY, FUEL_COLUMNS, SERIES, FeedLayout
from pumpcast.functions import dates, metrics, numbers, text
from pumpcast.operators import calendar, columns, lags, splits
from pumpcast.plans import features, feed, models, quotes
from pumpcast.plans.forecasts import get_forecast_origin
from pumpcast.plans.quotes import GRADE
from pumpcast.queries import common
from pumpcast.queries.common import RUN, SETTINGS, table
from pumpcast.sources import snapshots
from pumpcast.sources import splits as saved_splits
from pumpcast.sources.landing import Landing
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.registry import MODEL_KEYS, ModelRegistry


def _load_quotes_and_rates(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "oil_quotes"), table(spark, folder, "fx_rates")


def cached_table(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the feed, then return the cached snapshot without reloading the source."""
    snapshot = Workspace.scratch(spark).table("snapshots/feed")
    landing = Landing(spark, folder)
    snapshots.get_or_load_table(snapshot, lambda: columns.trim_strings(landing.feed()))
    return snapshots.get_or_load_table(snapshot, landing.feed)


def write_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the week-ahead train and test sets and return the saved rows."""
    splits_table = Workspace.scratch(spark).table(saved_splits.SPLITS_TABLE)
    splits_df = features.prepare_sets(
        common.market(spark, folder), SETTINGS.week_ahead()
    )
    return saved_splits.write_splits(splits_table, splits_df)


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved test set without loading the train set."""
    splits_table = common.create_workspace_with_splits(spark, folder).table(
        saved_splits.SPLITS_TABLE
    )
    return saved_splits.read_splits(splits_table, "test")


def register_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model per series, add it to the existing registry and return its assigned version."""
    registry = ModelRegistry(Workspace.scratch(spark))
    registry.adopt(table(spark, folder, "model_versions"))
    registered_df = registry.register(
        RUN, models.fit_models(common.sets(spark, folder), SETTINGS), SETTINGS
    )
    return registered_df.select(*MODEL_KEYS, "model_version", "n_obs")


def suffix_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add a ``_usd`` suffix to every crude quote column."""
    return columns.suffix_columns(table(spark, folder, "oil_quotes"), "_usd")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the feed's price columns to their fuel names."""
    column_mapping = {column: fuel for fuel, column in FUEL_COLUMNS.items()}
    return columns.rename_columns(table(spark, folder, "fuel_feed"), column_mapping)


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the crude quote columns used for forecasting."""
    return columns.select_columns(
        table(spark, folder, "oil_quotes"), [*GRADE, "date_text", "price"]
    )


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the feed columns that the petrol forecast doesn't use."""
    return columns.drop_columns(
        table(spark, folder, "fuel_feed"), FeedLayout().unused_columns
    )


def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Trim whitespace from the feed's date strings."""
    return columns.trim_strings(
        table(spark, folder, "fuel_feed").select(*SERIES, "id", "perioden")
    )


def translate_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the weekday and month names in the feed's date strings to English."""
    english_date = text.replace_tokens(col("perioden"), dates.WEEKDAYS | dates.MONTHS)
    return (
        Landing(spark, folder)
        .feed()
        .select(*SERIES, "id", english_date.alias("date_text"))
    )


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each crude quote's date string, returning null for invalid dates."""
    return quotes.with_price_date(
        table(spark, folder, "oil_quotes").select(*GRADE, "date_text")
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop converted quotes with a missing price, exchange rate or euro value."""
    return columns.drop_incomplete(
        quotes.convert_quotes(*_load_quotes_and_rates(spark, folder))
    )


def slice_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Filter petrol prices to the range from the first training date to the last published date."""
    prices_df = feed.normalize_feed(common.load_dated_feed(spark, folder))
    return columns.slice_dates(
        prices_df, SETTINGS.first_training_date, get_forecast_origin(SETTINGS)
    )


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the converted quotes by grade and date."""
    return columns.sort_by_date(
        quotes.convert_quotes(*_load_quotes_and_rates(spark, folder)), GRADE
    )


def stack_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Union the quote and exchange rate rows, labelled by ``kind``."""
    dfs_by_label = dict(zip(("quote", "rate"), _load_quotes_and_rates(spark, folder)))
    return columns.union_with_labels(dfs_by_label, "kind").select(
        "kind", *GRADE, "date_text", "price"
    )


def join_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Join each crude quote to every exchange rate with the same date string."""
    return quotes.join_rates(*_load_quotes_and_rates(spark, folder))


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Add the unrounded euro price to the joined quotes and exchange rates."""
    eur_price = numbers.convert_currency("oil_usd", "eur_usd")
    return join_rates(spark, folder).withColumn(COVARIATE, eur_price)


def round_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Round every served prediction to a tenth of a cent."""
    rounded = numbers.round_exact(numbers.finite("prediction"), models.PRICE_DIGITS)
    return table(spark, folder, "served_forecasts").select(
        "forecast_id", rounded.alias("rounded")
    )


def holdout_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default holdout boundaries as of each model version's registration date."""
    holdout = features.get_holdout_dates(SETTINGS, to_date("registered_at"))
    versions_df = table(spark, folder, "model_versions")
    return versions_df.withColumns(holdout._asdict()).select(
        "model_id", *holdout._fields
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published petrol prices in the train and test periods, labelled by split."""
    prices_df = common.load_published_prices(spark, folder)
    holdout = features.get_holdout_dates(SETTINGS)
    return splits.holdout_split(prices_df, SETTINGS.first_training_date, holdout)


def fill_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Add a row with a null price for every missing date between published petrol prices."""
    return calendar.fill_calendar(common.load_published_prices(spark, folder))


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Linearly interpolate each crude grade's daily euro price over weekends and other gaps."""
    daily_df = quotes.daily_maxima(
        quotes.convert_quotes_at_max(*_load_quotes_and_rates(spark, folder))
    )
    return calendar.interpolate_linear(daily_df, [COVARIATE], GRADE)


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each crude grade's interpolated daily price and its trailing seven-day mean."""
    daily_df = interpolate_linear(spark, folder).select(*GRADE, DAY, COVARIATE)
    return lags.rolling_mean(daily_df, [COVARIATE], SETTINGS.rolling_days, GRADE)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add the two- and three-week lags of each crude grade's rolling mean, and their difference."""
    horizon = SETTINGS.predict_days
    spacing = SETTINGS.short_lag_days
    return lags.add_lag_features(
        rolling_mean(spark, folder), [COVARIATE], horizon, spacing, GRADE
    )


def lag_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the week-over-week decrease in each crude grade's rolling mean."""
    smoothed = col("oil_smoothed")
    lagged = lag(smoothed, SETTINGS.short_lag_days).over(
        calendar.date_ordered_window(GRADE)
    )
    delta = lags.lag_delta(lagged, smoothed)
    return rolling_mean(spark, folder).select(*GRADE, DAY, delta.alias("oil_delta"))


def _compute_holdout_metric(
    spark: SparkSession, folder: str, metric: Column
) -> DataFrame:
    predictions_df = models.holdout_predictions(common.sets(spark, folder), SETTINGS)
    return predictions_df.groupBy(*SERIES).agg(metric)


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' mean absolute error on the holdout set."""
    return _compute_holdout_metric(spark, folder, metrics.mae().alias("mae"))


def metric_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' mean squared error on the holdout set."""
    return _compute_holdout_metric(spark, folder, metrics.mse().alias("mse"))


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' root mean squared error on the holdout set."""
    return _compute_holdout_metric(spark, folder, metrics.rmse().alias("rmse"))


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' R-squared on the holdout set."""
    return common.holdout_scores(spark, folder).select(*SERIES, "r2")


def backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the week-ahead model's out-of-fold predictions."""
    settings = SETTINGS.week_ahead()
    splits_df = features.prepare_sets(common.market(spark, folder), settings)
    predictions_df = models.backtest(splits_df, settings)
    return predictions_df.select(*SERIES, DAY, "fold", "n_fit", "prediction", "actual")


def cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the week-ahead model's error per fold and the mean across folds."""
    return models.stage_scores(models.fold_scores(backtest(spark, folder)))
