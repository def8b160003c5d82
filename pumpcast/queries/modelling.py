"""Queries for model training, prediction and comparison."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpcast.config import DAY, SERIES, TARGET
from pumpcast.files import materialize
from pumpcast.jobs import challenger, downloads, serving, training
from pumpcast.operators.robust import huber_fit
from pumpcast.plans import diagnostics, features, forecasts, models, rivals, studies
from pumpcast.plans.daily import aggregate_daily_maxima
from pumpcast.queries import common
from pumpcast.queries.common import RUN, SETTINGS
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.landing import Landing
from pumpcast.sources.workspace import Workspace

NEXT_REFRESH = date(2023, 10, 4)
HUBER_THRESHOLD = 0.05


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train on lagged prices and score each series on its two-week holdout, as a tracked run."""
    return training.train_and_score(
        common.create_workspace_with_splits(spark, folder), SETTINGS, RUN
    )


def experiment_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' holdout, per-fold and mean cross-validation errors."""
    return training.experiment_run(
        common.create_workspace_with_splits(spark, folder), SETTINGS, RUN
    )


def week_ahead_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' cross-validation and test errors for a one-week forecast horizon."""
    inputs = Inputs.landed(Landing(spark, folder))
    return training.week_ahead_study(Workspace.scratch(spark), inputs, SETTINGS)


def downloads_to_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout scores end to end from the raw CSV and JSON downloads."""
    landing = Landing(spark, folder)
    series = landing.read("fuel_series")
    rates = landing.read("fx_rates")
    return downloads.downloads_to_scores(
        Workspace.scratch(spark),
        series,
        landing.pages(),
        landing.files(),
        rates,
        SETTINGS,
        RUN,
    )


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new downloads into the stored prices and compute holdout scores as of two weeks later."""
    landing = Landing(spark, folder)
    return downloads.weekly_refresh(
        Workspace.scratch(spark),
        common.market(spark, folder),
        landing.pages(),
        landing.files(),
        replace(SETTINGS, as_of=NEXT_REFRESH),
        RUN,
    )


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum-norm OLS coefficient for each series and feature."""
    fitted_models = models.fit_models(common.sets(spark, folder), SETTINGS)
    return diagnostics.explode_coefficients(fitted_models, "n_obs", "matrix_rank")


def ols_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions and residuals for each series' two-week holdout."""
    predictions = models.holdout_predictions(common.sets(spark, folder), SETTINGS)
    return predictions.selectExpr(
        *SERIES, DAY, "prediction", "actual", "actual - prediction AS residual"
    )


def ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return in-sample diagnostics for each series' model."""
    return diagnostics.fit_summary(
        models.fit_models(common.sets(spark, folder), SETTINGS)
    )


def coefficient_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard error and t-statistic of each coefficient."""
    return diagnostics.coefficient_errors(
        models.fit_models(common.sets(spark, folder), SETTINGS)
    )


def backtest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions from a five-fold expanding-window backtest of each series."""
    predictions = models.backtest(common.sets(spark, folder), SETTINGS)
    return predictions.select(*SERIES, DAY, "fold", "n_fit", "prediction", "actual")


def coefficient_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each series' coefficients vary across folds."""
    fold_models = models.fit_fold_models(common.sets(spark, folder), SETTINGS)
    return diagnostics.coefficient_stability(fold_models)


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contribution of each feature to each holdout prediction."""
    splits = common.sets(spark, folder)
    test_df = models.filter_complete_rows(splits, SETTINGS, "test")
    fitted_models = models.fit_models(splits, SETTINGS)
    return diagnostics.explain_predictions(test_df, fitted_models, SETTINGS)


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout predictions with intervals covering 90% of each series' backtest errors."""
    predictions = models.predict_backtest(common.sets(spark, folder), SETTINGS)
    return diagnostics.forecast_intervals(predictions)


def imputed_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each holdout score depends on interpolated labels."""
    splits = features.build_splits(common.load_observed_days(spark, folder), SETTINGS)
    return diagnostics.imputed_label_audit(splits, SETTINGS)


def forecast_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily chart data: published prices, week-ahead predictions and the crude price."""
    market = common.market(spark, folder)
    settings = SETTINGS.week_ahead()
    observed = aggregate_daily_maxima(market)
    predictions = models.predict_backtest(
        features.build_output_splits(observed, settings), settings
    )
    return forecasts.forecast_overlay(observed, market.series, predictions, settings)


def forecast_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the two weeks after the last published Sunday."""
    market = common.market(spark, folder)
    return serving.publish_forecasts(Workspace.scratch(spark), market, SETTINGS)


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast eight weeks ahead recursively, using earlier predictions as lag features."""
    return forecasts.recursive_forecast(
        common.load_observed_days(spark, folder), SETTINGS
    )


def oil_lead_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-correlate crude and petrol price changes to estimate how many days crude leads by."""
    return studies.compute_oil_lead_correlation(
        features.interpolate_days(common.load_observed_days(spark, folder))
    )


def walk_forward_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score eight weekly walk-forward runs, each using only the data available at the time."""
    return studies.walk_forward_scores(common.market(spark, folder), SETTINGS, weeks=8)


def tune_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validation error for nine combinations of smoothing window and lag spacing."""
    market = common.market(spark, folder)
    return training.tune_windows(Workspace.scratch(spark), market, SETTINGS, RUN)


def compare_feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the holdout errors of four feature sets and a persistence baseline."""
    return studies.compare_feature_sets(
        common.load_observed_days(spark, folder), SETTINGS
    )


def score_all_fuels(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout scores with petrol, diesel and LPG each as the target."""
    return studies.score_all_fuels(common.market(spark, folder), SETTINGS)


def pooled_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the holdout errors of each series' own model and its crude grade's pooled model."""
    splits = materialize(common.sets(spark, folder))
    return studies.pooled_model(
        splits, common.table(spark, folder, "fuel_series"), SETTINGS
    )


def robust_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each series with Huber loss to limit the influence of data entry errors."""
    train_df = common.sets(spark, folder).filter("split = 'train'")
    return huber_fit(
        train_df,
        SETTINGS.features,
        TARGET,
        HUBER_THRESHOLD,
        min_rows=SETTINGS.min_fit_rows,
    ).drop("features")


def nonlinear_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions from one random forest trained on all series, alongside a naive baseline."""
    return challenger.nonlinear_challenger(
        common.create_workspace_with_splits(spark, folder), RUN
    )


def auto_arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' auto-ARIMA holdout forecast alongside the linear model's forecast."""
    return rivals.forecast_arima_holdout(
        common.load_observed_days(spark, folder), SETTINGS
    )
