"""Queries that monitor data quality, drift and served forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpcast.config import SERIES
from pumpcast.jobs import monitoring as monitoring_job
from pumpcast.plans import features, monitoring, quality, served
from pumpcast.queries import common
from pumpcast.queries.common import MONITOR_SETTINGS, SETTINGS, table
from pumpcast.sources.landing import Landing
from pumpcast.sources.workspace import Workspace

CURRENT_FORECASTS_FROM = date(2023, 8, 21)


def _load_scored_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    forecasts = table(spark, folder, "served_forecasts")
    return served.with_actuals(forecasts, common.load_fuel_prices(spark, folder))


def monitoring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard tables and summarize them as one status row per series."""
    workspace = Workspace.scratch(spark)
    landing = Landing(spark, folder)
    return monitoring_job.write_monitoring_report(
        workspace, landing, SETTINGS, MONITOR_SETTINGS
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics of the raw prices per series, month and fuel."""
    series_counts = table(spark, folder, "fuel_feed").groupBy(*SERIES).count()
    return monitoring.price_profiles(
        common.load_fuel_prices(spark, folder), series_counts
    )


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return reported prices more than three standard deviations from their series' baseline mean."""
    return monitoring.price_anomalies(
        common.load_fuel_prices(spark, folder), MONITOR_SETTINGS
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population stability index of each feature and the target against the baseline year."""
    features_df = features.build_features(common.market(spark, folder), SETTINGS)
    return monitoring.feature_drift(features_df, MONITOR_SETTINGS)


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift between earlier and recent predictions."""
    forecasts = table(spark, folder, "served_forecasts")
    series = table(spark, folder, "fuel_series")
    return served.prediction_drift(forecasts, series, CURRENT_FORECASTS_FROM)


def monitor_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly MAE and bias of each series' served forecasts, with an alert flag."""
    scored_forecasts = _load_scored_forecasts(spark, folder)
    return served.weekly_performance(
        scored_forecasts, MONITOR_SETTINGS.max_weekly_mae
    ).drop("n_pending")


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate served forecasts against published prices, per series and model."""
    forecasts = table(spark, folder, "served_forecasts")
    model_versions = table(spark, folder, "model_versions")
    return served.forecast_accuracy(
        forecasts, common.load_fuel_prices(spark, folder), model_versions
    )


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no petrol price, which interpolation would otherwise mask."""
    return quality.find_feed_gaps(common.load_published_prices(spark, folder))


def feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, unparseable, late and conflicting records per series, and flag stale series."""
    series = table(spark, folder, "fuel_series")
    return quality.feed_quality(
        series, common.load_dated_feed(spark, folder), MONITOR_SETTINGS
    )


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly mean petrol and crude prices, per area and overall."""
    daily_prices = features.interpolate_days(common.load_observed_days(spark, folder))
    return monitoring.price_trends(daily_prices, table(spark, folder, "fuel_series"))


def approx_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts and quantiles of all raw prices, per month and overall."""
    return monitoring.approx_profile(common.load_fuel_prices(spark, folder))


def approx_publication_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize price publication delay per month, with approximate quantiles."""
    return monitoring.publication_delay(common.load_fuel_prices(spark, folder))


def approx_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the error distribution of served forecasts by lead time."""
    return served.error_by_lead(_load_scored_forecasts(spark, folder))
