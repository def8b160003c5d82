"""Queries that run a streaming job over all landed data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpcast.queries.common import MONITOR_SETTINGS, RUN, SETTINGS
from pumpcast.sources.landing import Landing
from pumpcast.sources.workspace import Workspace
from pumpcast.streaming.alerts import PerformanceAlerts, PriceJumpAlerts
from pumpcast.streaming.models import FeatureUpdates, Retraining
from pumpcast.streaming.prices import DailyMaxima, PageIngest, QuoteConversion


def stream_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of raw feed pages and return the current petrol prices."""
    return PageIngest(Workspace.scratch(spark), Landing(spark, folder)).catch_up()


def stream_daily_max(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stream of feed records into daily maximum prices per fuel."""
    return DailyMaxima(Workspace.scratch(spark), Landing(spark, folder)).catch_up()


def stream_convert_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert quotes to euros as quotes and exchange rates arrive on separate streams."""
    return QuoteConversion(Workspace.scratch(spark), Landing(spark, folder)).catch_up()


def stream_features(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the feature table from the feed and quote streams."""
    return FeatureUpdates(
        Workspace.scratch(spark), Landing(spark, folder), SETTINGS
    ).catch_up()


def retrain_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain and register models as feed records arrive, and return the latest per series."""
    return Retraining(
        Workspace.scratch(spark), Landing(spark, folder), SETTINGS, RUN
    ).catch_up()


def stream_performance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Update weekly forecast errors and alerts as forecasts and prices arrive."""
    workspace = Workspace.scratch(spark)
    landing = Landing(spark, folder)
    return PerformanceAlerts(
        workspace, landing, MONITOR_SETTINGS.max_weekly_mae
    ).catch_up()


def stream_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open alerts for sudden jumps between consecutive published prices."""
    return PriceJumpAlerts(Workspace.scratch(spark), Landing(spark, folder)).catch_up()
