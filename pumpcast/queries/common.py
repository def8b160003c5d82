"""Shared configuration and input loaders for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pumpcast.config import MonitorSettings, Run, Settings
from pumpcast.plans import feed, models
from pumpcast.plans.daily import Market, aggregate_daily_maxima
from pumpcast.plans.features import prepare_sets
from pumpcast.sources.landing import Landing
from pumpcast.sources.splits import SPLITS_TABLE, write_splits
from pumpcast.sources.workspace import Workspace

AS_OF = date(2023, 9, 20)
SETTINGS = Settings(AS_OF)
RUN = Run("new", started_at=datetime(2023, 9, 20, 6, 30))
MONITOR_SETTINGS = MonitorSettings(
    AS_OF,
    baseline_start=date(2022, 1, 1),
    anomaly_baseline_end=date(2023, 8, 20),
    drift_baseline_end=date(2022, 12, 31),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Landing(spark, folder).read(name)


def load_dated_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.with_dates(Landing(spark, folder).feed())


def load_fuel_prices(spark: SparkSession, folder: str) -> DataFrame:
    return feed.select_fuel_prices(load_dated_feed(spark, folder))


def load_published_prices(spark: SparkSession, folder: str) -> DataFrame:
    return feed.aggregate_published_prices(load_fuel_prices(spark, folder))


def market(spark: SparkSession, folder: str) -> Market:
    return Market.landed(Landing(spark, folder))


def load_observed_days(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate_daily_maxima(market(spark, folder))


def sets(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_sets(market(spark, folder), SETTINGS)


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.holdout_scores(
        models.holdout_predictions(sets(spark, folder), SETTINGS)
    )


def create_workspace_with_splits(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace and write the train and test splits to it."""
    workspace = Workspace.scratch(spark)
    write_splits(workspace.table(SPLITS_TABLE), sets(spark, folder))
    return workspace
