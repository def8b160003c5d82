"""Queries for each data preparation stage, from dated prices to train and test sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpcast.config import ALL_FEATURES, DAY, MEASURES, SERIES, SPLIT_COLUMNS, TARGET
from pumpcast.files import materialize
from pumpcast.jobs import prepare
from pumpcast.operators import splits
from pumpcast.operators.calendar import fill_calendar
from pumpcast.operators.columns import union_with_labels
from pumpcast.operators.lags import rolling_mean
from pumpcast.plans import features, provenance
from pumpcast.plans.daily import (
    DAILY_MEASURES,
    filter_listed_series,
    aggregate_daily_maxima,
    parsed_once,
)
from pumpcast.plans.models import filter_complete_rows
from pumpcast.queries import common
from pumpcast.queries.common import SETTINGS
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.landing import Landing
from pumpcast.sources.splits import SPLITS_TABLE, read_splits, write_splits
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking import audits

LAST_REFRESH = date(2023, 9, 1)


def align_series(spark: SparkSession, folder: str) -> DataFrame:
    """Align each series' petrol prices with its crude grade's converted quotes by date."""
    return prepare.export_aligned(
        Workspace.scratch(spark), common.market(spark, folder)
    )


def resample_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to exactly one row per series and calendar day, using each measure's daily maximum."""
    market = common.market(spark, folder)
    return fill_calendar(
        filter_listed_series(aggregate_daily_maxima(market), market.series)
    )


def interpolate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate gaps in the daily series, starting from the first day that has every measure."""
    daily_df = features.interpolate_days(
        common.load_observed_days(spark, folder), DAILY_MEASURES
    )
    return daily_df.select(*SERIES, DAY, *DAILY_MEASURES, "oil_imputed", "eu95_imputed")


def smooth_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily crude and petrol prices with their trailing seven-day means."""
    daily_df = features.interpolate_days(
        common.load_observed_days(spark, folder)
    ).select(*SERIES, DAY, *MEASURES)
    return rolling_mean(daily_df, MEASURES, SETTINGS.rolling_days)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table over the full history."""
    return features.build_features(common.market(spark, folder), SETTINGS)


def refresh_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature rows inserted or updated by data that landed since the last refresh."""
    workspace = Workspace.scratch(spark)
    market = common.market(spark, folder)
    with parsed_once(market) as market:
        prepare.store_features(workspace, market.known_before(LAST_REFRESH), SETTINGS)
        changes_df = prepare.refresh_features(
            workspace, market, SETTINGS, since=LAST_REFRESH
        )
    return changes_df.select(*SERIES, DAY, "outcome", *ALL_FEATURES, TARGET)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preparation job and return the train and test sets it writes."""
    input_paths = Inputs.landed(Landing(spark, folder))
    return prepare.prepare_dataset(Workspace.scratch(spark), input_paths, SETTINGS)


def reload_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the week-ahead splits with the default ones, then read back their labelled targets."""
    splits_table = Workspace.scratch(spark).table(SPLITS_TABLE)
    observed_df = materialize(
        common.load_observed_days(spark, folder).select(*SERIES, DAY, *MEASURES)
    )
    for settings in (SETTINGS.week_ahead(), SETTINGS):
        write_splits(
            splits_table,
            features.build_splits(observed_df, settings).select(*SPLIT_COLUMNS),
        )
    dfs_by_label = {
        f"y_{split}": read_splits(splits_table, split) for split in ("train", "test")
    }
    return union_with_labels(dfs_by_label, "label").select(
        *SERIES, DAY, "label", TARGET
    )


def holdout_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train, embargo and test boundaries of every past training run."""
    return audits.holdout_windows(
        common.table(spark, folder, "training_runs"), SETTINGS
    )


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training day's role in each of the five expanding-window folds."""
    complete_df = filter_complete_rows(common.sets(spark, folder), SETTINGS)
    folds_df = splits.time_series_folds(
        complete_df, SETTINGS.n_folds, SETTINGS.fold_gap
    )
    return folds_df.select(*SERIES, "fold", DAY, "fold_role")


def trace_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every train and test target back to its source feed records."""
    market = common.market(spark, folder)
    return provenance.trace_target_lineage(
        features.prepare_sets(market, SETTINGS), market.prices
    )
