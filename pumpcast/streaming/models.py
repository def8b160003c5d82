"""Streaming jobs that update features and models as new prices arrive.

A new price changes earlier interpolated days and later lag features, so the outputs cannot be
append-only. Each micro-batch is added to a history table, from which affected series are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pumpcast.config import ALL_FEATURES, SERIES, TARGET, Run, Settings
from pumpcast.jobs.prepare import feature_table
from pumpcast.operators.joins import KeySet
from pumpcast.plans.daily import Market
from pumpcast.plans.diagnostics import explode_coefficients
from pumpcast.plans.features import build_features, prepare_sets
from pumpcast.plans.models import fit_models
from pumpcast.plans.quotes import GRADE
from pumpcast.plans.updates import find_affected_series, changed_rows
from pumpcast.session import run_concurrently
from pumpcast.sources.landing import Landing
from pumpcast.sources.quarantine import reject_invalid_dates, filter_rejected
from pumpcast.sources.workspace import Workspace
from pumpcast.streaming.base import HistoryBatch, StreamJob
from pumpcast.streaming.prices import (
    QUOTE_LINE,
    SERIES_DAY,
    TARGET_RECORD,
    compute_batch_task_count,
    parse_record_dates,
    build_double_columns_ddl,
    aggregate_daily_target,
)
from pumpcast.tracking.registry import ModelRegistry, get_latest_versions
from pumpcast.tracking.runs import RunLog, build_series_outcomes


class FeatureUpdates(StreamJob):
    """Update the feature table from streamed feed records and quotes; series and rates are static."""

    name = "feature_updates"
    sources = {"fuel_feed": TARGET_RECORD, "oil_quotes": QUOTE_LINE}
    at_rest = ("fuel_series", "fx_rates")

    def __init__(self, workspace: Workspace, landing: Landing, settings: Settings):
        super().__init__(workspace, landing)
        self.settings = settings
        self.features = feature_table(self.workspace, self.buckets_of(*SERIES))

    def process(self, token: str, records: DataFrame, quote_lines: DataFrame) -> None:
        tasks = compute_batch_task_count(records)
        prices, quotes = self.remember(
            token,
            prices=HistoryBatch(
                aggregate_daily_target(parse_record_dates(records), tasks),
                self.buckets_of(*SERIES),
                tasks,
            ),
            quotes=(quote_lines, self.buckets_of(*GRADE)),
        )
        series, rates = map(self.landing.read, self.at_rest)
        if not self.features.exists():
            market = Market(series, prices.table.read(), quotes.table.read(), rates)
            self.features.upsert(build_features(market, self.settings), token)
            return
        affected_keys = find_affected_series(
            Market(series, prices.new, quotes.new, rates.limit(0)), quotes.new
        )
        series = affected_keys.pick(series)
        market = Market(
            series,
            prices.table.read(affected_keys),
            quotes.table.read(KeySet(series, GRADE)),
            rates,
        )
        recomputed = build_features(market, self.settings)
        changes = changed_rows(
            self.features.read(affected_keys),
            recomputed,
            self.features.keys,
            tolerance=0.0,
        )
        self.features.upsert(changes.drop("outcome"), token)

    def result(self) -> DataFrame:
        return self.features.read_or_empty(
            f"{SERIES_DAY}, {build_double_columns_ddl([*ALL_FEATURES, TARGET])}"
        )


class Retraining(StreamJob):
    """Log a run and register a new model version for each series affected by a batch of feed records."""

    name = "retraining"
    sources = {"fuel_feed": (*TARGET_RECORD, "id", "landed_at")}
    at_rest = ("fuel_series", "oil_quotes", "fx_rates")

    def __init__(
        self, workspace: Workspace, landing: Landing, settings: Settings, run: Run
    ):
        super().__init__(workspace, landing)
        self.settings = settings
        self.run = run
        self.registry = ModelRegistry(workspace)
        self._tracked_in = workspace

    def process(self, token: str, records: DataFrame) -> None:
        stored_records = self.workspace.table("records").append(
            reject_invalid_dates(parse_record_dates(records)), token
        )
        run_concurrently(
            self.spark,
            lambda: self._refit(stored_records, token),
            lambda: self.workspace.quarantine("fuel_feed").append(
                filter_rejected(stored_records), token
            ),
        )

    def result(self) -> DataFrame:
        versions = self.registry.versions()
        matching_versions = versions.filter(
            versions["model_name"] == self.run.model_name
        )
        return explode_coefficients(
            get_latest_versions(matching_versions), "n_obs", "model_version"
        )

    def _refit(self, records: DataFrame, token: str) -> None:
        """Retrain only the affected series, reading their daily maxima rather than the archived raw records."""
        run_log = RunLog(self._tracked_in)
        tasks = compute_batch_task_count(records)
        daily_maxima = HistoryBatch(
            aggregate_daily_target(records, tasks), self.buckets_of(*SERIES), tasks
        )
        (daily_prices,) = self.remember(token, days=daily_maxima)
        series, quotes, rates = map(self.landing.read, self.at_rest)
        affected_keys = KeySet(daily_prices.new, SERIES)
        series = affected_keys.pick(series)
        market = Market(
            series,
            daily_prices.table.read(affected_keys),
            KeySet(series, GRADE).pick(quotes),
            rates,
        )
        models = fit_models(prepare_sets(market, self.settings), self.settings)
        # The key depends only on the batch, so registration stays idempotent after a restart under another run.
        batch_run = Run(
            f"{self.name}-{token}", self.run.started_at, model_name=self.run.model_name
        )
        registered = self.registry.register(batch_run, models, self.settings)
        outcomes = build_series_outcomes(
            registered, series, "too few complete train rows"
        )
        run_log.record(batch_run, self.settings, daily_prices.table.path, outcomes)
