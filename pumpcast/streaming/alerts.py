"""Streaming jobs that raise alerts and retract them when late-arriving prices invalidate them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pumpcast.config import DAY, SERIES
from pumpcast.files import materialize
from pumpcast.functions.dates import week_start
from pumpcast.operators.joins import KeySet
from pumpcast.plans.feed import aggregate_published_prices
from pumpcast.plans.quality import price_jumps
from pumpcast.plans.served import WEEK_KEYS, weekly_performance, with_actuals
from pumpcast.sources.landing import Landing
from pumpcast.sources.table import partition_by_quarter
from pumpcast.sources.workspace import Workspace
from pumpcast.streaming.base import HistoryBatch, StreamJob
from pumpcast.streaming.prices import (
    SERIES_DAY,
    TARGET_RECORD,
    compute_batch_task_count,
    parse_record_dates,
    aggregate_daily_target,
)


class PriceJumpAlerts(StreamJob):
    """Flags dates on which a series' price jumped relative to its previous published price."""

    name = "price_jumps"
    sources = {"fuel_feed": TARGET_RECORD}

    def __init__(
        self, workspace: Workspace, landing: Landing, max_change: float = 0.05
    ):
        super().__init__(workspace, landing)
        self.max_change = max_change
        self.alerts = self.workspace.keyed_table(
            "alerts", [*SERIES, DAY], self.buckets_of(*SERIES)
        )

    def process(self, token: str, records: DataFrame) -> None:
        num_tasks = compute_batch_task_count(records)
        daily_prices = aggregate_daily_target(parse_record_dates(records), num_tasks)
        (prices,) = self.remember(
            token,
            prices=HistoryBatch(daily_prices, self.buckets_of(*SERIES), num_tasks),
        )
        if not self.alerts.exists():
            self.alerts.upsert(self._jumps(prices.table.read()), token)
            return
        affected_series = KeySet(prices.new, SERIES)
        jumps = materialize(self._jumps(prices.table.read(affected_series)))
        open_alerts = self.alerts.read(matching=affected_series)
        retracted_alerts = open_alerts.join(jumps, self.alerts.keys, "anti")
        self.alerts.upsert(jumps.subtract(open_alerts), token, delete=retracted_alerts)

    def result(self) -> DataFrame:
        schema = f"{SERIES_DAY}, eu95 double, previous_date date, previous_eu95 double"
        return self.alerts.read_or_empty(schema)

    def _jumps(self, prices: DataFrame) -> DataFrame:
        return price_jumps(aggregate_published_prices(prices), self.max_change)


class PerformanceAlerts(StreamJob):
    """Tracks weekly errors of served forecasts, recomputing a week when a forecast or price arrives for it."""

    name = "performance"
    sources = {
        "served_forecasts": ("forecast_id", *SERIES, "target_date", "prediction"),
        "fuel_feed": TARGET_RECORD,
    }

    def __init__(
        self, workspace: Workspace, landing: Landing, max_weekly_mae: float = 0.05
    ):
        super().__init__(workspace, landing)
        self.max_weekly_mae = max_weekly_mae
        self.weeks = self.workspace.keyed_table(
            "weeks", WEEK_KEYS, partition_by_quarter("week_start")
        )

    def process(
        self, token: str, served_forecasts: DataFrame, records: DataFrame
    ) -> None:
        daily_prices = aggregate_daily_target(
            parse_record_dates(records), compute_batch_task_count(records)
        )
        partitioning = self.weeks.partitioning
        forecasts, prices = self.remember(
            token,
            forecasts=(
                served_forecasts.withColumn("week_start", week_start("target_date")),
                partitioning,
            ),
            prices=(
                daily_prices.withColumn("week_start", week_start(DAY)),
                partitioning,
            ),
        )
        batch_keys = forecasts.new.select(*WEEK_KEYS).union(
            prices.new.select(*WEEK_KEYS)
        )
        affected_weeks = KeySet(batch_keys, WEEK_KEYS) if self.weeks.exists() else None
        scored_df = with_actuals(
            forecasts.table.read(affected_weeks),
            prices.table.read(affected_weeks),
            "left",
        )
        self.weeks.upsert(weekly_performance(scored_df, self.max_weekly_mae), token)

    def result(self) -> DataFrame:
        counts_schema = (
            "series_id bigint, week_start date, n_scored bigint, n_pending bigint"
        )
        return self.weeks.read_or_empty(
            f"{counts_schema}, mae double, bias double, alert boolean"
        )
