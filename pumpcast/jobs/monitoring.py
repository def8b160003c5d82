"""Job that writes the monitoring dashboard tables and one status row per series."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from pumpcast.config import SERIES, MonitorSettings, Settings
from pumpcast.files import materialize, materialize_with_count
from pumpcast.jobs.serving import serving_log_table
from pumpcast.plans import feed, monitoring, quality, served
from pumpcast.plans.daily import Market
from pumpcast.plans.features import build_features
from pumpcast.session import run_concurrently
from pumpcast.sources.landing import Landing
from pumpcast.sources.workspace import Workspace


def _build_series_status(series: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    join_keys = list(SERIES)
    latest_week = F.max(struct("week_start", "mae", "alert")).alias("week")
    return (
        series.join(tables["quality"], join_keys, "left")
        .join(tables["anomalies"].groupBy(*join_keys).count(), join_keys, "left")
        .join(
            tables["drift"].groupBy(*join_keys).agg(F.max("psi").alias("max_psi")),
            join_keys,
            "left",
        )
        .join(
            tables["performance"].groupBy(*join_keys).agg(latest_week),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys,
            "last_price_date",
            "is_stale",
            "coalesce(`count`, 0) AS n_anomalies",
            "max_psi",
            "week.week_start AS latest_week",
            "week.mae AS latest_mae",
            "is_stale OR coalesce(week.alert, false) AS alert",
        )
    )


def write_monitoring_report(
    workspace: Workspace,
    landing: Landing,
    settings: Settings,
    monitor_settings: MonitorSettings,
) -> DataFrame:
    """Overwrite the tables under ``monitoring/`` and return the status of every listed series.

    A series triggers an alert if its feed is stale or its latest weekly MAE exceeds the threshold.
    Performance covers both landed forecasts and those served from this workspace.
    """
    landing.verify(
        "fuel_series", "fuel_feed", "oil_quotes", "fx_rates", "served_forecasts"
    )
    series = landing.read("fuel_series")
    dated_feed, n_records = materialize_with_count(feed.with_dates(landing.feed()))
    prices = feed.select_fuel_prices(dated_feed)
    market = Market(
        series, prices, landing.read("oil_quotes"), landing.read("fx_rates")
    )
    # The quality check already counts every record, so reuse its counts as the profile group sizes.
    monthly_counts = materialize(
        quality.monthly_counts(dated_feed, n_records, monitor_settings)
    )
    sizes = monthly_counts.filter("month_start IS NOT NULL").selectExpr(
        *SERIES, "month_start", "n_rows AS `count`"
    )

    def compute_performance() -> DataFrame:
        forecasts = landing.read("served_forecasts")
        serving_log = serving_log_table(workspace)
        if serving_log.exists():
            forecasts = forecasts.union(serving_log.read().select(forecasts.columns))
        scored = served.with_actuals(forecasts, prices)
        return served.weekly_performance(scored, monitor_settings.max_weekly_mae).drop(
            "n_pending"
        )

    def write_table(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return workspace.table(f"monitoring/{name}").replace(build_df())

    builders = {
        "drift": lambda: monitoring.feature_drift(
            build_features(market, settings), monitor_settings
        ),
        "quality": lambda: quality.feed_quality(
            series, dated_feed, monitor_settings, monthly_counts
        ),
        "profiles": lambda: monitoring.price_profiles(prices, sizes),
        "anomalies": lambda: monitoring.price_anomalies(prices, monitor_settings),
        "performance": compute_performance,
    }
    tables = run_concurrently(
        workspace.spark, *[partial(write_table, *item) for item in builders.items()]
    )
    status = write_table(
        "status", lambda: _build_series_status(series, dict(zip(builders, tables)))
    )
    write_table("alerts", lambda: status.filter("alert"))
    return status
