"""Weekly cycle: retrain, deploy improved models, serve forecasts, then record their lineage and errors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from pumpcast.config import DAY, MEASURES, SERIES, Run, Settings
from pumpcast.jobs.serving import deploy_if_better, serve_forecasts, serving_log_table
from pumpcast.jobs.training import train_and_register
from pumpcast.plans.daily import Market, aggregate_daily_maxima
from pumpcast.plans.features import build_output_splits
from pumpcast.plans.served import weekly_performance, with_actuals
from pumpcast.session import shared, run_concurrently
from pumpcast.sources.splits import write_splits
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.audits import forecast_lineage
from pumpcast.tracking.registry import ModelRegistry
from pumpcast.tracking.runs import RunLog


def evaluate_served_forecasts(
    workspace: Workspace, prices: DataFrame, max_weekly_mae: float
) -> None:
    """Recompute and overwrite the lineage, weekly errors and alerts for all logged forecasts."""
    served_forecasts = serving_log_table(workspace).read()

    def write_lineage() -> None:
        lineage = forecast_lineage(
            served_forecasts,
            ModelRegistry(workspace).versions(),
            RunLog(workspace).runs(),
        )
        workspace.table("monitoring/served_lineage").replace(lineage)

    def write_performance() -> None:
        weekly_metrics = weekly_performance(
            with_actuals(served_forecasts, prices, "left"), max_weekly_mae
        )
        workspace.table("monitoring/served_performance").replace(weekly_metrics)

    run_concurrently(workspace.spark, write_lineage, write_performance)


def weekly_cycle(
    workspace: Workspace,
    market: Market,
    settings: Settings,
    run: Run,
    max_weekly_mae: float = 0.05,
) -> DataFrame:
    """Run one weekly cycle on rows ingested before ``settings.as_of`` and return the served forecasts.

    Each week's splits are stored under a separate path, so a forecast's lineage points to the exact
    data its model was trained on. The as-of date is used as the run key, so rerunning a week is
    idempotent.
    """
    run = replace(run, key=settings.as_of.isoformat()).of_job("weekly-cycle")
    snapshot = market.known_before(settings.as_of)
    data_path = f"prepared/weekly/{run.token}"
    with shared(
        aggregate_daily_maxima(snapshot).select(*SERIES, DAY, *MEASURES)
    ) as daily_prices:
        splits = write_splits(
            workspace.table(data_path),
            build_output_splits(daily_prices, settings),
            run.token,
        )
        train_and_register(workspace, splits, settings, run, data_path, snapshot.series)
        deploy_if_better(workspace, splits, settings, run)
        served_forecasts = serve_forecasts(workspace, daily_prices, settings, run)
        evaluate_served_forecasts(workspace, daily_prices, max_weekly_mae)
    return served_forecasts
