"""Tracked training, experiment and study jobs that run on the saved splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string

from pumpcast.config import DAY, MEASURES, SERIES, TARGET, Run, Settings
from pumpcast.jobs.prepare import UNREADABLE_DATES, read_market
from pumpcast.operators.regression import ols_predict
from pumpcast.plans import models, studies
from pumpcast.plans.daily import Market, aggregate_daily_maxima
from pumpcast.plans.diagnostics import fit_summary
from pumpcast.plans.features import build_output_splits
from pumpcast.plans.forecasts import forecast_overlay
from pumpcast.session import shared, run_concurrently
from pumpcast.sources.inputs import Inputs
from pumpcast.sources.splits import (
    SPLITS_TABLE,
    read_splits_with_retry,
    read_settings_metadata,
    write_splits,
)
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.metric_log import MetricLog
from pumpcast.tracking.registry import ModelRegistry
from pumpcast.tracking.reports import publish_reports
from pumpcast.tracking.results import save_result
from pumpcast.tracking.runs import RunLog, build_series_outcomes


def train_and_score(
    workspace: Workspace,
    settings: Settings,
    run: Run,
    data_path: str = SPLITS_TABLE,
    series: DataFrame | None = None,
) -> DataFrame:
    """Run ``train_and_register`` on the saved splits. A relative ``data_path`` resolves against the workspace."""
    sets = read_splits_with_retry(workspace.table(data_path))
    return train_and_register(workspace, sets, settings, run, data_path, series)


def check_data_sufficiency(
    sets: DataFrame,
    settings: Settings,
    series: DataFrame | None = None,
    needs_test: bool = True,
) -> DataFrame:
    """Return each of ``series`` (default: all in ``sets``) with an ``error_text`` if it has insufficient data."""
    is_complete = " AND ".join(
        f"NOT isnan({name}) AND {name} IS NOT NULL" for name in settings.features
    )
    count_exprs = [
        expr(f"count_if(split = '{split}' AND {is_complete}) AS n_{split}")
        for split in ("train", "test")
    ]
    row_counts = sets.groupBy(*SERIES).agg(*count_exprs)
    if series is not None:
        row_counts = series.join(row_counts, list(SERIES), "left")
    error = f"""CASE WHEN n_train IS NULL THEN 'no day has both a pump and a crude price'
                     WHEN n_train < {settings.min_fit_rows} THEN 'too few complete train rows'
                     WHEN n_test = 0 AND {needs_test} THEN 'no complete test row' END"""
    return row_counts.selectExpr(*SERIES, f"{error} AS error_text")


def train_and_register(
    workspace: Workspace,
    sets: DataFrame,
    settings: Settings,
    run: Run,
    data_path: str,
    series: DataFrame | None = None,
) -> DataFrame:
    """Fit and register one model per series, then log, report and return the holdout scores.

    Scores always come from the registered models, even when a run is resumed. A run is recorded for
    each of the ``series``; a series that can't be scored is marked as failed and registers no model.
    """
    run, settings, run_log = (
        run.of_job("train"),
        read_settings_metadata(sets, settings),
        RunLog(workspace),
    )
    testable_series = (
        models.filter_complete_rows(sets, settings, "test").select(*SERIES).distinct()
    )
    fitted_models = models.fit_saved_splits(sets, settings).join(
        testable_series, list(SERIES)
    )
    registered_models = ModelRegistry(workspace).register(run, fitted_models, settings)
    scores = models.holdout_scores(
        models.predict_test(sets, registered_models, settings)
    )
    scores = save_result(workspace, run, "scores", scores)
    run_concurrently(
        workspace.spark,
        lambda: MetricLog(workspace).record(run, scores),
        lambda: publish_reports(workspace, scores, run, data_path),
        lambda: run_log.record(
            run, settings, data_path, check_data_sufficiency(sets, settings, series)
        ),
    )
    return scores


def experiment_run(
    workspace: Workspace, settings: Settings, run: Run, data_path: str = SPLITS_TABLE
) -> DataFrame:
    """Cross-validate and score the holdout, save every fitted model and return the scores per stage."""
    sets = read_splits_with_retry(workspace.table(data_path))
    run, settings, run_log = (
        run.of_job("experiment"),
        read_settings_metadata(sets, settings),
        RunLog(workspace),
    )
    sets_by_series = models.by_series(sets)
    fitted_models = fit_summary(
        models.fit_fold_models(sets_by_series, settings),
        "fold",
        "features",
        "coefficients",
    )
    fitted_models = save_result(workspace, run, "fits", fitted_models)

    def score_models() -> DataFrame:
        fold_rows = models.with_folds(sets_by_series, settings)
        # Compare by subtraction: an equality would become a second join key and trigger another shuffle.
        raw_predictions = ols_predict(
            fold_rows, fitted_models, settings.features, model_columns=["n_obs"]
        )
        raw_predictions = raw_predictions.filter("n_fit - n_obs = 0")
        predictions = models.round_validation_predictions(raw_predictions).selectExpr(
            *SERIES, DAY, "fold", "n_fit", "prediction", f"{TARGET} AS actual"
        )
        predictions = save_result(workspace, run, "predictions", predictions)
        stage_scores = models.stage_scores(models.fold_scores(predictions))
        stage_scores = save_result(workspace, run, "stage_scores", stage_scores)
        MetricLog(workspace).record(
            run, stage_scores, {"rmse": "rmse"}, variant=col("stage")
        )
        return stage_scores

    def register_models() -> DataFrame:
        return ModelRegistry(workspace).register(
            run, fitted_models.filter("fold IS NULL"), settings
        )

    stage_scores, _ = run_concurrently(workspace.spark, score_models, register_models)
    run_log.record(
        run,
        settings,
        data_path,
        check_data_sufficiency(sets, settings, needs_test=False),
    )
    return stage_scores


def week_ahead_study(
    workspace: Workspace, inputs: Inputs, settings: Settings, *, use_cache: bool = True
) -> DataFrame:
    """Prepare week-ahead splits, run a backtest, score the holdout and save the chart data.

    Returns the cross-validation and test RMSE of every series with enough history to backtest.
    """
    settings = settings.week_ahead()
    spark, (market, invalid) = workspace.spark, read_market(
        workspace, inputs, use_cache
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return workspace.table(f"study/{name}").replace(df)

    with shared(
        aggregate_daily_maxima(market).select(*SERIES, DAY, *MEASURES)
    ) as daily_prices:
        sets, _ = run_concurrently(
            spark,
            lambda: write_splits(
                workspace.table("study/splits"),
                build_output_splits(daily_prices, settings),
            ),
            lambda: workspace.quarantine(UNREADABLE_DATES).replace(invalid),
        )
        predictions = write_table(
            "predictions", models.predict_backtest(sets, settings)
        )
        fold_scores, _ = run_concurrently(
            spark,
            lambda: write_table(
                "fold_scores", models.fold_scores(predictions, [*SERIES, "n_train"])
            ),
            lambda: write_table(
                "chart",
                forecast_overlay(daily_prices, market.series, predictions, settings),
            ),
        )
    return fold_scores.groupBy(*SERIES, "n_train").agg(
        expr("sum(if(fold IS NULL, n_scored, 0)) AS n_test"),
        expr("avg(rmse) FILTER (WHERE fold IS NOT NULL) AS cv_rmse"),
        expr("max(rmse) FILTER (WHERE fold IS NULL) AS test_rmse"),
    )


def tune_windows(
    workspace: Workspace, market: Market, settings: Settings, run: Run
) -> DataFrame:
    """Search over rolling window sizes and lag spacings, logging each combination's score to the run."""
    run = run.of_job("tune")
    run_log = RunLog(workspace)
    scores = studies.tune_windows(aggregate_daily_maxima(market), settings)
    scores = save_result(workspace, run, "window_search", scores)
    variant = format_string(
        "rolling_days=%d,short_lag_days=%d", "rolling_days", "short_lag_days"
    )
    MetricLog(workspace).record(run, scores, {"cv_rmse": "cv-rmse"}, variant)
    outcomes = build_series_outcomes(
        scores, market.series, "too few rows to cross-validate"
    )
    run_log.record(run, settings, None, outcomes)
    return scores
