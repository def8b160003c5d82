"""Queries for training runs, metrics and model versions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, broadcast, col, lit, zeroifnull

from pumpcast.config import DAY, SERIES, TARGET, MetricNames
from pumpcast.files import materialize
from pumpcast.jobs import cycle, prepare, serving, training
from pumpcast.plans import models
from pumpcast.plans.features import build_features
from pumpcast.plans.feed import aggregate_published_prices
from pumpcast.queries import common
from pumpcast.queries.common import RUN, SETTINGS, table
from pumpcast.session import run_concurrently
from pumpcast.sources.landing import Landing
from pumpcast.sources.splits import SPLITS_TABLE
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking import audits
from pumpcast.tracking.metric_log import MetricLog
from pumpcast.tracking.registry import (
    MODEL_KEYS,
    ModelRegistry,
    defect,
    get_latest_versions,
)
from pumpcast.tracking.reports import publish_reports
from pumpcast.tracking.runs import RunLog


def _read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return list(map(Landing(spark, folder).read, names))


def log_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Log a new run's scores twice to simulate a retry, then return the metric log."""
    metric_log = MetricLog(Workspace.scratch(spark))
    scores_df, _ = run_concurrently(
        spark,
        lambda: common.holdout_scores(spark, folder),
        lambda: metric_log.adopt(
            *_read_tables(spark, folder, "training_runs", "run_metrics")
        ),
    )
    metric_log.record(RUN, scores_df)
    metric_log.record(RUN, scores_df)
    return metric_log.current().drop("run_id", "variant")


def register_models(spark: SparkSession, folder: str) -> DataFrame:
    """Register newly fitted models twice and return the registry; ``call_no`` is 0 for pre-existing rows."""
    registry = ModelRegistry(Workspace.scratch(spark))
    registry.adopt(table(spark, folder, "model_versions"))
    models_df = models.fit_models(common.sets(spark, folder), SETTINGS)
    run_keys = ["first", "second"]
    for key in run_keys:
        models_df = registry.register(replace(RUN, key=key), models_df, SETTINGS)
    call_no = zeroifnull(array_position(lit(run_keys), col("run_key"))).cast("int")
    return registry.versions().select(
        *MODEL_KEYS,
        "model_version",
        call_no.alias("call_no"),
        "features",
        "coefficients",
    )


def latest_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of every model and whether it can be used for scoring."""
    return get_latest_versions(table(spark, folder, "model_versions")).select(
        *MODEL_KEYS,
        "model_id",
        "model_version",
        "n_versions",
        defect().isNull().alias("usable"),
    )


def score_with_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Score every day that has features, using each series' latest registered model."""
    features_df = build_features(common.market(spark, folder), SETTINGS)
    versions_df = table(spark, folder, "model_versions")
    return serving.score_with_registry(
        Workspace.scratch(spark), features_df, versions_df, RUN.model_name, SETTINGS
    )


def promote_models(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each series' retrained model outperformed the registered one and was promoted."""
    workspace = common.create_workspace_with_splits(spark, folder)
    ModelRegistry(workspace).adopt(table(spark, folder, "model_versions"))
    return serving.promote_models(workspace, SETTINGS, RUN)


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Render the score report for every series."""
    scores_df = common.holdout_scores(spark, folder)
    return publish_reports(Workspace.scratch(spark), scores_df, RUN, SPLITS_TABLE)


def best_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three finished runs per series, experiment and metric."""
    return audits.rank_best_runs(
        *_read_tables(spark, folder, "training_runs", "run_metrics")
    )


def forecast_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every served forecast back to its model version, run and training data."""
    names = ("served_forecasts", "model_versions", "training_runs")
    return audits.forecast_lineage(*_read_tables(spark, folder, *names))


def retrain_due(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the series that have received new data since their last model was registered."""
    names = ("fuel_series", "fuel_feed", "oil_quotes", "model_versions")
    return audits.retrain_due(*_read_tables(spark, folder, *names))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize runs by week: failed, recovered and open counts, durations and the most frequent error."""
    return audits.run_health(table(spark, folder, "training_runs"))


def evaluate_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every registered version on the current holdout set, using the lags it was trained with."""
    workspace = Workspace.scratch(spark)
    ModelRegistry(workspace).adopt(
        *_read_tables(spark, folder, "model_versions", "training_runs")
    )
    return serving.evaluate_registry(workspace, common.market(spark, folder), SETTINGS)


def record_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run and retry two experiments under one run key, then return all stored runs and their metrics."""
    workspace = Workspace.scratch(spark)
    market = common.market(spark, folder)
    run_log = RunLog(workspace)
    metric_log = MetricLog(workspace)
    registry = ModelRegistry(workspace)
    runs_df, metrics_df, versions_df = _read_tables(
        spark, folder, "training_runs", "run_metrics", "model_versions"
    )
    week_ahead = SETTINGS.week_ahead()
    trial_path = "prepared/week_ahead"
    experiments = {SPLITS_TABLE: SETTINGS, trial_path: week_ahead}
    run_concurrently(
        spark,
        lambda: run_log.adopt(runs_df),
        lambda: metric_log.adopt(runs_df, metrics_df),
        lambda: registry.adopt(versions_df, runs_df),
        lambda: prepare.prepare_experiments(workspace, market, experiments),
    )
    metric_names = MetricNames("mae", "mse", "r2")
    trial_run = replace(
        RUN,
        experiment="pump-trials",
        model_name="week-ahead",
        metric_names=metric_names,
    )
    for _ in range(2):
        training.train_and_score(workspace, SETTINGS, RUN, SPLITS_TABLE, market.series)
        training.train_and_score(
            workspace, week_ahead, trial_run, trial_path, market.series
        )
    return audits.run_overview(
        run_log.runs(), metric_log.entries(), registry.versions()
    ).select(
        *("run_key", *SERIES, "experiment", "model_name", "run_status"),
        *("predict_days", "rolling_days", "long_lag_days", "data_path"),
        *("model_version", "metric", "metric_value"),
    )


def continuous_training(spark: SparkSession, folder: str) -> DataFrame:
    """Run four weekly cycles and return each served forecast with its model version and error."""
    workspace = Workspace.scratch(spark)
    market = common.market(spark, folder)
    market = replace(
        market,
        prices=materialize(market.prices.select(*SERIES, DAY, TARGET, "landed_at")),
    )
    for offset in (timedelta(weeks=weeks_ago) for weeks_ago in (3, 2, 1, 0)):
        settings = replace(SETTINGS, as_of=SETTINGS.as_of - offset)
        cycle.weekly_cycle(
            workspace,
            market,
            settings,
            replace(RUN, started_at=RUN.started_at - offset),
        )
    model_columns = ("model_version", "trained_as_of")
    versions_df = (
        ModelRegistry(workspace).versions().select(*SERIES, "model_id", *model_columns)
    )
    served_df = serving.serving_log_table(workspace).read()
    target_dates_df = broadcast(
        served_df.selectExpr(f"target_date AS {DAY}").distinct()
    )
    published_df = aggregate_published_prices(
        market.prices.join(target_dates_df, DAY, "semi")
    )
    actuals_df = published_df.withColumnsRenamed({DAY: "target_date", TARGET: "actual"})
    return (
        served_df.join(versions_df, [*SERIES, "model_id"])
        .join(actuals_df, [*SERIES, "target_date"], "left")
        .select(
            *SERIES, "as_of_date", "target_date", *model_columns, "prediction", "actual"
        )
        .withColumn("forecast_error", col("prediction") - col("actual"))
    )
