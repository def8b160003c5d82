"""Model serving jobs: batch scoring, model promotion and forecast publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from pumpcast.config import (
    ALL_FEATURES,
    DAY,
    FLOAT_TOLERANCE,
    SERIES,
    TARGET,
    Run,
    Settings,
)
from pumpcast.functions import metrics
from pumpcast.functions.dates import timestamp_ntz_literal
from pumpcast.jobs.training import check_data_sufficiency
from pumpcast.operators.regression import ols_predict
from pumpcast.plans import evaluation, forecasts, models
from pumpcast.plans.daily import Market, aggregate_daily_maxima
from pumpcast.session import run_concurrently
from pumpcast.sources.splits import (
    SPLITS_TABLE,
    read_splits_with_retry,
    read_settings_metadata,
)
from pumpcast.sources.table import KeyedTable, Table
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.registry import (
    MODEL_KEYS,
    ModelRegistry,
    get_deployment_candidates,
    with_defects,
)
from pumpcast.tracking.results import save_result
from pumpcast.tracking.runs import RunLog


def _get_rejected_versions(versions: DataFrame) -> DataFrame:
    return versions.filter("defect IS NOT NULL").selectExpr(
        *MODEL_KEYS, "model_version", "defect AS reason"
    )


def score_with_registry(
    workspace: Workspace,
    features: DataFrame,
    versions: DataFrame,
    model_name: str,
    settings: Settings,
) -> DataFrame:
    """Predict every day that has features using each series' latest version of ``model_name``.

    Overwrites existing predictions. A series whose latest model is incompatible with the data, or the
    ``settings`` used to build it, is skipped and logged with a reason in ``serving/rejected_models``.
    """
    feature_columns = [name for name in ALL_FEATURES if name in features.columns]
    latest_versions = get_deployment_candidates(
        versions, model_name, settings, feature_columns
    )
    predictions = ols_predict(
        features,
        latest_versions.filter("defect IS NULL"),
        feature_columns,
        model_columns=["model_version"],
    ).select(*SERIES, DAY, "model_version", "prediction")
    return run_concurrently(
        workspace.spark,
        lambda: workspace.table("serving/predictions").replace(predictions),
        lambda: workspace.table("serving/rejected_models").replace(
            _get_rejected_versions(latest_versions)
        ),
    )[0]


def evaluate_registry(
    workspace: Workspace, market: Market, settings: Settings
) -> DataFrame:
    """Evaluate every registered version on the current holdout, then overwrite and return the scores.

    Versions that can't be scored are also logged with a reason in ``serving/unscored_models``.
    """
    scores = evaluation.score_versions(
        aggregate_daily_maxima(market), ModelRegistry(workspace).versions(), settings
    )
    scores = workspace.table("serving/registry_scores").replace(scores)
    unscored = scores.filter("outcome != 'scored'").withColumn(
        "reason", coalesce("defect", "outcome")
    )
    unscored_report = unscored.select(
        "model_id", *MODEL_KEYS, "model_version", "reason"
    )
    workspace.table("serving/unscored_models").replace(unscored_report)
    return scores.drop("defect")


def deployment_table(workspace: Workspace) -> KeyedTable:
    """Return the table that tracks the ``live_version`` per series and model name."""
    return workspace.keyed_table("serving/deployments", MODEL_KEYS)


def get_deployed_models(
    workspace: Workspace, model_name: str, settings: Settings
) -> DataFrame:
    """Return each series' deployed version of ``model_name``, with any ``defect`` under ``settings``."""
    schema = "series_id bigint, model_name string, live_version int"
    deployments = (
        deployment_table(workspace)
        .read_or_empty(schema)
        .toDF(*MODEL_KEYS, "model_version")
    )
    version_keys = deployments.filter(col("model_name") == model_name)
    return with_defects(
        ModelRegistry(workspace)
        .versions()
        .join(version_keys, version_keys.columns, "semi"),
        settings,
    )


def _deploy(workspace: Workspace, run: Run, live_versions: DataFrame) -> None:
    deployments = live_versions.select(
        *SERIES, lit(run.model_name).alias("model_name"), "live_version"
    )
    deployment_table(workspace).upsert(deployments, run.token)


def _compare_with_champions(
    splits: DataFrame, challengers: DataFrame, champions: DataFrame, settings: Settings
) -> DataFrame:
    test_rows = models.filter_complete_rows(splits, settings, "test")
    champion_preds = ols_predict(
        test_rows, champions.filter("defect IS NULL"), ALL_FEATURES
    )
    join_keys = list(SERIES)
    return (
        models.predict_test(splits, challengers, settings)
        .groupBy(*join_keys)
        .agg(metrics.mae().alias("challenger_mae"))
        .join(
            champions.selectExpr(*join_keys, "model_version AS champion_version"),
            join_keys,
            "left",
        )
        .join(
            champion_preds.groupBy(*join_keys).agg(
                metrics.mae(TARGET).alias("champion_mae")
            ),
            join_keys,
            "left",
        )
        .select(*join_keys, "champion_version", "champion_mae", "challenger_mae")
        .withColumn(
            "promoted",
            expr(f"coalesce(champion_mae - challenger_mae > {FLOAT_TOLERANCE}, true)"),
        )
    )


def promote_models(
    workspace: Workspace, settings: Settings, run: Run, data_path: str = SPLITS_TABLE
) -> DataFrame:
    """Retrain, then register and deploy only the models that outperform the latest registered version.

    Returns the promotion decisions. They are saved before registration so that a resumed run
    doesn't treat its own challengers as champions.
    """
    splits = read_splits_with_retry(workspace.table(data_path))
    registry = ModelRegistry(workspace)
    run = run.of_job("promote")
    settings = read_settings_metadata(splits, settings)
    run_log = RunLog(workspace)
    challengers = save_result(
        workspace, run, "challengers", models.fit_saved_splits(splits, settings)
    )
    champions = get_deployment_candidates(registry.versions(), run.model_name, settings)
    decisions = save_result(
        workspace,
        run,
        "promotions",
        _compare_with_champions(splits, challengers, champions, settings),
    )
    decisions = decisions.withColumn(
        "live_version", expr("coalesce(champion_version, 0) + int(promoted)")
    )
    registry.register(
        run,
        challengers.join(decisions.filter("promoted"), list(SERIES), "semi"),
        settings,
    )
    _deploy(workspace, run, decisions)
    run_log.record(run, settings, data_path, check_data_sufficiency(splits, settings))
    return decisions


def deploy_if_better(
    workspace: Workspace, splits: DataFrame, settings: Settings, run: Run
) -> None:
    """Deploy the run's models that outperform the deployed champion on the test set or have no champion."""
    challengers = ModelRegistry(workspace).registered_by(run)
    champions = get_deployed_models(workspace, run.model_name, settings)
    decisions = save_result(
        workspace,
        run,
        "promotions",
        _compare_with_champions(splits, challengers, champions, settings),
    )
    promoted = challengers.join(decisions.filter("promoted"), list(SERIES), "semi")
    _deploy(workspace, run, promoted.withColumnRenamed("model_version", "live_version"))


def serving_log_table(workspace: Workspace) -> Table:
    """Return the forecast log for deployed models, with the ``served_forecasts`` schema plus ``as_of_date``."""
    return workspace.table("serving/served_forecasts")


def serve_forecasts(
    workspace: Workspace, daily_prices: DataFrame, settings: Settings, run: Run
) -> DataFrame:
    """Forecast with each series' deployed model, append to the log idempotently and return the logged rows.

    Deployed models that are incompatible with ``settings`` are written to ``serving/rejected_live_models`` instead.
    """
    run, deployed = run.of_job("serve"), get_deployed_models(
        workspace, run.model_name, settings
    )
    features = forecasts.build_horizon_features(daily_prices, settings)
    log_rows = ols_predict(
        features,
        deployed.filter("defect IS NULL"),
        ALL_FEATURES,
        model_columns=["model_id"],
    ).select(
        xxhash64(lit(run.token), *SERIES, DAY).alias("forecast_id"),
        *SERIES,
        "model_id",
        timestamp_ntz_literal(run.started_at).alias("issued_at"),
        col(DAY).alias("target_date"),
        "prediction",
        lit(settings.as_of).alias("as_of_date"),
    )
    return run_concurrently(
        workspace.spark,
        lambda: serving_log_table(workspace).append(log_rows, run.token),
        lambda: workspace.table("serving/rejected_live_models").replace(
            _get_rejected_versions(deployed)
        ),
    )[0]


def forecast_table(workspace: Workspace) -> KeyedTable:
    """Return the table of published forecasts, keyed by ``origin``."""
    return workspace.keyed_table("serving/forecasts", ["origin"])


def publish_forecasts(
    workspace: Workspace, market: Market, settings: Settings
) -> DataFrame:
    """Publish and return forecasts over the horizon, overwriting any with the same origin."""
    predictions = forecasts.forecast_ahead(aggregate_daily_maxima(market), settings)
    with_origin = predictions.withColumn(
        "origin", forecasts.get_forecast_origin(settings)
    )
    return forecast_table(workspace).upsert(with_origin).drop("origin")
