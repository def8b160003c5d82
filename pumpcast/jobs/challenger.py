"""Train and track the non-linear challenger model: one random forest for all series."""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpcast.config import ALL_FEATURES, DAY, SERIES, Run, Settings
from pumpcast.functions import metrics
from pumpcast.operators.columns import drop_incomplete
from pumpcast.plans.rivals import ForestSettings, train_forest
from pumpcast.sources.splits import (
    SPLITS_TABLE,
    read_splits_with_retry,
    read_settings_metadata,
)
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.metric_log import MetricLog
from pumpcast.tracking.results import save_result
from pumpcast.tracking.runs import RunLog, build_series_outcomes

logger = logging.getLogger(__name__)


def load_forest(workspace: Workspace, run: Run) -> PipelineModel | None:
    """Load the run's random forest, or return None if it has not saved one."""
    forests_table = workspace.table("tracking/forests")
    run = run.of_job("challenger")
    if not forests_table.has(run.token):
        return None
    return PipelineModel.load(
        workspace.path(forests_table.written_by(run.token).first()["folder"])
    )


def _fit_and_save(
    workspace: Workspace, run: Run, train: DataFrame, settings: ForestSettings
) -> PipelineModel | None:
    """Fit and save the model. Its path is recorded last, so a partially saved model is never loaded."""
    if train.isEmpty():
        logger.warning(
            "there are no complete train rows; the baseline stands in for the forest"
        )
        return None
    model = train_forest(train, settings)
    model_dir = f"forests/{uuid.uuid4().hex}"
    model.save(workspace.path(model_dir))
    save_result(
        workspace,
        run,
        "forests",
        workspace.spark.sql("SELECT ? AS folder", [model_dir]),
    )
    return model


def nonlinear_challenger(
    workspace: Workspace,
    run: Run,
    data_path: str = SPLITS_TABLE,
    settings: ForestSettings | None = None,
) -> DataFrame:
    """Train and save the random forest, and log the run, its settings and its test metrics.

    Returns a prediction for every complete row of the saved splits, with the short lag as the
    ``baseline`` column.
    """
    run, settings = run.of_job("challenger"), settings or ForestSettings()
    splits = read_splits_with_retry(workspace.table(data_path))
    run_log = RunLog(workspace)
    df = drop_incomplete(splits, ALL_FEATURES)
    outcomes = build_series_outcomes(
        df.filter("split = 'test'"), splits, "no complete test row"
    )
    train = df.filter("split = 'train'")
    model = load_forest(workspace, run) or _fit_and_save(
        workspace, run, train, settings
    )
    df = df.withColumns({"actual": col("eu95"), "baseline": col("eu95_short_lag")})
    df = model.transform(df) if model else df.withColumn("prediction", col("baseline"))
    predictions = df.select(*SERIES, DAY, "split", "actual", "baseline", "prediction")

    scores = (
        predictions.filter("split = 'test'").groupBy(*SERIES).agg(*metrics.scores())
    )
    variant = ",".join(f"{name}={value}" for name, value in asdict(settings).items())
    MetricLog(workspace).record(run, scores, variant=variant)
    run_log.record(
        run,
        read_settings_metadata(splits, Settings(run.started_at.date())),
        data_path,
        outcomes,
    )
    return predictions
