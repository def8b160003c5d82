"""Fit and evaluate per-series models on the prepared train/test splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, when

from pumpcast.config import SERIES, TARGET, Settings
from pumpcast.functions import metrics
from pumpcast.functions.numbers import round_exact
from pumpcast.operators.columns import drop_incomplete
from pumpcast.operators.regression import (
    ols_fit,
    ols_fit_condensed,
    ols_predict,
    predict_out_of_sample,
)
from pumpcast.operators.splits import mark_folds, mark_holdout
from pumpcast.session import compute_task_count

# Pump prices are published in tenths of a cent, so validation predictions are scored at that precision.
PRICE_DIGITS = 3

# Maximum number of rows from the saved splits to sort per task.
SET_ROWS_PER_TASK = 1_000_000


def by_series(saved_splits: DataFrame) -> DataFrame:
    """Repartition saved splits by series, scaling the partition count with the row count."""
    n_tasks = compute_task_count(
        saved_splits.sparkSession, saved_splits.count(), SET_ROWS_PER_TASK
    )
    return saved_splits.repartition(n_tasks, *SERIES)


def filter_complete_rows(
    sets: DataFrame, settings: Settings, split: str | None = None
) -> DataFrame:
    """Drop rows with missing features and optionally filter to one split."""
    complete_rows = drop_incomplete(sets, settings.features)
    return (
        complete_rows if split is None else complete_rows.filter(col("split") == split)
    )


def fit_models(sets: DataFrame, settings: Settings) -> DataFrame:
    """Fit an OLS model for each series with enough complete training rows."""
    train = sets.filter("split = 'train'")
    return ols_fit(train, settings.features, TARGET, min_rows=settings.min_fit_rows)


def fit_saved_splits(sets: DataFrame, settings: Settings) -> DataFrame:
    """Fit the same models as ``fit_models`` on saved splits, without diagnostics or shuffling input rows."""
    train = sets.filter("split = 'train'")
    return ols_fit_condensed(
        train, settings.features, TARGET, SERIES, settings.min_fit_rows
    )


def with_folds(sets: DataFrame, settings: Settings) -> DataFrame:
    """Return the complete rows, labelled with their validation ``fold`` and its training size, ``n_fit``."""
    complete_rows = filter_complete_rows(sets, settings)
    return mark_folds(
        complete_rows, settings.n_folds, settings.fold_gap, settings.min_fit_rows
    )


def fit_fold_models(sets: DataFrame, settings: Settings) -> DataFrame:
    """Fit one model per cross-validation ``fold``, plus one on the full training set (null ``fold``)."""
    fold_rows = with_folds(sets.filter("split = 'train'"), settings)
    models = ols_fit(
        fold_rows,
        settings.features,
        TARGET,
        min_rows=settings.min_fit_rows,
        sizes_col="n_fit",
    )
    return models.withColumnRenamed("size_no", "fold")


def predict_test(sets: DataFrame, models: DataFrame, settings: Settings) -> DataFrame:
    """Return test rows with ``prediction`` and ``n_fit`` for each series that has a model."""
    test = sets.filter("split = 'test'")
    predictions = ols_predict(test, models, settings.features, model_columns=["n_obs"])
    return predictions.withColumnsRenamed({TARGET: "actual", "n_obs": "n_fit"})


def holdout_predictions(
    sets: DataFrame,
    settings: Settings,
    keys: Sequence[str] = SERIES,
    keep: Sequence[str] = (),
    feature_sets: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Fit and predict in a single pass, giving the same predictions as ``fit_models`` then ``predict_test``."""
    return predict_out_of_sample(
        mark_holdout(filter_complete_rows(sets, settings), keys),
        feature_sets or {"prediction": settings.features},
        TARGET,
        keys,
        min_rows=settings.min_fit_rows,
        keep=keep,
    )


def holdout_scores(predictions: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute each model's train and test row counts and its test MAE, MSE and R-squared."""
    shifted_actual = col("actual") - F.min("actual").over(Window.partitionBy(*keys))
    return (
        predictions.withColumn("shifted", shifted_actual)
        .groupBy(*keys)
        .agg(
            F.max("n_fit").alias("n_train"),
            count("*").alias("n_test"),
            *metrics.scores("shifted"),
        )
    )


def round_validation_predictions(predictions: DataFrame) -> DataFrame:
    """Round validation predictions, leaving holdout predictions unchanged."""
    unrounded = col("prediction")
    rounded = when(col("fold").isNull(), unrounded).otherwise(
        round_exact(unrounded, PRICE_DIGITS)
    )
    return predictions.withColumn("prediction", rounded)


def predict_backtest(sets: DataFrame, settings: Settings) -> DataFrame:
    """Return out-of-fold and test (null ``fold``) predictions for series long enough to backtest."""
    fold_rows = with_folds(sets, settings).filter("has_folds")
    predictions = predict_out_of_sample(
        fold_rows, {"prediction": settings.features}, TARGET, keep=["fold", "n_train"]
    )
    return round_validation_predictions(predictions)


def backtest(sets: DataFrame, settings: Settings) -> DataFrame:
    """Refit on each expanding-window fold of the training set and predict its validation block."""
    return predict_backtest(sets.filter("split = 'train'"), settings)


def fold_scores(predictions: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute the RMSE of each fold and of the holdout (null ``fold``)."""
    return predictions.groupBy(*keys, "fold").agg(
        F.max("n_fit").alias("n_fit"),
        count("*").alias("n_scored"),
        metrics.rmse().alias("rmse"),
    )


def cv_scores(fold_metrics: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Compute the unweighted mean of ``fold_scores``, so a fold with large errors gets no extra weight."""
    return (
        fold_metrics.filter("fold IS NOT NULL")
        .groupBy(*keys)
        .agg(F.sum("n_scored").alias("n_scored"), avg("rmse").alias("rmse"))
    )


def stage_scores(fold_metrics: DataFrame) -> DataFrame:
    """Report ``fold_scores`` and their mean by stage: ``holdout``, ``fold_<n>`` and ``cv_mean``."""
    stages_sql = (
        "if(fold IS NULL, array('holdout'), array(concat('fold_', fold), 'cv_mean'))"
    )
    return (
        fold_metrics.withColumn("stage", explode(expr(stages_sql)))
        .groupBy(*SERIES, "stage")
        .agg(
            expr("max(n_fit) FILTER (WHERE stage != 'cv_mean') AS n_fit"),
            F.sum("n_scored").alias("n_scored"),
            avg("rmse").alias("rmse"),
        )
    )
