"""Challenger models, compared with the per-series linear models on the same holdout."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from pumpcast.config import COVARIATE, DAY, SERIES, TARGET, Settings
from pumpcast.operators.arima import auto_arima
from pumpcast.operators.calendar import date_ordered_window
from pumpcast.operators.columns import slice_dates
from pumpcast.plans.features import interpolate_days, get_holdout_dates, build_splits
from pumpcast.plans.models import SET_ROWS_PER_TASK, holdout_predictions
from pumpcast.session import get_shuffle_partitions


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, including label clipping and prediction damping.

    Price changes beyond ``max_learned_move`` euros are treated as data entry errors and clipped for
    training; set it to infinity to disable clipping. Predicted changes are scaled by ``damping``,
    because undamped predictions overshoot badly in two-week periods of low volatility.
    """

    trees: int = 4
    max_depth: int = 6
    max_bins: int = 32
    min_leaf_rows: int = 10
    max_learned_move: float = 0.25
    damping: float = 0.5
    seed: int = 0


def train_forest(train: DataFrame, settings: ForestSettings) -> PipelineModel:
    """Train one random forest on the complete training rows of all series.

    The label is the price change from the short lag, and all features are differences, so the
    model generalizes across series with different price levels.
    """
    add_oil_change = SQLTransformer(
        statement="SELECT *, oil - oil_short_lag AS oil_move FROM __THIS__"
    )
    feature_cols = ["oil_move", "oil_delta", "eu95_delta"]
    forest = RandomForestRegressor(
        featuresCol="inputs",
        labelCol="move",
        predictionCol="predicted_move",
        featureSubsetStrategy="all",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    price_expr = f"eu95_short_lag + {settings.damping}D * predicted_move"
    add_prediction = SQLTransformer(
        statement=f"SELECT *, {price_expr} AS prediction FROM __THIS__"
    )
    max_change = lit(settings.max_learned_move)
    clipped_change = least(
        greatest(col(TARGET) - col("eu95_short_lag"), -max_change), max_change
    )
    stages = [
        add_oil_change,
        VectorAssembler(inputCols=feature_cols, outputCol="inputs"),
        forest,
        add_prediction,
    ]
    # Bagging samples by row position, so reproducibility requires fixed partitioning and ordering.
    tasks = max(get_shuffle_partitions(train), ceil(train.count() / SET_ROWS_PER_TASK))
    sorted_train = train.repartition(tasks, *SERIES).sortWithinPartitions(*SERIES, DAY)
    return Pipeline(stages=stages).fit(sorted_train.withColumn("move", clipped_change))


def _flag_spikes(observed: DataFrame, max_spike: float) -> DataFrame:
    """Add ``is_spike``: whether a price's relative deviation from the rolling median exceeds ``max_spike``."""
    window_prices = sort_array(
        collect_list(TARGET).over(date_ordered_window().rowsBetween(-7, 7))
    )
    median = expr("get(nearby, size(nearby) div 2)")
    is_spike = F.abs(col(TARGET) - median) > max_spike * F.abs(median)
    return (
        observed.withColumn("nearby", window_prices)
        .withColumn("is_spike", is_spike)
        .drop("nearby")
    )


def forecast_arima_holdout(
    observed: DataFrame, settings: Settings, max_spike: float | None = None
) -> DataFrame:
    """Return the ARIMA forecast, linear prediction and actual for each test day the linear model predicts.

    The forecast starts at the end of training, and no later pump price leaks in, even through
    interpolation. Like the linear model, ARIMA receives the crude price for the days it predicts.

    Both models train on the same prices unless ``max_spike`` is set. In that case, prices whose relative
    deviation from the rolling median exceeds it are treated as data entry errors and set to null for
    ARIMA only. ``n_blanked`` counts them.
    """
    holdout = get_holdout_dates(settings)
    train_target = when(col(DAY) <= holdout.train_end, col(TARGET))
    masked = observed.withColumn(TARGET, train_target)
    ols_predictions = holdout_predictions(
        build_splits(observed, settings), settings
    ).select(*SERIES, DAY, "actual", col("prediction").alias("ols_prediction"))
    if max_spike is not None:
        flagged = _flag_spikes(masked, max_spike)
        masked = flagged.withColumn(TARGET, when(~col("is_spike"), col(TARGET)))
        spike_counts = flagged.groupBy(*SERIES).agg(
            count_if("is_spike").alias("n_blanked")
        )
        ols_predictions = ols_predictions.join(spike_counts, list(SERIES))
    interpolated = interpolate_days(
        masked, start=settings.first_training_date, end=holdout.test_end
    )
    forecasts = auto_arima(
        interpolated.withColumn(TARGET, train_target), TARGET, COVARIATE
    )
    return slice_dates(forecasts, start=holdout.test_start).join(
        ols_predictions, [*SERIES, DAY]
    )
