"""Model diagnostics: fit statistics, uncertainty estimates and feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    sort_array,
    stddev_samp,
    try_divide,
)

from pumpcast.config import DAY, FLOAT_TOLERANCE, SERIES, TARGET, Settings
from pumpcast.functions import metrics
from pumpcast.operators.regression import weighted_sum
from pumpcast.plans.models import filter_complete_rows, holdout_predictions


def _explode_features(models: DataFrame, **array_cols: str) -> DataFrame:
    """Explode models to one row per feature, with the matching element of each array column."""
    array_cols = {"feature": "features", "coefficient": "coefficients", **array_cols}
    return models.select(
        "*", inline(arrays_zip(*array_cols.values())).alias(*array_cols)
    )


def explode_coefficients(models: DataFrame, *model_columns: str) -> DataFrame:
    """Return one row per series and feature, with its coefficient and the given model columns."""
    return _explode_features(models).select(
        *SERIES, "feature", "coefficient", *model_columns
    )


def fit_summary(models: DataFrame, *model_columns: str) -> DataFrame:
    """Compute in-sample statistics for each model. Durbin-Watson and AIC are null for exact fits.

    R-squared is uncentred because the models have no intercept.
    """
    aic = "n_obs * (ln(2 * pi() * rss / n_obs) + 1) + 2 * matrix_rank"
    return models.selectExpr(
        *SERIES,
        *model_columns,
        "n_obs",
        "matrix_rank",
        "n_obs - matrix_rank AS df_resid",
        "rss",
        "1 - try_divide(rss, target_ss) AS r2_uncentred",
        f"if(rss < {FLOAT_TOLERANCE}, NULL, residual_step_ss / rss) AS durbin_watson",
        f"if(rss < {FLOAT_TOLERANCE}, NULL, {aic}) AS aic",
    )


def coefficient_errors(models: DataFrame) -> DataFrame:
    """Compute classical standard errors and t-values, which are null for exact fits and all-zero features.

    These ignore the strong autocorrelation of daily residuals, so use them to compare features
    and not as significance tests.
    """
    std_error = "sqrt(try_divide(rss, n_obs - matrix_rank) * variance_factor)"
    return (
        _explode_features(
            models, variance_factor="variance_factors", size="feature_sizes"
        )
        .withColumn(
            "std_error",
            expr(
                f"if(rss < {FLOAT_TOLERANCE} OR size <= {FLOAT_TOLERANCE}, NULL, {std_error})"
            ),
        )
        .withColumn("t_value", try_divide("coefficient", "std_error"))
        .select(*SERIES, "feature", "coefficient", "std_error", "t_value")
    )


def coefficient_stability(fold_models: DataFrame) -> DataFrame:
    """Summarize each coefficient across a series' folds, alongside its value on the full training set."""
    fold_coefficient = expr("if(fold IS NULL, NULL, coefficient)")
    return (
        _explode_features(fold_models)
        .groupBy(*SERIES, "feature")
        .agg(
            avg(fold_coefficient).alias("mean_coefficient"),
            stddev_samp(fold_coefficient).alias("stddev_coefficient"),
            F.min(fold_coefficient).alias("min_coefficient"),
            F.max(fold_coefficient).alias("max_coefficient"),
            expr("max(coefficient) FILTER (WHERE fold IS NULL) AS full_coefficient"),
        )
        .filter("mean_coefficient IS NOT NULL")
    )


def explain_predictions(
    df: DataFrame, models: DataFrame, settings: Settings
) -> DataFrame:
    """Decompose each row's prediction into additive per-feature contributions."""
    predictions = df.join(models, list(SERIES)).withColumns(
        {
            "prediction": weighted_sum(settings.features),
            "values": array(*settings.features),
        }
    )
    return _explode_features(predictions, feature_value="values").selectExpr(
        *SERIES,
        DAY,
        "feature",
        "feature_value",
        "coefficient",
        "feature_value * coefficient AS contribution",
        "prediction",
    )


def forecast_intervals(predictions: DataFrame, percent: int = 90) -> DataFrame:
    """Build test prediction intervals that cover ``percent`` of each series' backtest errors.

    ``predictions`` comes from ``predict_backtest``, so a series has at most one error per training day.
    """
    errors = collect_list(expr("if(fold IS NULL, NULL, abs(actual - prediction))"))
    test_days = collect_list(
        expr(f"if(fold IS NULL, struct({DAY}, prediction, actual), NULL)")
    )
    nearest_rank = f"int(({percent} * size(errors) + 99) div 100)"
    return (
        predictions.groupBy(*SERIES)
        .agg(sort_array(errors).alias("errors"), test_days.alias("test_days"))
        .withColumn("half_width", expr(f"element_at(errors, {nearest_rank})"))
        .select(*SERIES, inline("test_days"), "half_width")
        .selectExpr(
            "*",
            "prediction - half_width AS lower_bound",
            "prediction + half_width AS upper_bound",
        )
    )


def imputed_label_audit(splits: DataFrame, settings: Settings) -> DataFrame:
    """Count imputed targets and compute the test MAE with and without them.

    A stale feed is forward-filled, and the resulting constant values are easy to predict.
    """
    imputed_col = f"{TARGET}_imputed"
    n_train_imputed = expr(f"count_if({imputed_col} AND split = 'train')").over(
        Window.partitionBy(*SERIES)
    )
    complete_rows = filter_complete_rows(splits, settings).withColumn(
        "n_train_imputed", n_train_imputed
    )
    return (
        holdout_predictions(
            complete_rows, settings, keep=[imputed_col, "n_train_imputed"]
        )
        .withColumn("published", expr(f"if({imputed_col}, NULL, actual)"))
        .groupBy(*SERIES, "n_train_imputed")
        .agg(
            count("*").alias("n_test"),
            count_if(imputed_col).alias("n_test_imputed"),
            metrics.mae().alias("mae_all"),
            metrics.mae("published").alias("mae_observed"),
        )
    )
