"""Accuracy and drift monitoring for served forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    to_date,
)

from pumpcast.config import DAY, FLOAT_TOLERANCE, SERIES, TARGET
from pumpcast.functions import metrics
from pumpcast.functions.dates import FIRST_DAY, LAST_DAY, week_start
from pumpcast.functions.numbers import finite
from pumpcast.operators.columns import slice_dates
from pumpcast.operators.drift import kolmogorov_smirnov
from pumpcast.operators.joins import estimate_key_counts, salted_join
from pumpcast.plans.feed import aggregate_published_prices
from pumpcast.plans.monitoring import SCOPE, approx_quantiles, expand_area_scopes

WEEK_KEYS = (*SERIES, "week_start")


def deduplicate_forecasts(deliveries: DataFrame) -> DataFrame:
    """Keep forecasts with a finite prediction and deduplicate them by ``forecast_id``."""
    return deliveries.filter(finite("prediction").isNotNull()).dropDuplicates(
        ["forecast_id"]
    )


def with_actuals(
    deliveries: DataFrame, prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated forecasts to ``actual``, the maximum of the dated ``prices`` on their target date.

    A ``left`` join also keeps forecasts that have no actual yet. Prices are filtered to the target dates
    with a broadcast semi join before the shuffle; the valid date range bounds the broadcast size.
    """
    join_keys = [*SERIES, "target_date"]
    target_dates = slice_dates(
        deliveries.selectExpr(f"target_date AS {DAY}"), FIRST_DAY, LAST_DAY
    ).distinct()
    published_prices = aggregate_published_prices(
        prices.join(broadcast(target_dates), DAY, "semi")
    )
    actuals = published_prices.selectExpr(
        *SERIES, f"{DAY} AS target_date", f"{TARGET} AS actual"
    )
    key_counts = estimate_key_counts(deliveries, join_keys)
    forecasts = deduplicate_forecasts(deliveries)
    return salted_join(
        forecasts, actuals, join_keys, ["forecast_id"], how, key_counts=key_counts
    )


def weekly_performance(forecasts: DataFrame, max_mae: float) -> DataFrame:
    """Compute MAE, bias and an alert flag per series and week from the output of ``with_actuals``."""
    return (
        forecasts.withColumn("week_start", week_start("target_date"))
        .groupBy(*WEEK_KEYS)
        .agg(
            count("actual").alias("n_scored"),
            count_if(isnull("actual")).alias("n_pending"),
            metrics.mae().alias("mae"),
            metrics.bias().alias("bias"),
        )
        .withColumn(
            "alert", coalesce(col("mae") - max_mae > FLOAT_TOLERANCE, lit(False))
        )
    )


def forecast_accuracy(
    deliveries: DataFrame, prices: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Compute error metrics per series and model name. Unmatched model ids are reported as ``unknown``."""
    model_names = model_versions.select("model_id", "model_name")
    key_counts = estimate_key_counts(deliveries, ["model_id"])
    scored = with_actuals(deliveries, prices)
    return (
        salted_join(
            scored,
            model_names,
            ["model_id"],
            ["forecast_id"],
            "left",
            key_counts=key_counts,
        )
        .fillna({"model_name": "unknown"})
        .groupBy(*SERIES, "model_name")
        .agg(
            count("*").alias("n_scored"),
            metrics.mae().alias("mae"),
            metrics.mse().alias("mse"),
            metrics.rmse().alias("rmse"),
            metrics.r2().alias("r2"),
        )
    )


def error_by_lead(scored: DataFrame) -> DataFrame:
    """Compute the mean and approximate quantiles of the absolute error by forecast lead time in days."""
    abs_error = F.abs(col("prediction") - col("actual"))
    return scored.groupBy(datediff("target_date", "issued_at").alias("lead_days")).agg(
        count("*").alias("n_scored"),
        metrics.mae().alias("mae"),
        *approx_quantiles(abs_error, {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def prediction_drift(
    deliveries: DataFrame, series: DataFrame, cutoff_date: date
) -> DataFrame:
    """Measure drift between predictions issued before and since ``cutoff_date``, per area and overall.

    The Kolmogorov-Smirnov test needs no actuals, so it can warn weeks before the error metrics do.
    """
    scoped = expand_area_scopes(deduplicate_forecasts(deliveries), series)
    return kolmogorov_smirnov(
        scoped, SCOPE, "prediction", to_date("issued_at") < cutoff_date
    )
