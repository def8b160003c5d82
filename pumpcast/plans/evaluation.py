"""Evaluate model versions trained with different lag settings on a common holdout period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from pumpcast.config import (
    ALL_FEATURES,
    COVARIATE,
    DAY,
    LAG_SETTINGS,
    MEASURES,
    SERIES,
    TARGET,
    Settings,
)
from pumpcast.operators.joins import fan_out_join
from pumpcast.operators.lags import lag_delta
from pumpcast.operators.regression import with_prediction
from pumpcast.plans.features import interpolate_days, get_holdout_dates
from pumpcast.plans.models import holdout_scores
from pumpcast.tracking.registry import defect

_VARIANT_KEYS = (*SERIES, *LAG_SETTINGS)


def _lagged_mean_sql(measure: str, lag_days: str) -> str:
    """Build SQL for the ``rolling_days`` mean over ``days``, ending ``lag_days`` before index ``number``.

    The expression is null if there is not enough history.
    """
    start_index = f"number - ({lag_days}) - rolling_days + 1"
    total = f"aggregate(slice(days, int({start_index}), rolling_days), 0D, (total, day) -> total + day.{measure})"
    return f"if({start_index} >= 1, {total} / rolling_days, NULL)"


def _build_holdout_features(
    observed: DataFrame, variants: DataFrame, settings: Settings
) -> DataFrame:
    """Build holdout features for each series and each of its lag setting combinations.

    Window frames can't vary by row, so rolling means are computed from an array of the series' history.
    """
    holdout = get_holdout_dates(settings)
    histories = (
        interpolate_days(observed, end=holdout.test_end)
        .groupBy(*SERIES)
        .agg(
            sort_array(collect_list(struct(DAY, *MEASURES))).alias("days"),
            count_if(col(DAY) < holdout.test_start).alias("n_before"),
        )
        .filter("n_before < size(days)")
    )
    offsets = {"short": "predict_days", "long": "bigint(predict_days) + short_lag_days"}
    lags = [
        f"{_lagged_mean_sql(name, days)} AS {name}_{lag}_lag"
        for name in MEASURES
        for lag, days in offsets.items()
    ]
    same_day = [
        f"days[int(number) - 1].{name} AS {alias}"
        for name, alias in [(COVARIATE, COVARIATE), (TARGET, "actual")]
    ]
    rows_sql = f"transform(sequence(n_before + 1, size(days)), number -> struct({', '.join(same_day + lags)}))"
    deltas = {
        f"{m}_delta": lag_delta(col(f"{m}_long_lag"), col(f"{m}_short_lag"))
        for m in MEASURES
    }
    return (
        histories.join(variants, list(SERIES))
        .selectExpr(*_VARIANT_KEYS, f"inline({rows_sql})")
        .withColumns(deltas)
    )


def score_versions(
    observed: DataFrame, versions: DataFrame, settings: Settings
) -> DataFrame:
    """Score each version on the holdout defined by ``settings``, building features with its own lag settings.

    Null lag settings fall back to the values in ``settings``. Models are not refitted. The
    ``outcome`` is ``unusable`` (see ``defect``), ``bad_settings``, ``no_data`` or ``scored``.
    """
    resolved_lags = {
        name: coalesce(name, lit(getattr(settings, name))) for name in LAG_SETTINGS
    }
    skip_reason = """CASE WHEN defect IS NOT NULL THEN 'unusable'
                       WHEN least(predict_days, rolling_days) < 1 THEN 'bad_settings' END"""
    versions = versions.withColumns({"defect": defect(), **resolved_lags}).withColumn(
        "outcome", expr(skip_reason)
    )
    usable = versions.filter("outcome IS NULL").select(
        "model_id", *_VARIANT_KEYS, "features", "coefficients"
    )
    joined = fan_out_join(
        usable,
        _build_holdout_features(
            observed, usable.select(*_VARIANT_KEYS).distinct(), settings
        ),
        _VARIANT_KEYS,
    )
    predictions = with_prediction(joined, ALL_FEATURES).withColumn("n_fit", lit(0))
    return versions.join(
        holdout_scores(predictions, ["model_id"]), "model_id", "left"
    ).selectExpr(
        "model_id",
        *SERIES,
        "model_name",
        "model_version",
        "predict_days",
        "rolling_days",
        "coalesce(outcome, if(n_test > 0, 'scored', 'no_data')) AS outcome",
        "coalesce(n_test, 0) AS n_test",
        "mae",
        "mse",
        "r2",
        "defect",
    )
