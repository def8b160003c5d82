"""Test OLS, Huber regression and ARIMA on data with known solutions."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pumpcast.files import materialize
from pumpcast.operators.arima import auto_arima, forecast_series
from pumpcast.operators.columns import SchemaError
from pumpcast.operators.regression import ols_fit, ols_fit_condensed, ols_predict
from pumpcast.operators.robust import huber_fit, minimise_huber
from pumpcast.plans.models import holdout_scores
from pumpcast.plans.rivals import forecast_arima_holdout
from pumpcast.queries import common
from tests.support import assert_same_rows, collect_sorted_rows

FEATURES = ["short", "long", "delta"]
COLLINEAR_ROWS = [(1, 0, -1, 3), (0, 1, 1, 6), (1, 1, 0, 9), (2, 1, -1, 12)]


def create_series_df(spark, series: dict):
    rows = [
        (
            key,
            date(2023, 1, 1) + timedelta(n),
            *[None if v is None else float(v) for v in row],
        )
        for key, matrix in series.items()
        for n, row in enumerate(matrix)
    ]
    columns = "short double, long double, delta double, y double"
    return spark.createDataFrame(rows, f"series_id long, price_date date, {columns}")


@pytest.mark.parametrize("fit", [ols_fit, ols_fit_condensed])
def test_ols_returns_minimum_norm_solution_for_collinear_features(spark, fit):
    df = create_series_df(
        spark,
        {
            1: [*COLLINEAR_ROWS, (None, 1, 1, 1), (1, 1, 1, math.nan)],
            2: COLLINEAR_ROWS[:3],
        },
    )
    (model,) = fit(df, FEATURES, "y", ["series_id"], min_rows=4).collect()
    assert (model.series_id, model.n_obs, model.matrix_rank, model.features) == (
        1,
        4,
        2,
        FEATURES,
    )
    assert model.coefficients == pytest.approx([4, 5, 1])


def test_ols_fits_single_series_without_grouping_keys(spark):
    (model,) = ols_fit(
        create_series_df(spark, {1: COLLINEAR_ROWS}), FEATURES, "y", keys=()
    ).collect()
    assert model.coefficients == pytest.approx([4, 5, 1])


@pytest.mark.parametrize("fit", [ols_fit, ols_fit_condensed])
def test_ols_is_numerically_stable_for_nearly_collinear_features(spark, fit):
    design = 80 + np.random.default_rng(0).normal(0, 1e-3, (2000, 3))
    df = create_series_df(
        spark, {1: np.column_stack([design, design @ [1, -2, 3]])}
    ).repartition(7)
    (model,) = fit(df, FEATURES, "y", ["series_id"]).collect()
    assert model.coefficients == pytest.approx([1, -2, 3], abs=1e-9)


@pytest.mark.parametrize("fit", [ols_fit, ols_fit_condensed])
def test_degenerate_series_does_not_fail_other_series(spark, fit):
    df = create_series_df(
        spark, {1: COLLINEAR_ROWS, 2: [(0, 0, 0, 1)] * 3, 3: [(math.inf, 1, 1, 1)] * 3}
    )
    ranks = fit(df, FEATURES, "y", ["series_id"]).select("series_id", "matrix_rank")
    assert collect_sorted_rows(ranks) == [(1, 2), (2, 0), (3, 0)]


def models(spark, *rows):
    schema = "series_id long, features array<string>, coefficients array<double>"
    return spark.createDataFrame(list(rows), schema)


def test_prediction_matches_features_by_name_and_ignores_unused_nulls(spark):
    df = create_series_df(
        spark, {1: [(1, None, 3, 0), (None, 2, 3, 0)], 2: [(1, 2, 3, 0)]}
    )
    predictions = ols_predict(
        df, models(spark, (1, ["delta", "short"], [10.0, 1.0])), FEATURES
    )
    assert collect_sorted_rows(predictions.select("series_id", "prediction")) == [
        (1, 31.0)
    ]


def test_prediction_raises_on_missing_feature(spark):
    df = create_series_df(spark, {1: COLLINEAR_ROWS})
    model = models(spark, (1, ["wind"], [1.0]))
    with pytest.raises(SchemaError, match="wind"):
        ols_predict(df, model, ["wind"])
    with pytest.raises(Exception, match=r"lacks the model's features \[wind\]"):
        ols_predict(df, model, FEATURES).collect()


def test_huber_fit_is_robust_to_misplaced_decimal_points(spark):
    rng = np.random.default_rng(1)
    design = rng.uniform(1, 2, (300, 3))
    target = design @ [0.5, 0.3, 0.2] + rng.normal(0, 0.01, 300)
    target[::30] *= 10
    df = create_series_df(spark, {1: np.column_stack([design, target])})
    (model,) = huber_fit(df, FEATURES, "y", threshold=0.05).collect()
    assert model.coefficients == pytest.approx([0.5, 0.3, 0.2], abs=0.01)
    assert model.huber_loss < model.ols_loss


@pytest.mark.parametrize("n_rows", [4, 7, 50])
def test_huber_fit_converges_when_most_rows_are_outliers(n_rows):
    rng = np.random.default_rng(n_rows)
    for _ in range(100):
        design = rng.uniform(1, 2, (n_rows, 3))
        target = rng.choice([-1, 0, 1.9, 19], n_rows)
        coefficients, _ = minimise_huber(design, target, np.zeros(3), threshold=0.05)
        assert np.clip(
            target - design @ coefficients, -0.05, 0.05
        ) @ design == pytest.approx(0, abs=1e-6)


def test_arima_learns_lagged_covariate_effect():
    rng = np.random.default_rng(2)
    covariate = 80 + np.cumsum(rng.normal(0, 1, 525))
    price = 0.01 * covariate[:-5] + np.cumsum(rng.normal(0, 1e-4, 520))
    result = forecast_series(price[:500], covariate[5:])
    assert result["diff_order"] == 1
    assert result["forecast"] == pytest.approx(price[500:], abs=2e-3)


def test_arima_forecast_reverts_to_mean_for_stationary_series():
    rng, values = np.random.default_rng(3), [0.0]
    for shock in [*rng.normal(0, 0.01, 1999), 0.1]:
        values.append(0.6 * values[-1] + shock)
    result = forecast_series(2 + np.array(values), np.full(2011, 80.0))
    assert result["diff_order"] == 0
    assert result["forecast"] == pytest.approx(
        2 + values[-1] * 0.6 ** np.arange(1, 11), abs=0.01
    )


def test_arima_forecast_is_flat_for_constant_series_of_any_length(spark):
    history = [(80, 0, 0, 1.5)]
    future = [(80, 0, 0, None)] * 2
    lengths = (1, 2, 7, 30, 89, 400)
    df = create_series_df(spark, {n: history * n + future for n in (0, *lengths)})
    forecast = auto_arima(df, "y", "short").select(
        "series_id", "steps_ahead", "prediction"
    )
    assert collect_sorted_rows(forecast) == [
        (n, step, 1.5) for n in lengths for step in (1, 2)
    ]


def test_arima_limits_parameter_count_by_sample_size():
    rng = np.random.default_rng(4)
    for n in range(1, 130):
        history = 2 + np.cumsum(rng.normal(0, 0.01, n))
        covariate = 80 + np.cumsum(rng.normal(0, 1, n + 21))
        result = forecast_series(history, covariate)
        assert (
            4 * (result["ar_order"] + result["ma_order"] + result["covariate_days"]) < n
        )
        assert np.abs(result["forecast"] - history[-1]).max() < 0.5
    assert list(
        forecast_series(np.array([1.0, 1e300] * 50), np.ones(101))["forecast"]
    ) == [1e300]


def test_arima_masks_and_counts_spikes_only_when_enabled(spark, awkward_folder):
    observed = materialize(common.load_observed_days(spark, awkward_folder))
    assert "n_blanked" not in forecast_arima_holdout(observed, common.SETTINGS).columns
    spike_counts = dict(
        collect_sorted_rows(
            forecast_arima_holdout(observed, common.SETTINGS, 0.25).select(
                "series_id", "n_blanked"
            )
        )
    )
    assert spike_counts[1] > 0 and spike_counts[3] == 0


def test_multi_stage_factor_merge_produces_same_models(spark):
    df = create_series_df(
        spark, {1: np.random.default_rng(5).normal(size=(200, 4)), 2: COLLINEAR_ROWS}
    ).repartition(9)
    fits = [
        ols_fit_condensed(df, FEATURES, "y", ["series_id"], merge_ways=ways)
        for ways in (None, 2)
    ]
    assert_same_rows(*fits)


def test_arima_does_not_leak_pump_prices_after_training_period(spark, awkward_folder):
    observed = materialize(common.load_observed_days(spark, awkward_folder))
    perturbed = observed.withColumn(
        "eu95", expr("if(price_date > '2023-08-20', eu95 + 0.1, eu95)")
    )
    expected, actual = (
        forecast_arima_holdout(df, common.SETTINGS) for df in (observed, perturbed)
    )
    assert_same_rows(
        actual.drop("actual", "ols_prediction"),
        expected.drop("actual", "ols_prediction"),
    )


def test_r2_is_numerically_stable_for_nearly_constant_prices(spark):
    actual = 0.8 + 1e-8 * np.arange(14)
    rows = [(1, 100, value, 0.81) for value in actual.tolist()]
    predictions = spark.createDataFrame(
        rows, "series_id long, n_fit long, actual double, prediction double"
    )
    expected = 1 - np.mean((actual - 0.81) ** 2) / np.var(actual)
    assert holdout_scores(predictions).first().r2 == pytest.approx(expected, rel=1e-13)
