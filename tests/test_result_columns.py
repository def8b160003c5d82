"""Check the output column names and types of queries that have no reference SQL statement."""

from __future__ import annotations

import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tests.support import iter_builtin_queries, statement_of

EXPECTED_SCHEMAS = {
    "auto_arima_forecast": """
        series_id bigint, price_date date, ar_order int, diff_order int, ma_order int,
        covariate_days int, aicc double, prediction double, steps_ahead int, actual double,
        ols_prediction double""",
    "backtest_predictions": """
        series_id bigint, price_date date, fold int, n_fit bigint, prediction double, actual double""",
    "coefficient_errors": """
        series_id bigint, feature string, coefficient double, std_error double, t_value double""",
    "coefficient_stability": """
        series_id bigint, feature string, mean_coefficient double, stddev_coefficient double,
        min_coefficient double, max_coefficient double, full_coefficient double""",
    "compare_feature_sets": "series_id bigint, variant_name string, n_test bigint, mae double, rmse double",
    "downloads_to_scores": """
        series_id bigint, n_train bigint, n_test bigint, mae double, mse double, r2 double""",
    "experiment_run": "series_id bigint, stage string, n_fit bigint, n_scored bigint, rmse double",
    "explain_predictions": """
        series_id bigint, price_date date, feature string, feature_value double, coefficient double,
        contribution double, prediction double""",
    "forecast_ahead": "series_id bigint, target_date date, prediction double, n_obs bigint",
    "forecast_intervals": """
        series_id bigint, price_date date, prediction double, actual double, half_width double,
        lower_bound double, upper_bound double""",
    "forecast_overlay": """
        series_id bigint, price_date date, actual double, validation_prediction double,
        test_prediction double, oil double""",
    "imputed_label_audit": """
        series_id bigint, n_train_imputed bigint, n_test bigint, n_test_imputed bigint, mae_all double,
        mae_observed double""",
    "nonlinear_challenger": """
        series_id bigint, price_date date, split string, actual double, baseline double,
        prediction double""",
    "ols_fit": "series_id bigint, feature string, coefficient double, n_obs bigint, matrix_rank int",
    "ols_predict": "series_id bigint, price_date date, prediction double, actual double, residual double",
    "ols_summary": """
        series_id bigint, n_obs bigint, matrix_rank int, df_resid bigint, rss double,
        r2_uncentred double, durbin_watson double, aic double""",
    "pooled_model": """
        series_id bigint, grade_id bigint, n_pool bigint, n_test bigint, pooled_mae double,
        own_mae double""",
    "recursive_forecast": "series_id bigint, target_date date, round_no int, prediction double",
    "robust_fit": """
        series_id bigint, n_obs bigint, huber_loss double, ols_loss double, coefficients array<double>,
        n_rounds int""",
    "score_all_fuels": """
        series_id bigint, fuel string, n_train bigint, n_test bigint, mae double, mse double, r2 double""",
    "train_and_score": "series_id bigint, n_train bigint, n_test bigint, mae double, mse double, r2 double",
    "tune_windows": """
        series_id bigint, rolling_days int, short_lag_days int, n_train bigint, cv_rmse double,
        is_best boolean""",
    "walk_forward_scores": """
        series_id bigint, as_of_date date, n_train bigint, n_test bigint, mae double, mse double,
        r2 double""",
    "week_ahead_study": "series_id bigint, n_train bigint, n_test bigint, cv_rmse double, test_rmse double",
    "weekly_refresh": "series_id bigint, n_train bigint, n_test bigint, mae double, mse double, r2 double",
    "continuous_training": """
        series_id bigint, as_of_date date, target_date date, model_version int, trained_as_of date,
        prediction double, actual double, forecast_error double""",
    "evaluate_registry": """
        model_id bigint, series_id bigint, model_name string, model_version int, predict_days int,
        rolling_days int, outcome string, n_test bigint, mae double, mse double, r2 double""",
    "log_metrics": "run_key string, series_id bigint, experiment string, metric string, metric_value double",
    "promote_models": """
        series_id bigint, champion_version int, champion_mae double, challenger_mae double,
        promoted boolean, live_version int""",
    "record_runs": """
        run_key string, series_id bigint, experiment string, model_name string, run_status string,
        predict_days int, rolling_days int, long_lag_days int, data_path string, model_version int,
        metric string, metric_value double""",
    "register_models": """
        series_id bigint, model_name string, model_version int, call_no int, features array<string>,
        coefficients array<double>""",
    "score_report": "series_id bigint, mae double, mse double, r2 double, report string",
    "approx_error_by_lead": "lead_days int, n_scored bigint, mae double, p50 double, p90 double, p99 double",
    "approx_profile": """
        fuel string, period_name string, n_readings bigint, min_price double, max_price double,
        n_series bigint, n_prices bigint, p25 double, p50 double, p75 double, p99 double""",
    "approx_publication_delay": """
        month_start date, n_days bigint, n_over_week bigint, max_delay int, p50 int, p90 int, p99 int""",
    "retrain_on_arrival": """
        series_id bigint, feature string, coefficient double, n_obs bigint, model_version int""",
    "backtest": "series_id bigint, price_date date, fold int, n_fit bigint, prediction double, actual double",
    "cv_scores": "series_id bigint, stage string, n_fit bigint, n_scored bigint, rmse double",
    "metric_mae": "series_id bigint, mae double",
    "metric_mse": "series_id bigint, mse double",
    "metric_r2": "series_id bigint, r2 double",
    "metric_rmse": "series_id bigint, rmse double",
}


@pytest.mark.parametrize(
    "query", [query for query in iter_builtin_queries() if not statement_of(query)]
)
def test_result_matches_expected_schema(result_of, query):
    expected = StructType.fromDDL(EXPECTED_SCHEMAS[query.__name__])
    assert (
        from_arrow_schema(result_of(query).schema).simpleString()
        == expected.simpleString()
    )
