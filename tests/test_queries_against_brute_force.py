"""Compare the model-fitting queries with a pandas reference that fits each series separately."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Row

from pumpcast.config import ALL_FEATURES, LAG_FEATURES
from pumpcast.plans.rivals import forecast_arima_holdout
from pumpcast.queries import (
    common,
    ingestion_sql,
    modelling,
    steps,
    streams,
    tracking,
    tracking_sql,
)
from pumpcast.queries.common_sql import parse_feed_date, parse_quote_date
from tests import brute_force as slow
from tests.brute_force import TEST_PERIOD, TRAIN_PERIOD
from tests.support import assert_same_rows

FEATURES = list(ALL_FEATURES)
WEEK_TRAIN = slice("2022-01-01", "2023-08-27")
WEEK_TEST = slice("2023-09-04", "2023-09-10")
FORECAST_ORIGIN = pd.Timestamp("2023-09-10")


@pytest.fixture(scope="session")
def series(database):
    return slow.load_daily_series(database)


@pytest.fixture(scope="session")
def complete(series):
    return {key: slow.features(daily_df) for key, daily_df in series.items()}


@pytest.fixture(scope="session")
def week_ahead(series):
    return {key: slow.features(daily_df, horizon=7) for key, daily_df in series.items()}


@pytest.fixture(scope="session")
def trains(complete):
    return {
        key: df[TRAIN_PERIOD]
        for key, df in complete.items()
        if len(df[TRAIN_PERIOD]) >= 7
    }


@pytest.fixture(scope="session")
def holdouts(complete, trains):
    predictions = {
        key: slow.predict(slow.fit(trains[key]), complete[key][TEST_PERIOD])
        for key in trains
    }
    return {key: df for key, df in predictions.items() if len(df)}


@pytest.fixture(scope="session")
def scores(series):
    return slow.holdout_scores(series)


@pytest.fixture
def check(result_of):
    """Compare a query result with a DataFrame, a list of tuples or a dict of per-series DataFrames."""

    def compare(query, expected, tolerance=1e-9):
        actual = result_of(query)
        if isinstance(expected, dict):
            expected = pd.concat(expected, names=["series_id"]).reset_index()
        elif isinstance(expected, list):
            expected = pd.DataFrame(expected, columns=actual.column_names)
        assert_same_rows(
            actual, expected[actual.column_names], tolerance, relative=1e-10
        )

    return compare


def rank(train):
    return np.linalg.matrix_rank(train[FEATURES].to_numpy(), rtol=1e-6)


def expected_coefficients(train_sets):
    return {
        key: pd.DataFrame(
            {"feature": FEATURES, "coefficient": slow.fit(train).to_numpy()}
        ).assign(n_obs=len(train), matrix_rank=rank(train), model_version=1)
        for key, train in train_sets.items()
    }


@pytest.mark.parametrize("query", [modelling.ols_fit, streams.retrain_on_arrival])
def test_coefficients(check, trains, query):
    check(query, expected_coefficients(trains), 1e-8)


def test_ols_predict(check, holdouts):
    check(
        modelling.ols_predict,
        {
            key: df.assign(residual=df.actual - df.prediction)
            for key, df in holdouts.items()
        },
    )


@pytest.mark.parametrize(
    "query",
    [
        modelling.train_and_score,
        steps.metric_mae,
        steps.metric_mse,
        steps.metric_rmse,
        steps.metric_r2,
    ],
)
def test_holdout_scores(check, scores, query):
    check(query, scores.assign(rmse=scores.mse**0.5))


def test_ols_summary(check, trains):
    expected = []
    for key, train in trains.items():
        residuals = train.eu95 - train[FEATURES] @ slow.fit(train)
        n = len(train)
        rss = (residuals**2).sum()
        uncentered_tss = (train.eu95**2).sum()
        durbin_watson = aic = None
        if rss >= 1e-9:
            durbin_watson = (residuals.diff() ** 2).sum() / rss
            aic = n * (np.log(2 * np.pi * rss / n) + 1) + 2 * rank(train)
        r2 = 1 - rss / uncentered_tss if uncentered_tss else None
        expected.append(
            (key, n, rank(train), n - rank(train), rss, r2, durbin_watson, aic)
        )
    check(modelling.ols_summary, expected)


def test_coefficient_errors(check, trains):
    expected = []
    for key, train in trains.items():
        model = slow.fit(train)
        rss = ((train.eu95 - train[FEATURES] @ model) ** 2).sum()
        design_pinv = np.linalg.pinv(train[FEATURES].to_numpy(), rcond=1e-6)
        std_errors = np.sqrt(
            rss / (len(train) - rank(train)) * np.diag(design_pinv @ design_pinv.T)
        )
        for name, std_error in zip(FEATURES, std_errors):
            is_defined = rss >= 1e-9 and train[name].abs().max() > 1e-9
            statistics = (
                (std_error, model[name] / std_error) if is_defined else (None, None)
            )
            expected.append((key, name, model[name], *statistics))
    check(modelling.coefficient_errors, expected, 1e-7)


def test_backtest_predictions(check, trains):
    folds = {key: slow.backtest(train) for key, train in trains.items()}
    check(
        modelling.backtest_predictions,
        {key: pd.concat(dfs) for key, dfs in folds.items() if dfs},
    )


def test_coefficient_stability(check, trains):
    expected = []
    for key, train in trains.items():
        fold_models = pd.DataFrame(
            [slow.fit(fold_train) for _, fold_train, _ in slow.folds(train)]
        )
        full_model = slow.fit(train)
        for name, values in fold_models.items():
            expected.append(
                (
                    key,
                    name,
                    *values.agg(["mean", "std", "min", "max"]),
                    full_model[name],
                )
            )
    check(modelling.coefficient_stability, expected, 1e-7)


def fold_stages(key, folds):
    stages = [
        (key, f"fold_{df.fold.iloc[0]}", df.n_fit.iloc[0], len(df), slow.rmse(df))
        for df in folds
    ]
    if folds:
        mean_rmse = np.mean([slow.rmse(df) for df in folds])
        stages.append((key, "cv_mean", None, sum(map(len, folds)), mean_rmse))
    return stages


def test_experiment_run(check, trains, holdouts):
    expected = [
        (k, "holdout", len(trains[k]), len(df), slow.rmse(df))
        for k, df in holdouts.items()
    ]
    for key, train in trains.items():
        expected += fold_stages(key, slow.backtest(train))
    check(modelling.experiment_run, expected)


def test_explain_predictions(check, trains, holdouts):
    expected = [
        (key, day, name, row[name], weight, row[name] * weight, row["prediction"])
        for key, df in holdouts.items()
        for (name, weight), (day, row) in product(
            slow.fit(trains[key]).items(), df.iterrows()
        )
    ]
    check(modelling.explain_predictions, expected, 1e-7)


def test_forecast_intervals(check, trains, holdouts):
    expected = {}
    for key, df in holdouts.items():
        errors = sorted(
            e
            for fold in slow.backtest(trains[key])
            for e in (fold.actual - fold.prediction).abs()
        )
        if errors:
            half_width = next(
                e for k, e in enumerate(errors, 1) if 10 * k >= 9 * len(errors)
            )
            bounds = {
                "lower_bound": df.prediction - half_width,
                "upper_bound": df.prediction + half_width,
            }
            expected[key] = df.assign(half_width=half_width, **bounds)
    check(modelling.forecast_intervals, expected, 1e-8)


def test_imputed_label_audit(check, trains, holdouts):
    expected = [
        (
            k,
            trains[k].imputed.sum(),
            len(df),
            df.imputed.sum(),
            slow.mae(df),
            slow.mae(df[~df.imputed]),
        )
        for k, df in holdouts.items()
    ]
    check(modelling.imputed_label_audit, expected)


def test_week_ahead_queries(check, series, week_ahead):
    study = []
    stages = []
    out_of_fold = {}
    overlays = {}
    for key, df in week_ahead.items():
        overlay = pd.DataFrame(
            {"actual": series[key].eu95, "oil": series[key].oil.interpolate()}
        )
        train = df[WEEK_TRAIN]
        if folds := slow.backtest(train, LAG_FEATURES):
            test = slow.predict(slow.fit(train, LAG_FEATURES), df[WEEK_TEST])
            stages += fold_stages(key, folds)
            study.append((key, len(train), len(test), stages[-1][-1], slow.rmse(test)))
            out_of_fold[key] = pd.concat(folds)
            overlay["validation_prediction"] = out_of_fold[key].prediction
            overlay["test_prediction"] = test.prediction
        overlays[key] = overlay["2022-01-01":"2023-09-10"].dropna(how="all")
    check(modelling.week_ahead_study, study)
    check(modelling.forecast_overlay, overlays, 1e-8)
    check(steps.backtest, out_of_fold)
    check(steps.cv_scores, stages)


def test_forecasts_ahead(check, series):
    expected = {}
    for key, daily_df in series.items():
        history = daily_df[:FORECAST_ORIGIN].reindex(
            pd.date_range(daily_df.index[0], FORECAST_ORIGIN)
        )[["oil", "eu95"]]
        train = slow.features(history)["2022-01-01":]
        if len(train) < 7:
            continue
        model = slow.fit(train, LAG_FEATURES)
        prices = history.interpolate()
        oil, petrol = prices.oil.tolist(), prices.eu95.tolist()
        for _ in range(56):
            means = [
                (np.mean(values[-20:-13]), np.mean(values[-27:-20]))
                for values in (oil, petrol)
            ]
            petrol.append(
                model
                @ [x for short, long in means for x in (short, long, long - short)]
            )
            oil.append(oil[-1])
        expected[key] = pd.DataFrame(
            {
                "prediction": petrol[-56:],
                "round_no": np.arange(56) // 14 + 1,
                "n_obs": len(train),
            },
            pd.date_range("2023-09-11", periods=56, name="target_date"),
        )
    check(
        modelling.forecast_ahead, {key: df[:14] for key, df in expected.items()}, 1e-8
    )
    check(modelling.recursive_forecast, expected, 1e-7)


@pytest.fixture(scope="session")
def replays(database):
    """Return the point-in-time series and train/test periods for eight consecutive Wednesdays."""
    snapshots = {}
    for as_of in (date(2023, 8, 2) + timedelta(weeks=n) for n in range(8)):
        as_of_queries = {
            table: f"FROM {table} WHERE landed_at < '{as_of}'"
            for table in ("fuel_feed", "oil_quotes", "fx_rates")
        }
        train_end, test_start, test_end = (
            str(as_of - timedelta(3 + n)) for n in (28, 20, 7)
        )
        train_period = slice("2022-01-01", train_end)
        test_period = slice(test_start, test_end)
        snapshots[as_of] = (
            slow.load_daily_series(database, **as_of_queries),
            train_period,
            test_period,
        )
    return snapshots


def test_walk_forward_scores(check, replays):
    scores = [
        slow.holdout_scores(*snapshot).assign(as_of_date=as_of)
        for as_of, snapshot in replays.items()
    ]
    check(modelling.walk_forward_scores, pd.concat(scores), 1e-8)


def test_continuous_training(check, series, replays):
    versions, champions, expected = Counter(), {}, []
    for as_of, (history, train_period, test_period) in list(replays.items())[-4:]:
        for key, daily_df in history.items():
            df = slow.features(daily_df)
            if len(df[train_period]) >= 7 and len(df[test_period]):
                versions[key] += 1
                model = slow.fit(df[train_period])
                champion_mae = (
                    slow.mae(slow.predict(champions[key][0], df[test_period]))
                    if key in champions
                    else np.inf
                )
                if champion_mae - slow.mae(slow.predict(model, df[test_period])) > 1e-9:
                    champions[key] = model, versions[key], as_of
        for key, (model, version, trained_as_of) in champions.items():
            calendar = pd.date_range(history[key].index[0], as_of + timedelta(4))
            future_features = slow.features(
                history[key][: test_period.stop].reindex(calendar)
            )[-14:]
            for day, prediction in slow.predict(
                model, future_features
            ).prediction.items():
                actual = series[key].eu95.get(day, np.nan)
                forecast_row = (key, as_of, day, version, trained_as_of, prediction)
                expected.append((*forecast_row, actual, prediction - actual))
    check(tracking.continuous_training, expected, 1e-7)


def test_tune_windows(result_of, series):
    expected = []
    for key, daily_df in series.items():
        common_dates = slow.features(daily_df, window=14, spacing=14)[
            TRAIN_PERIOD
        ].index
        for window, spacing in product((3, 7, 14), repeat=2):
            if folds := slow.backtest(
                slow.features(daily_df, 14, window, spacing).loc[common_dates]
            ):
                cv_rmse = np.mean([slow.rmse(fold) for fold in folds])
                expected.append((key, window, spacing, len(common_dates), cv_rmse))
    actual = result_of(modelling.tune_windows).to_pandas()
    assert_same_rows(
        actual.iloc[:, :-1], pd.DataFrame(expected, columns=actual.columns[:-1])
    )
    ranked = actual.sort_values(["cv_rmse", "rolling_days", "short_lag_days"])
    assert ranked.is_best.equals(~ranked.series_id.duplicated())


def test_compare_feature_sets(check, trains, holdouts):
    feature_sets = {
        "all": FEATURES,
        "lags_only": FEATURES[1:],
        "oil_only": FEATURES[:4],
        "eu95_only": FEATURES[4:],
    }
    expected = []
    for key, test in holdouts.items():
        variants = {
            name: slow.predict(slow.fit(trains[key], feature_sets[name]), test)
            for name in feature_sets
        }
        variants["no_change"] = test.assign(prediction=test.no_change)
        expected += [
            (key, name, len(df), slow.mae(df), slow.rmse(df))
            for name, df in variants.items()
        ]
    check(modelling.compare_feature_sets, expected)


def test_score_all_fuels(check, database):
    expected = []
    for fuel, column in {
        "eu95": "benzineeuro95_1",
        "diesel": "diesel_2",
        "lpg": "lpg_3",
    }.items():
        feed_sql = f"SELECT * REPLACE ({column} AS benzineeuro95_1) FROM fuel_feed"
        expected.append(
            slow.holdout_scores(
                slow.load_daily_series(database, fuel_feed=feed_sql)
            ).assign(fuel=fuel)
        )
    check(modelling.score_all_fuels, pd.concat(expected))


def test_pooled_model(check, database, complete, holdouts):
    grades = dict(
        database.sql("SELECT series_id, grade_id FROM fuel_series").fetchall()
    )
    expected = []
    for grade in {grades[key] for key in complete}:
        grade_series = {key: df for key, df in complete.items() if grades[key] == grade}
        pooled_train = pd.concat([df[TRAIN_PERIOD] for df in grade_series.values()])
        model = slow.fit(pooled_train)
        for key, df in grade_series.items():
            if len(pooled_train) >= 7 and len(
                test := slow.predict(model, df[TEST_PERIOD])
            ):
                unpooled_mae = slow.mae(holdouts[key]) if key in holdouts else None
                expected.append(
                    (
                        key,
                        grade,
                        len(pooled_train),
                        len(test),
                        slow.mae(test),
                        unpooled_mae,
                    )
                )
    check(modelling.pooled_model, expected, 1e-8)


FEED_RECORDS_SQL = f"""SELECT r.* EXCLUDE (page_id), fetched_at AS landed_at
              FROM ({ingestion_sql.SCAN_FEED_PAGES}) AS r JOIN feed_pages USING (page_id)"""
QUOTE_LINES_SQL = f"""SELECT l.* EXCLUDE (file_id), fetched_at AS landed_at
            FROM ({ingestion_sql.SCAN_QUOTE_FILES}) AS l JOIN quote_files USING (file_id)"""


def test_downloads_to_scores(check, database):
    downloaded = slow.load_daily_series(
        database, fuel_feed=FEED_RECORDS_SQL, oil_quotes=QUOTE_LINES_SQL
    )
    check(modelling.downloads_to_scores, slow.holdout_scores(downloaded))


def test_weekly_refresh(check, database):
    def build_upsert_sql(target_table, source_sql, key_column, date_expr, price_column):
        return f"""
            WITH winners AS (
                SELECT *, {date_expr} AS day FROM ({source_sql}) WHERE day IS NOT NULL AND {price_column} IS NOT NULL
                QUALIFY landed_at = max(landed_at) OVER (PARTITION BY {key_column}, day))
            FROM (SELECT *, {date_expr} AS day FROM {target_table}) ANTI JOIN winners USING ({key_column}, day)
            UNION ALL BY NAME FROM winners"""

    refreshed = slow.load_daily_series(
        database,
        fuel_feed=build_upsert_sql(
            "fuel_feed",
            FEED_RECORDS_SQL,
            "series_id",
            parse_feed_date("perioden"),
            "benzineeuro95_1",
        ),
        oil_quotes=build_upsert_sql(
            "oil_quotes",
            QUOTE_LINES_SQL,
            "grade_id",
            parse_quote_date("date_text"),
            "price",
        ),
    )
    train_period = slice("2022-01-01", "2023-09-03")
    test_period = slice("2023-09-11", "2023-09-24")
    check(
        modelling.weekly_refresh,
        slow.holdout_scores(refreshed, train_period, test_period),
        1e-8,
    )


def test_robust_fit_minimises_huber_loss(result_of, trains):
    def huber_loss(residuals):
        abs_residuals = np.abs(residuals)
        return np.where(
            abs_residuals <= 0.05, abs_residuals**2 / 2, 0.05 * (abs_residuals - 0.025)
        ).sum()

    fits = [Row(**row) for row in result_of(modelling.robust_fit).to_pylist()]
    assert {fit.series_id: fit.n_obs for fit in fits} == {
        k: len(df) for k, df in trains.items()
    }
    for fit in fits:
        train = trains[fit.series_id]
        design = train[FEATURES].to_numpy()
        target = train.eu95.to_numpy()
        residuals = target - design @ fit.coefficients
        assert fit.huber_loss == pytest.approx(huber_loss(residuals), abs=1e-9)
        assert fit.ols_loss == pytest.approx(
            huber_loss(target - design @ slow.fit(train)), abs=1e-9
        )
        assert fit.huber_loss <= fit.ols_loss
        # The loss is convex, so it is minimal where its residual gradient is orthogonal to every feature.
        gradient = np.clip(residuals, -0.05, 0.05)
        assert (
            np.linalg.norm(design @ (np.linalg.pinv(design, rcond=1e-11) @ gradient))
            < 1e-7
        )


def test_score_report(result_of, scores):
    reports = result_of(tracking.score_report).to_pandas()
    expected = scores[["series_id", "mae", "mse", "r2"]].map(
        lambda value: round(value, 3) + 0
    )
    assert_same_rows(reports.drop(columns="report"), expected)
    for row in reports.itertuples():
        assert row.report == (
            "# Score overview\n\nExperiment: pump-forecast\nModel: ordinary-least-squares\n"
            "Data: prepared/splits\n\nThe scores for the model are:\n"
            f"- Mean absolute error: {row.mae}\n- Mean squared error: {row.mse}\n"
            f"- R-squared: {row.r2 + 0.0}\n\nTime of execution: 20/09/2023 06:30:00\n"
        )


def test_log_metrics(check, database, scores):
    expected = database.sql(
        """SELECT CAST(run_id AS VARCHAR), series_id, experiment, metric,
                  max(metric_value) FILTER (isfinite(metric_value))
           FROM (FROM run_metrics QUALIFY logged_at = max(logged_at) OVER (PARTITION BY run_id, metric))
           JOIN training_runs USING (run_id) GROUP BY ALL"""
    ).fetchall()
    metric_columns = {
        "mean-absolute-error": "mae",
        "mean-squared-error": "mse",
        "r2-score": "r2",
    }
    for row, (metric, column) in product(scores.itertuples(), metric_columns.items()):
        expected.append(
            ("new", row.series_id, "pump-forecast", metric, getattr(row, column))
        )
    check(tracking.log_metrics, expected)


def test_record_runs(check, database, complete, week_ahead):
    expected = database.sql(
        """SELECT CAST(run_id AS VARCHAR), series_id, experiment, model_name, run_status,
                  predict_days, rolling_days, long_lag_days, data_path,
                  (SELECT max(model_version) FROM model_versions AS v WHERE v.run_id = r.run_id),
                  metric, value
           FROM training_runs AS r LEFT JOIN (
               SELECT run_id, metric, max(metric_value) FILTER (isfinite(metric_value)) AS value
               FROM (FROM run_metrics QUALIFY logged_at = max(logged_at) OVER (PARTITION BY run_id, metric))
               GROUP BY ALL) USING (run_id)"""
    ).fetchall()
    latest_versions = dict(
        database.sql(
            "SELECT (series_id, model_name), max(model_version) FROM model_versions GROUP BY 1"
        ).fetchall()
    )
    long_metric_names = ["mean-absolute-error", "mean-squared-error", "r2-score"]
    experiments = {
        ("pump-forecast", "ordinary-least-squares", 14, "prepared/splits"): (
            (complete, TRAIN_PERIOD, TEST_PERIOD, FEATURES, long_metric_names)
        ),
        ("pump-trials", "week-ahead", 7, "prepared/week_ahead"): (
            (week_ahead, WEEK_TRAIN, WEEK_TEST, LAG_FEATURES, ["mae", "mse", "r2"])
        ),
    }
    for (experiment, name, horizon, path), (
        dfs,
        train_period,
        test_period,
        features,
        metrics,
    ) in experiments.items():
        for (key,) in database.sql("SELECT series_id FROM fuel_series").fetchall():
            run = ("new", key, experiment, name)
            settings = (horizon, 7, 14, path)
            if (
                key not in dfs
                or len(dfs[key][train_period]) < 7
                or dfs[key][test_period].empty
            ):
                expected.append((*run, "FAILED", *settings, None, None, None))
                continue
            predictions = slow.predict(
                slow.fit(dfs[key][train_period], features), dfs[key][test_period]
            )
            for metric in zip(
                metrics,
                [
                    slow.mae(predictions),
                    slow.rmse(predictions) ** 2,
                    slow.r2(predictions),
                ],
            ):
                expected.append(
                    (
                        *run,
                        "FINISHED",
                        *settings,
                        latest_versions.get((key, name), 0) + 1,
                        *metric,
                    )
                )
    check(tracking.record_runs, expected, 1e-8)


def test_evaluate_registry(check, database, series):
    versions = database.sql(
        """SELECT model_id, v.series_id, v.model_name, model_version,
                  coalesce(predict_days, 14), coalesce(rolling_days, 7), features, coefficients
           FROM model_versions AS v LEFT JOIN training_runs USING (run_id)"""
    ).fetchall()

    @cache
    def build_test_set(key, horizon, window):
        return slow.with_lags(series[key], horizon, window)[TEST_PERIOD]

    def evaluate_model(key, horizon, window, features, weights):
        n_supported = len(set(features) & set(FEATURES))
        if (
            not 0 < len(features) == len(weights) == n_supported
            or not np.isfinite(np.array(weights, float)).all()
        ):
            return "unusable", 0, None, None, None
        if min(horizon, window) < 1:
            return "bad_settings", 0, None, None, None
        if (
            key not in series
            or (
                test := build_test_set(key, horizon, window).dropna(subset=features)
            ).empty
        ):
            return "no_data", 0, None, None, None
        predictions = slow.predict(pd.Series(weights, features), test)
        return (
            "scored",
            len(predictions),
            slow.mae(predictions),
            slow.rmse(predictions) ** 2,
            slow.r2(predictions),
        )

    expected = [
        (*v[:6], *evaluate_model(v[1], v[4], v[5], v[6] or [], v[7] or []))
        for v in versions
    ]
    check(tracking.evaluate_registry, expected)


def test_register_models(result_of, database, trains):
    name = "ordinary-least-squares"
    expected = database.sql(
        "SELECT series_id, model_name, model_version, 0, features, coefficients FROM model_versions"
    ).fetchall()
    latest_versions = {
        row[0]: row[2] for row in sorted(r[:3] for r in expected) if row[1] == name
    }
    for (key, train), call in product(trains.items(), (1, 2)):
        expected.append(
            (
                key,
                name,
                latest_versions.get(key, 0) + call,
                call,
                FEATURES,
                list(slow.fit(train)),
            )
        )
    actual = result_of(tracking.register_models)
    assert_same_rows(actual, pa.table(list(zip(*expected)), schema=actual.schema), 1e-8)


def test_promote_models(check, database, holdouts):
    champions = database.sql(
        f"""SELECT series_id, (model_version, usable, features, coefficients)
            FROM ({tracking_sql.LATEST_MODELS}) NATURAL JOIN model_versions
            WHERE model_name = 'ordinary-least-squares'"""
    ).fetchall()
    champions, expected = dict(champions), []
    for key, test in holdouts.items():
        version, usable, features, weights = champions.get(
            key, (None, False, None, None)
        )
        champion_mae = (
            slow.mae(slow.predict(pd.Series(weights, features), test))
            if usable
            else None
        )
        promoted = champion_mae is None or champion_mae - slow.mae(test) > 1e-9
        expected.append(
            (
                key,
                version,
                champion_mae,
                slow.mae(test),
                promoted,
                (version or 0) + promoted,
            )
        )
    check(tracking.promote_models, expected)


def test_forest_beats_baseline_on_train_and_has_bounded_test_error(result_of, complete):
    actual = result_of(modelling.nonlinear_challenger).to_pandas()
    splits = {
        (key, split): df[period].rename(
            columns={"eu95": "actual", "eu95_short_lag": "baseline"}
        )
        for key, df in complete.items()
        for split, period in (("train", TRAIN_PERIOD), ("test", TEST_PERIOD))
    }
    expected = pd.concat(splits, names=["series_id", "split"]).reset_index()
    assert_same_rows(actual.iloc[:, :-1], expected[actual.columns[:-1]])
    assert np.isfinite(actual.prediction).all()
    errors = actual[["prediction", "baseline"]].sub(actual.actual, axis=0).abs()
    medians = errors.groupby(actual.split).median()
    assert medians.prediction["train"] < medians.baseline["train"]
    assert medians.prediction["test"] <= 2 * medians.baseline["test"]


def compute_arima_absolute_errors(forecasts, holdouts):
    """Assert that the forecasts cover the same days as OLS and return absolute errors on non-imputed days."""
    actual = forecasts.to_pandas(date_as_object=False)
    ols_df = pd.concat(holdouts, names=["series_id"])
    joined = actual.join(ols_df, on=["series_id", "price_date"], rsuffix="_linear")
    assert sorted(zip(actual.series_id, actual.price_date)) == sorted(ols_df.index)
    assert np.isfinite(joined.prediction).all()
    np.testing.assert_allclose(
        joined.ols_prediction, joined.prediction_linear, atol=1e-8
    )
    observed = joined[~joined.imputed]
    return (
        observed[["prediction", "ols_prediction", "no_change"]]
        .sub(observed.actual, axis=0)
        .abs()
    )


def test_arima_forecasts_same_days_as_ols(result_of, holdouts):
    assert len(
        compute_arima_absolute_errors(
            result_of(modelling.auto_arima_forecast), holdouts
        )
    )


def test_arima_with_spike_masking_beats_naive_forecast(spark, folder, holdouts):
    forecasts = forecast_arima_holdout(
        common.load_observed_days(spark, folder), common.SETTINGS, max_spike=0.25
    )
    errors = compute_arima_absolute_errors(forecasts.toArrow(), holdouts).mean()
    assert errors["prediction"] < errors["no_change"]
