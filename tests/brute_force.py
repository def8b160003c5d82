"""Reference implementations of the models, computed per series with pandas and a pseudo-inverse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from pumpcast.config import ALL_FEATURES
from pumpcast.queries.common_sql import build_query
from pumpcast.queries.preparation_sql import RESAMPLE_DAILY
from tests.support import run_sql

TRAIN_PERIOD = slice("2022-01-01", "2023-08-20")
TEST_PERIOD = slice("2023-08-28", "2023-09-10")


def load_daily_series(database, **overrides: str) -> dict[int, pd.DataFrame]:
    """Load each series' daily maxima with no missing dates. ``overrides`` maps landing tables to replacement SQL."""
    sql = RESAMPLE_DAILY
    if overrides:
        override_ctes = [f"{name} AS (FROM new_{name})" for name in overrides]
        inner = build_query(*override_ctes, f"FROM ({sql})")
        sql = build_query(
            *[f"new_{name} AS ({q})" for name, q in overrides.items()],
            f"FROM ({inner})",
        )
    df = run_sql(database, sql).to_pandas(date_as_object=False).set_index("price_date")
    return {
        key: daily_df.drop(columns="series_id").sort_index()
        for key, daily_df in df.groupby("series_id")
    }


def features(
    daily_df: pd.DataFrame, horizon: int = 14, window: int = 7, spacing: int = 7
) -> pd.DataFrame:
    """Add lag features and drop the days where any feature is missing."""
    return with_lags(daily_df, horizon, window, spacing).dropna()


def with_lags(
    daily_df: pd.DataFrame, horizon: int, window: int, spacing: int = 7
) -> pd.DataFrame:
    df = daily_df.interpolate().assign(imputed=daily_df["eu95"].isna()).dropna()
    lag_columns = {"no_change": df["eu95"].shift(horizon)}
    for measure in ("oil", "eu95"):
        rolling_mean = sum(df[measure].shift(lag) for lag in range(window)) / window
        short_lag = rolling_mean.shift(horizon)
        long_lag = rolling_mean.shift(horizon + spacing)
        lag_columns |= {
            f"{measure}_short_lag": short_lag,
            f"{measure}_long_lag": long_lag,
        }
        lag_columns[f"{measure}_delta"] = long_lag - short_lag
    return df.assign(**lag_columns)


def fit(df: pd.DataFrame, feature_names: Sequence[str] = ALL_FEATURES) -> pd.Series:
    pseudo_inverse = np.linalg.pinv(df[list(feature_names)].to_numpy(), rcond=1e-6)
    return pd.Series(pseudo_inverse @ df["eu95"].to_numpy(), list(feature_names))


def predict(model: pd.Series, df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(prediction=df[model.index] @ model, actual=df["eu95"])


def mae(df: pd.DataFrame) -> float:
    return (df["actual"] - df["prediction"]).abs().mean()


def rmse(df: pd.DataFrame) -> float:
    return ((df["actual"] - df["prediction"]) ** 2).mean() ** 0.5


def r2(df: pd.DataFrame) -> float:
    if len(df) == 1:
        return np.nan
    if np.ptp(df["actual"]) < 1e-9:
        return float(rmse(df) ** 2 < 1e-12)
    return 1 - rmse(df) ** 2 / df["actual"].var(ddof=0)


def folds(train_df: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, pd.DataFrame]]:
    """Yield each fold's index, training rows and validation rows, or nothing if the series is too short."""
    fold_size = len(train_df) // 6
    starts = [len(train_df) - remaining * fold_size for remaining in (5, 4, 3, 2, 1)]
    if fold_size and starts[0] - 7 >= 7:
        for fold, start in enumerate(starts):
            yield fold, train_df.iloc[: start - 7], train_df.iloc[
                start : start + fold_size
            ]


def backtest(
    train_df: pd.DataFrame, feature_names: Sequence[str] = ALL_FEATURES
) -> list[pd.DataFrame]:
    """Return the rounded validation predictions for each fold."""
    predictions = []
    for fold, fit_df, validation_df in folds(train_df):
        validation_df = predict(fit(fit_df, feature_names), validation_df)
        rounded = [round(value, 3) for value in validation_df["prediction"].tolist()]
        predictions.append(
            validation_df.assign(prediction=rounded, fold=fold, n_fit=len(fit_df))
        )
    return predictions


def holdout_scores(
    series: dict[int, pd.DataFrame],
    train: slice = TRAIN_PERIOD,
    test: slice = TEST_PERIOD,
) -> pd.DataFrame:
    scores = []
    for series_id, daily_df in series.items():
        df = features(daily_df)
        if len(df[train]) >= 7 and len(df[test]):
            pred_df = predict(fit(df[train]), df[test])
            scores.append(
                (
                    series_id,
                    len(df[train]),
                    len(pred_df),
                    mae(pred_df),
                    rmse(pred_df) ** 2,
                    r2(pred_df),
                )
            )
    return pd.DataFrame(
        scores, columns=["series_id", "n_train", "n_test", "mae", "mse", "r2"]
    )
