"""Automatic ARIMA model selection and fitting for each daily series, with one covariate.

A series is differenced if the KPSS test rejects level stationarity (Kwiatkowski et al., 1992).
Every identifiable combination of order and covariate lags is then estimated by two-stage
least squares (Hannan and Rissanen, 1982), and the stable model with the lowest corrected AIC is
used to forecast. If none qualifies, the fallback is ARIMA(0,1,0), which carries the last value forward.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, posexplode
from pyspark.sql.pandas.types import to_arrow_schema

from pumpcast.config import DAY, SERIES
from pumpcast.operators.regression import solve_least_squares, result_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_AR_ORDER, MAX_MA_ORDER = 3, 2
# Candidate covariate window lengths in days, including the current day; 0 omits the covariate.
COVARIATE_DAYS = (0, 1, 8, 15)

_ROWS_PER_PARAMETER = 4
_LONG_AR_ORDER = 10
_KPSS_LIMIT = 0.463
_TOO_LARGE_TO_SQUARE = 1e140
_WELL_CONDITIONED = 1e10


class _Model(NamedTuple):
    aicc: float
    ar: np.ndarray
    ma: np.ndarray
    outside: np.ndarray
    residuals: np.ndarray


def _lag_matrix(values: np.ndarray, count: int) -> np.ndarray:
    """Return a matrix whose column j is ``values`` lagged by j + 1 rows, zero-padded at the start."""
    padded = np.append(np.zeros(count), values)
    return padded[np.arange(len(values))[:, None] + np.arange(count - 1, -1, -1)]


def _is_nonstationary(values: np.ndarray) -> bool:
    """Return whether the KPSS test rejects level stationarity at the 5% significance level."""
    n, centred = len(values), values - values.mean()
    n_lags = int(4 * (n / 100) ** 0.25)
    weights = 1 - np.arange(1, n_lags + 1) / (n_lags + 1)
    long_run_variance = (
        centred @ centred + 2 * centred @ _lag_matrix(centred, n_lags) @ weights
    ) / n
    return bool(
        (np.cumsum(centred) ** 2).sum() >= _KPSS_LIMIT * n**2 * long_run_variance
    )


def _has_stable_roots(weights: np.ndarray) -> bool:
    return bool(np.all(np.abs(np.roots(np.append(1.0, -weights))) < 1))


def _fit_subsets(
    design: np.ndarray, target: np.ndarray, column_masks: np.ndarray
) -> np.ndarray:
    """Fit least-squares weights for each row of ``column_masks``, with zeros for the excluded columns.

    No subset is worse conditioned than the full design matrix, so one batched solve usually suffices.
    """
    gram = design.T @ design
    eigenvalues = np.linalg.eigvalsh(gram)
    if len(eigenvalues) and eigenvalues[0] > eigenvalues[-1] / _WELL_CONDITIONED > 0:
        systems = np.where(
            column_masks[:, :, None] & column_masks[:, None, :], gram, np.eye(len(gram))
        )
        return np.linalg.solve(systems, (column_masks * (target @ design))[:, :, None])[
            :, :, 0
        ]
    weights = np.zeros(column_masks.shape)
    for row, columns in zip(weights, column_masks):
        subset = np.ascontiguousarray(design[:, columns])
        row[columns] = np.linalg.lstsq(subset.T @ subset, target @ subset, rcond=1e-12)[
            0
        ]
    return weights


def _fit_candidates(values: np.ndarray, exog: np.ndarray) -> Iterator[_Model]:
    """Yield all identifiable models, fitted on the same rows so that their AICc scores are comparable."""
    max_lags = len(values) // (2 * _ROWS_PER_PARAMETER)
    ar_lags = _lag_matrix(values, min(max_lags, _LONG_AR_ORDER))
    exog = exog[:, :max_lags]
    burn_in = max(ar_lags.shape[1], exog.shape[1]) + min(max_lags, MAX_MA_ORDER) or 1
    shocks = np.zeros((len(values), 0))
    if max_lags > MAX_AR_ORDER:
        long_design = np.hstack([ar_lags, exog])
        long_fit = solve_least_squares(long_design[burn_in:], values[burn_in:])
        shocks = _lag_matrix(values - long_design @ long_fit.coefficients, MAX_MA_ORDER)
    blocks = (ar_lags[burn_in:, :MAX_AR_ORDER], shocks[burn_in:], exog[burn_in:])
    n = len(values) - burn_in
    widths = [block.shape[1] for block in blocks]
    orders = np.array(
        list(product(range(MAX_AR_ORDER + 1), range(MAX_MA_ORDER + 1), COVARIATE_DAYS))
    )
    orders = orders[
        (orders <= widths).all(axis=1)
        & (n >= _ROWS_PER_PARAMETER * (orders.sum(axis=1) + 1))
    ]
    if not len(orders):
        return
    design = np.hstack(blocks)
    k = orders.sum(axis=1) + 1
    column_masks = np.hstack(
        [np.arange(width) < orders[:, [i]] for i, width in enumerate(widths)]
    )
    weights = _fit_subsets(design, values[burn_in:], column_masks)
    residuals = values[burn_in:] - weights @ design.T
    aicc = n * np.log(np.maximum((residuals**2).mean(axis=1), 1e-20)) + 2 * k * n / (
        n - k - 1
    )
    ar, ma, exog_weights = np.split(weights, np.cumsum(widths[:2]), axis=1)
    for i, (p, q, days) in enumerate(orders.tolist()):
        yield _Model(
            aicc[i], ar[i, :p], ma[i, :q], exog_weights[i, :days], residuals[i]
        )


def _random_walk_forecast(history: np.ndarray, steps: int) -> dict:
    orders = {
        "ar_order": 0,
        "diff_order": 1,
        "ma_order": 0,
        "covariate_days": 0,
        "aicc": None,
    }
    return orders | {"forecast": np.full(steps, history[-1])}


def forecast_series(history: np.ndarray, covariate: np.ndarray) -> dict:
    """Return the selected order and a forecast for each day that ``covariate`` extends beyond ``history``."""
    n = len(history)
    if not np.abs(np.append(history, covariate)).max() < _TOO_LARGE_TO_SQUARE:
        return _random_walk_forecast(history, len(covariate) - n)
    if differenced := _is_nonstationary(history):
        values, regressor = (np.diff(x, prepend=x[0]) for x in (history, covariate))
    else:
        values = history - history.mean()
        regressor = covariate - covariate[:n].mean()
    exog = np.column_stack([regressor, _lag_matrix(regressor, max(COVARIATE_DAYS) - 1)])
    ranked = sorted(
        _fit_candidates(values, exog[:n]), key=lambda candidate: candidate.aicc
    )
    model = next(
        (
            model
            for model in ranked
            if _has_stable_roots(model.ar) and _has_stable_roots(-model.ma)
        ),
        None,
    )
    if model is None:
        return _random_walk_forecast(history, len(covariate) - n)

    path = list(values[::-1][:MAX_AR_ORDER])
    shocks = list(model.residuals[::-1][:MAX_MA_ORDER])
    for exog_effect in exog[n:, : len(model.outside)] @ model.outside:
        path.insert(
            0,
            exog_effect
            + model.ar @ path[: len(model.ar)]
            + model.ma @ shocks[: len(model.ma)],
        )
        shocks.insert(0, 0.0)
    predictions = np.array(path[::-1][MAX_AR_ORDER:])
    return {
        "ar_order": len(model.ar),
        "diff_order": int(differenced),
        "ma_order": len(model.ma),
        "covariate_days": len(model.outside),
        "aicc": model.aicc,
        "forecast": (
            history[-1] + np.cumsum(predictions)
            if differenced
            else history.mean() + predictions
        ),
    }


def auto_arima(
    daily: DataFrame,
    label: str,
    covariate: str,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
) -> DataFrame:
    """Forecast the trailing days where ``label`` is null from the preceding history.

    Dates must have no gaps and the covariate no nulls. Returns one row per series and forecast day,
    with the selected order and ``steps_ahead``. A single observed day is sufficient.
    """
    order_fields = (
        "ar_order int, diff_order int, ma_order int, covariate_days int, aicc double"
    )
    schema = result_schema(
        daily, keys, f"{order_fields}, origin date, forecast array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def forecast_group(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(date_col)
        history = rows[label].drop_null().to_numpy()
        covariate_values = rows[covariate].to_numpy()
        if not len(history):
            return arrow_schema.empty_table()
        key_values = {name: value.as_py() for name, value in zip(keys, key)}
        origin = {"origin": rows[date_col][len(history) - 1].as_py()}
        return pa.Table.from_pylist(
            [key_values | origin | forecast_series(history, covariate_values)],
            arrow_schema,
        )

    models = (
        daily.select(*keys, date_col, label, covariate)
        .groupBy(*keys)
        .applyInArrow(forecast_group, schema)
    )
    return (
        models.select("*", posexplode("forecast").alias("step", "prediction"))
        .withColumn("steps_ahead", col("step") + 1)
        .withColumn(date_col, date_add("origin", "steps_ahead"))
        .drop("origin", "forecast", "step")
    )
