"""Robust regression with the Huber loss: quadratic for small residuals, linear for large ones."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from pumpcast.config import SERIES
from pumpcast.operators.columns import drop_incomplete
from pumpcast.operators.regression import to_matrix, solve_least_squares, result_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Truncate only singular values at the level of rounding error, so the solver finds the true minimum.
_NOISE_TOLERANCE = 1e-11
_GRADIENT_TOLERANCE = 1e-12


def huber_loss(residuals: np.ndarray, threshold: float) -> float:
    """Return the total Huber loss: half the squared residual up to the threshold, and linear beyond it."""
    clipped = np.clip(residuals, -threshold, threshold)
    return float(clipped @ (residuals - clipped / 2))


def _exact_line_search(
    residuals: np.ndarray, direction: np.ndarray, threshold: float
) -> float:
    """Return the optimal step size. The slope is linear between points where a residual crosses the threshold."""

    def compute_slope(step: float) -> float:
        return -np.clip(residuals - step * direction, -threshold, threshold) @ direction

    nonzero_mask = direction != 0
    breakpoints = (residuals[nonzero_mask] + [[-threshold], [threshold]]) / direction[
        nonzero_mask
    ]
    steps = np.append(0.0, np.sort(breakpoints[breakpoints > 0]))
    upper_index = bisect_left(steps, 0.0, key=compute_slope)
    bracket = steps[max(upper_index - 1, 0) : upper_index + 1]
    return float(np.interp(0.0, [compute_slope(step) for step in bracket], bracket))


def minimise_huber(
    design: np.ndarray,
    target: np.ndarray,
    initial_coefficients: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, int]:
    """Minimise the Huber loss with Newton's method, returning the coefficients and iteration count.

    The loss is piecewise quadratic, so this reaches the exact minimum once the outliers are identified
    (Madsen and Nielsen, 1990), whereas iterative reweighting only converges asymptotically.
    There is no iteration limit: it stops when the gradient vanishes or the loss stops decreasing.
    """
    u, s, vt = np.linalg.svd(design, full_matrices=False)
    rank_mask = s > _NOISE_TOLERANCE * s[0]
    basis = u[:, rank_mask]
    basis_to_coefficients = vt[rank_mask].T / s[rank_mask]
    coefficients = initial_coefficients
    residuals = target - design @ initial_coefficients
    for n_iter in count(1):
        gradient = np.clip(residuals, -threshold, threshold) @ basis
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        inliers = basis[np.abs(residuals) <= threshold]
        hessian = inliers.T @ inliers + 1e-9 * np.eye(len(gradient))
        direction = np.linalg.solve(hessian, gradient)
        direction *= _exact_line_search(residuals, basis @ direction, threshold)
        new_coefficients = coefficients + basis_to_coefficients @ direction
        new_residuals = target - design @ new_coefficients
        if not huber_loss(new_residuals, threshold) < huber_loss(residuals, threshold):
            break
        coefficients = new_coefficients
        residuals = new_residuals
    return coefficients, n_iter


def huber_fit(
    daily_df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float,
    keys: Sequence[str] = SERIES,
    min_rows: int = 1,
) -> DataFrame:
    """Fit one Huber model per daily series, reporting its ``huber_loss`` and that of the OLS fit."""
    model_ddl = (
        "n_obs bigint, huber_loss double, ols_loss double, coefficients array<double>"
    )
    schema = result_schema(daily_df, keys, f"{model_ddl}, n_rounds int")
    arrow_schema = to_arrow_schema(schema)

    def fit_series(key: tuple, rows: pa.Table) -> pa.Table:
        design = to_matrix(rows, features)
        target = rows[label].to_numpy()
        ols_solution = solve_least_squares(design, target)
        coefficients = ols_solution.coefficients
        n_iter = 0
        if ols_solution.rank:
            coefficients, n_iter = minimise_huber(
                design, target, ols_solution.coefficients, threshold
            )
        model = {name: value.as_py() for name, value in zip(keys, key)} | {
            "n_obs": len(target),
            "huber_loss": huber_loss(target - design @ coefficients, threshold),
            "ols_loss": huber_loss(
                target - design @ ols_solution.coefficients, threshold
            ),
            "coefficients": coefficients,
            "n_rounds": n_iter,
        }
        return pa.Table.from_pylist([model], arrow_schema)

    complete_df = drop_incomplete(daily_df, [*features, label]).select(
        *keys, *features, label
    )
    models_df = complete_df.groupBy(*keys).applyInArrow(fit_series, schema)
    return models_df.where(col("n_obs") >= min_rows).withColumn(
        "features", lit(list(features))
    )
