"""Positive-unlabelled (PU) learning: train a text classifier without negative examples.

If a fraction ``prior`` of the unlabelled texts is positive, the loss on negatives equals the loss on
unlabelled texts minus ``prior`` times the loss on positives. This estimator is unbiased, but
overfitting drives it negative, so it is clamped at zero (Kiryo et al., 2017). Models are trained
with NumPy on a bounded sample and then applied to every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pumpcast.files import materialize
from pumpcast.llm.arrays import make_sliced_udf
from pumpcast.llm.rows import valid_utf8_text

_OPTIMIZER_STEPS = 300


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format that supports left and right vector multiplication."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer to ``__rmatmul__`` for ``vector @ matrix``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


Matrix = np.ndarray | SparseMatrix


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier with a sigmoid output, giving scores from 0 to 1."""

    weights: np.ndarray
    bias: float

    def scores(self, features: Matrix) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((features @ self.weights + self.bias) / 2)


@dataclass(frozen=True)
class OptimizerSettings:
    """Optimizer hyperparameters: L2 ``penalty``, initial learning rate and lower bound on the weights."""

    penalty: float
    step_size: float = 0.1
    min_weight: float = -np.inf


def _fit_adam(
    features: Matrix,
    grad_fn: Callable[[np.ndarray], np.ndarray],
    settings: OptimizerSettings,
) -> LinearModel:
    """Fit with Adam and learning rate decay. ``grad_fn`` maps scores to the loss gradient for each logit."""
    parameters, first_moment, second_moment = np.zeros((3, features.shape[1] + 1))
    for step in range(1, _OPTIMIZER_STEPS + 1):
        logit_grads = grad_fn(
            LinearModel(parameters[:-1], parameters[-1]).scores(features)
        )
        gradient = np.append(
            logit_grads @ features + settings.penalty * parameters[:-1],
            logit_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= settings.step_size * (1 - step / _OPTIMIZER_STEPS) * direction
        parameters[:-1] = parameters[:-1].clip(settings.min_weight)
    return LinearModel(parameters[:-1], float(parameters[-1]))


def compute_risks(
    scores: np.ndarray, positive: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return the positive-class risk and an unbiased negative-class risk estimate under sigmoid loss."""
    return (
        prior * (1 - scores[positive].mean()),
        scores[~positive].mean() - prior * scores[positive].mean(),
    )


def fit_non_negative_pu(
    features: Matrix,
    positive: np.ndarray,
    prior: float,
    settings: OptimizerSettings,
    false_negative_cost: float = 1.0,
) -> LinearModel:
    """Minimise the non-negative PU risk, with ``false_negative_cost`` relative to a false positive.

    If there are no positive rows or no unlabelled rows, the model always predicts ``prior``.
    """
    if positive.all() or not positive.any():
        return LinearModel(
            np.zeros(features.shape[1]),
            float(np.log((prior + 1e-12) / (1 - prior + 1e-12))),
        )
    positive_risk_grad = -prior * positive / positive.sum()
    negative_risk_grad = positive_risk_grad + ~positive / (~positive).sum()
    total_risk_grad = false_negative_cost * positive_risk_grad + negative_risk_grad

    def compute_logit_grads(scores: np.ndarray) -> np.ndarray:
        is_overfitting = compute_risks(scores, positive, prior)[1] < 0
        return (
            scores
            * (1 - scores)
            * (-negative_risk_grad if is_overfitting else total_risk_grad)
        )

    return _fit_adam(features, compute_logit_grads, settings)


def estimate_prior(
    features: Matrix, positive: np.ndarray, settings: OptimizerSettings
) -> float:
    """Estimate the positive fraction of the unlabelled rows by best-bin estimation (Garg et al., 2021).

    Rows are split into two folds, each scored by a positive-vs-unlabelled model trained on the other.
    The top-scoring unlabelled rows are assumed positive, so the prior is the fraction of unlabelled
    rows in the top bin divided by the fraction of known positives in it. Returns 0.5 if there are too
    few rows.
    """
    first_fold, scores = (
        np.where(positive, positive.cumsum(), (~positive).cumsum()) % 2 == 0,
        0.0,
    )
    if min(positive.sum(), (~positive).sum()) < 2:
        return 0.5
    for train_mask in (first_fold, ~first_fold):
        weights = train_mask / np.where(positive, positive.sum(), (~positive).sum())
        model = _fit_adam(
            features,
            lambda scores, weights=weights: weights * (scores - positive),
            settings,
        )
        scores = np.where(train_mask, scores, model.scores(features))
    labelled = np.sort(scores[positive])
    unlabelled = np.sort(scores[~positive])
    labelled_above, unlabelled_above = (
        1 - np.searchsorted(s, labelled) / len(s) for s in (labelled, unlabelled)
    )
    uncertainty = sum(
        np.sqrt(np.log(40) / (2 * len(sample))) for sample in (labelled, unlabelled)
    )
    best_bin = np.argmin((unlabelled_above + uncertainty) / labelled_above)
    return float(min(unlabelled_above[best_bin] / labelled_above[best_bin], 1))


def sample_examples(
    positives: DataFrame,
    unlabelled: DataFrame,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample about ``max_examples`` full texts from each input, or all of them if there are fewer.

    Returns the columns ``positive``, ``draw`` and ``text``.
    """

    def sample_docs(docs: DataFrame, positive: bool) -> DataFrame:
        draw = pmod(xxhash64(id_col), lit(1 << 53)) / (1 << 53)
        sampled = docs.filter(draw * docs.count() < max_examples)
        return sampled.select(lit(positive), draw, valid_utf8_text(text_col)).toDF(
            "positive", "draw", "text"
        )

    return materialize(
        sample_docs(positives, True).union(sample_docs(unlabelled, False))
    )


def collect_examples(
    examples: DataFrame,
    featurize: Callable[[pa.Array], pa.Array],
    feature_type: str,
    max_examples: int,
) -> tuple[pa.Array, np.ndarray]:
    """Collect features and a positive mask to the driver, for at most ``max_examples`` rows per label."""
    features = make_sliced_udf(featurize, feature_type)("text")
    featurized = materialize(
        examples.select("positive", "draw", features.alias("description"))
    )
    subsets = [
        featurized.filter(cond).orderBy("draw", "description")
        for cond in ("positive", "NOT positive")
    ]
    table = pa.concat_tables(
        [subset.limit(max_examples).toArrow() for subset in subsets]
    )
    return table["description"].combine_chunks(), table["positive"].to_numpy()
