"""Quality scoring with a classifier trained on trusted documents and unlabelled web text.

Features are language-independent: character class ratios, word and line lengths, and repetition.
Each feature is binned at its quantiles so that a linear model can fit a non-linear response. The
fraction of high-quality web text (the class prior) is unknown, so it is estimated first. Training
then minimises the non-negative risk from ``pu_learning``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pumpcast.llm import pu_learning
from pumpcast.llm.arrays import (
    EncodedWords,
    to_list_array,
    unpack_binary_array,
    distinct_per_row,
    hash_ngrams,
    offsets_to_row_indices,
    reduce_rows,
    make_sliced_udf,
)
from pumpcast.llm.pu_learning import OptimizerSettings, LinearModel
from pumpcast.llm.rows import valid_utf8_text

_KINDS_OF_CHARACTER = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_ends": "\n",
    "stops_and_commas": ".,",
    "symbols": "".join(sorted(set(string.punctuation) - set(".,"))),
}
_PHRASE_WORDS = (2, 5)
MEASURES = (
    *_KINDS_OF_CHARACTER,
    "words",
    "bytes_per_word",
    "short_words",
    "commonest_word",
    "repeated_words",
    *[f"repeated_{width}_word_phrases" for width in _PHRASE_WORDS],
)
# Bin edges are concentrated in the tails, where low-quality texts fall.
_QUANTILES = (
    0.01,
    0.02,
    0.04,
    0.07,
    0.1,
    0.2,
    0.5,
    0.8,
    0.85,
    0.88,
    0.9,
    0.92,
    0.94,
    0.96,
    0.98,
    0.99,
)


def compute_quality_features(texts: pa.Array) -> np.ndarray:
    """Compute ``MEASURES`` over each full text, one per column. All but the two lengths are ratios."""
    data, offsets = unpack_binary_array(texts)
    words = EncodedWords.of(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    rows = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()

    def count_characters(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))

    def count_repeated_ngrams(width: int) -> np.ndarray:
        ngrams = (hash_ngrams(hashes, width) >> np.uint64(32)).astype(np.int64)
        same_row = rows[: len(ngrams)] == rows[width - 1 :]
        _, distinct_offsets, counts = distinct_per_row(
            ngrams[same_row], rows[width - 1 :][same_row], len(texts)
        )
        return reduce_rows(np.add, counts - 1, distinct_offsets)

    _, distinct_offsets, counts = distinct_per_row(words.ids, rows, len(texts))
    is_short = np.diff(unpack_binary_array(words.distinct)[1]) <= 3
    per_word = [
        n_bytes,
        reduce_rows(np.add, is_short[words.ids], words.offsets),
        reduce_rows(np.maximum, counts - 1, distinct_offsets),
        n_words - np.diff(distinct_offsets),
        *map(count_repeated_ngrams, _PHRASE_WORDS),
    ]
    per_byte = list(map(count_characters, _KINDS_OF_CHARACTER.values()))
    return np.column_stack(
        [*(per_byte / n_bytes.clip(1)), n_words, *(per_word / n_words.clip(1))]
    )


def _features(metrics: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Encode each metric as binary indicators of the bin edges it crosses, outwards from the median."""
    metrics = metrics[:, None, :]
    is_upper = np.array(_QUANTILES)[:, None] >= 0.5
    return (
        np.where(is_upper, metrics > bin_edges, metrics < bin_edges)
        .reshape(-1, bin_edges.size)
        .astype(float)
    )


@dataclass(frozen=True)
class QualityModel:
    """Fitted bin edges (``steps``), classifier and estimated high-quality fraction of unlabelled texts."""

    steps: np.ndarray
    classifier: LinearModel
    prior: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.classifier.scores(
                _features(compute_quality_features(texts), self.steps)
            )
        )


def fit(
    trusted: DataFrame,
    unlabelled: DataFrame,
    max_examples: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on at most ``max_examples`` documents from each input, sampled by id hash.

    If either input is empty, the model scores every text 0.5.
    """

    def featurize(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            compute_quality_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(MEASURES),
        )

    examples = pu_learning.sample_examples(
        trusted, unlabelled, max_examples, id_col, text_col
    )
    raw_features, positive = pu_learning.collect_examples(
        examples, featurize, "array<double>", max_examples
    )
    metrics = raw_features.flatten().to_numpy().reshape(-1, len(MEASURES))
    web_metrics = metrics[~positive]
    bin_edges = np.quantile(
        web_metrics if len(web_metrics) else np.zeros((1, len(MEASURES))),
        _QUANTILES,
        axis=0,
    )
    features = _features(metrics, bin_edges)
    prior = pu_learning.estimate_prior(
        features, positive, OptimizerSettings(penalty=1e-2)
    )
    classifier = pu_learning.fit_non_negative_pu(
        features, positive, prior, OptimizerSettings(penalty=1e-3)
    )
    return QualityModel(bin_edges, classifier, prior)


def score(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add or replace ``score_col`` with a quality score from 0 to 1, computed over the full text.

    Null and empty texts are scored with all metrics at 0, and identical texts get the same score. No
    rows are dropped and no shuffle is needed.
    """
    return docs.withColumn(
        score_col, make_sliced_udf(model.scores, "double")(valid_utf8_text(text_col))
    )
