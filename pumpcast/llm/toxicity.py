"""Toxicity scoring with a positive-unlabelled (PU) classifier.

A text's terms are its lower-cased words and their stems. Terms that are significantly more frequent
in confirmed toxic texts than in unlabelled ones become the features, and their weights minimise the
non-negative, class-prior-corrected risk of ``pu_learning``. There is no built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, log, signum, sqrt, when

from pumpcast.llm import pu_learning
from pumpcast.llm.arrays import (
    EncodedWords,
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    distinct_per_row,
    hash_texts,
    unpack_list_array,
    number_values,
    offsets_to_row_indices,
    iter_slices,
    make_sliced_udf,
)
from pumpcast.llm.pu_learning import OptimizerSettings, LinearModel, SparseMatrix
from pumpcast.llm.rows import valid_utf8_text

# Word prefixes of these lengths are also terms, so that inflected forms match.
_STEM_LETTERS = (4, 6)
# Non-alphanumeric ASCII characters separate words; the Unicode punctuation below is trimmed from them.
_SEPARATED = np.array(
    [b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)], np.uint8
)
_PUNCTUATION = "“”„‘’«»…–—¡¿"
# To be a feature, a term must be over-represented in confirmed texts by this many standard errors.
_MIN_SURPLUS = 2.5
# Toxic texts are a minority. Unless false negatives cost more than false positives, rare types are missed.
_MISS_COST = 4.0
# Weights are non-negative, so harmless words can't be used to mask abuse.
_LEARNING = OptimizerSettings(penalty=1e-5, step_size=0.3, min_weight=0.0)
_FEATURES = "array<struct<column: int, value: float>>"


def _hash_terms(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Return the encoded words and each distinct word's term hashes: a row for full words and one per stem length."""
    data, offsets = unpack_binary_array(texts)
    words = EncodedWords.of(
        to_binary_array(_SEPARATED.take(data), offsets).view(pa.string())
    )
    full_words = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    forms = map(
        number_values,
        [
            full_words,
            *[pc.utf8_slice_codeunits(full_words, 0, n) for n in _STEM_LETTERS],
        ],
    )
    terms = [
        hash_texts(form).view(np.int64)[codes] ^ form_index
        for form_index, (codes, form) in enumerate(forms)
    ]
    return words, np.stack(terms)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term, for confirmed texts and for all texts."""
    for batch in batches:
        for positive in (False, True):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["positive"], positive))
            ):
                words, terms = _hash_terms(texts)
                codes, distinct = number_values(terms.ravel())
                term_ids = codes.reshape(terms.shape)[:, words.ids]
                rows = np.tile(offsets_to_row_indices(words.offsets), len(terms))
                doc_freq = np.bincount(
                    distinct_per_row(term_ids.ravel(), rows, len(texts))[0]
                )
                yield pa.record_batch(
                    {
                        "term": distinct,
                        "confirmed": doc_freq * positive,
                        "holders": doc_freq,
                    }
                )


def _select_discriminative_terms(
    examples: DataFrame, prior: float, max_terms: int
) -> pd.Index:
    """Select the terms most over-represented in confirmed texts, by likelihood ratio. Duplicates count once.

    A term that occurs only in toxic texts is ``1 / prior`` times as frequent in the confirmed ones. A term
    must reach the square root of that ratio, since in a large sample even a tiny excess is significant.
    """
    distinct_examples = examples.select("positive", "text").distinct()
    (positive_rate,) = examples.agg(avg(col("positive").cast("int"))).first()
    if positive_rate in (None, 0, 1):
        return pd.Index([], dtype=np.int64)
    counts = distinct_examples.mapInArrow(
        _count_document_frequencies, "term long, confirmed long, holders long"
    )
    doc_freq = F.sum("holders")
    positive_freq = F.sum("confirmed")
    g_statistic = sum(
        when(
            observed > 0, 2 * observed * log(observed / (expected_rate * doc_freq))
        ).otherwise(0)
        for observed, expected_rate in [
            (positive_freq, positive_rate),
            (doc_freq - positive_freq, 1 - positive_rate),
        ]
    )
    z_score = signum(positive_freq - positive_rate * doc_freq) * sqrt(
        F.abs(g_statistic)
    )
    meets_min_ratio = positive_freq / positive_rate * prior**0.5 >= (
        doc_freq - positive_freq
    ) / (1 - positive_rate)
    term_scores = counts.groupBy("term").agg(
        when(meets_min_ratio, z_score).alias("surplus")
    )
    significant = term_scores.where(col("surplus") >= _MIN_SURPLUS)
    return pd.Index(
        significant.orderBy(desc("surplus"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _extract_term_features(texts: pa.Array, vocabulary: pd.Index) -> pa.ListArray:
    """Return each text's vocabulary terms, weighted by the square root of their smoothed frequency per 100 words."""
    words, terms = _hash_terms(texts)
    term_ids = (
        vocabulary.get_indexer(terms.ravel())
        .astype(np.int32)
        .reshape(terms.shape)[:, words.ids]
    )
    form_indices, positions = np.nonzero(term_ids >= 0)
    rows = offsets_to_row_indices(words.offsets)[positions]
    columns, offsets, counts = distinct_per_row(
        term_ids[form_indices, positions], rows, len(texts)
    )
    values = np.sqrt(
        100 * counts / (100 + np.diff(words.offsets)[offsets_to_row_indices(offsets)])
    )
    fields = [columns.astype(np.int32), values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["column", "value"])
    return to_list_array(entries, offsets)


def _to_sparse_matrix(
    term_features: pa.ListArray, vocabulary: pd.Index
) -> SparseMatrix:
    entries, offsets = unpack_list_array(term_features)
    columns, values = (field.to_numpy() for field in entries.flatten())
    return SparseMatrix(
        offsets_to_row_indices(offsets),
        columns.astype(np.intp),
        values,
        (len(term_features), len(vocabulary)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of discriminative terms and the linear classifier trained on them."""

    vocabulary: pd.Index
    classifier: LinearModel

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.classifier.scores(
                _to_sparse_matrix(
                    _extract_term_features(texts, self.vocabulary), self.vocabulary
                )
            )
        )


def fit(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 10_000,
    max_terms: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on confirmed toxic documents and on unlabelled ones, of which a fraction ``prior`` is toxic.

    At most ``max_examples`` rows are sampled from each input by id hash, and the model has at
    most ``max_terms`` features. If either input is empty, every text will score ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    examples = pu_learning.sample_examples(
        confirmed, unlabelled, max_examples, id_col, text_col
    )
    vocabulary = _select_discriminative_terms(examples, prior, max_terms)
    term_features, positive = pu_learning.collect_examples(
        examples,
        lambda texts: _extract_term_features(texts, vocabulary),
        _FEATURES,
        max_examples,
    )
    features = _to_sparse_matrix(term_features, vocabulary)
    classifier = pu_learning.fit_non_negative_pu(
        features, positive, prior, _LEARNING, _MISS_COST
    )
    return ToxicityModel(vocabulary, classifier)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a document-level toxicity score from 0 to 1, replacing any column named ``score_col``.

    Null and empty texts score the same as any text without vocabulary terms, and identical texts get
    identical scores. All rows are preserved, and no shuffle is needed.
    """
    return docs.withColumn(
        score_col, make_sliced_udf(model.scores, "double")(valid_utf8_text(text_col))
    )
