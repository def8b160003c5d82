"""Test that the positive-unlabeled (PU) classifiers generalize to unseen texts."""

from __future__ import annotations

import io
import pickle
import random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from pumpcast.llm import pu_learning, quality, queries, toxicity
from pumpcast.llm.pu_learning import OptimizerSettings
from tests.llm.corpora import create_corpus, random_words, with_conflicting_columns

QUERIES = [
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    (queries.quality_scores, "quality", 4, 2, 0.7),
]


class PackageBlockingUnpickler(pickle.Unpickler):
    """Unpickler that simulates an executor without this package installed."""

    def find_class(self, module, name):
        assert not module.startswith(
            "pumpcast"
        ), f"{module}.{name} would have to be installed"
        return super().find_class(module, name)


def generate_positive_unlabeled_data(prior, count=2000, features=5):
    """Return a feature matrix, a mask of labeled positives and the ground-truth labels."""
    rng = np.random.default_rng(1)
    is_labeled = np.arange(2 * count) < count
    y_true = is_labeled | (rng.random(2 * count) < prior)
    centroids = np.outer(y_true - 0.5, 6 * np.eye(features)[0])
    return rng.normal(size=(2 * count, features)) + centroids, is_labeled, y_true


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.85])
def test_recovers_class_prior_and_labels(prior):
    features, is_labeled, y_true = generate_positive_unlabeled_data(prior)
    estimated_prior = pu_learning.estimate_prior(
        features, is_labeled, OptimizerSettings(1e-3)
    )
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    scores = pu_learning.fit_non_negative_pu(
        features, is_labeled, estimated_prior, OptimizerSettings(1e-3)
    ).scores(features)
    assert np.mean((scores >= 0.5) == y_true) > 0.98


def test_risk_stays_non_negative_for_overparameterized_model():
    features, is_labeled, _ = generate_positive_unlabeled_data(
        0.5, count=50, features=400
    )
    scores = pu_learning.fit_non_negative_pu(
        features, is_labeled, 0.5, OptimizerSettings(1e-4, 0.01)
    ).scores(features)
    assert pu_learning.compute_risks(scores, is_labeled, 0.5)[1] > -0.01


def test_learns_rare_predictive_terms_despite_common_terms():
    _, is_labeled, y_true = generate_positive_unlabeled_data(0.1)
    rng = np.random.default_rng(2)
    common_terms = (
        rng.random((len(is_labeled), 200)) < np.where(y_true, 0.32, 0.3)[:, None]
    )
    features = np.column_stack(
        [
            common_terms,
            np.eye(10)[rng.integers(10, size=len(is_labeled))] * y_true[:, None],
        ]
    )
    model = pu_learning.fit_non_negative_pu(
        features, is_labeled, 0.1, toxicity._LEARNING, toxicity._MISS_COST
    )
    assert np.mean((model.scores(features) >= 0.5) == y_true) > 0.97


def test_sample_size_is_bounded_with_identical_ids(spark):
    docs_df = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    examples_df = pu_learning.sample_examples(docs_df, docs_df, 100, "doc_id", "text")
    assert 150 < examples_df.count() < 250
    same_id_df = docs_df.selectExpr("false AS positive", "0d AS draw", "text")
    _, is_positive = pu_learning.collect_examples(
        examples_df.union(same_id_df), lambda texts: texts, "string", 50
    )
    assert (is_positive.sum(), (~is_positive).sum()) == (50, 50)


def test_computes_quality_features():
    features = quality.compute_quality_features(
        pa.array(["", "A b A b A\nlong, 1#", "x"])
    )
    per_byte = np.array([3, 1, 1, 1, 1]) / 18
    per_word = np.array([18, 6, 2, 3, 2, 0]) / 7
    np.testing.assert_allclose(
        features[:2], [np.zeros(len(quality.MEASURES)), [*per_byte, 7, *per_word]]
    )


@pytest.mark.parametrize("operator", [toxicity, quality])
def test_handles_edge_case_rows(spark, operator):
    rng = random.Random(2)

    def random_text(length=40):
        return " ".join(random_words(rng, length, vocabulary=300))

    def make_example(is_positive, length=40):
        if operator is toxicity:
            return (
                random_text(length)
                + " “Grumblewort”, you!" * (length // 40) * is_positive
            )
        return random_text(length) if is_positive else "BUY!! " * length

    edge_cases = [(None, random_text()), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    positive_df = create_corpus(
        spark, [*edge_cases[:1], *[(i, make_example(True)) for i in range(200)]]
    )
    unlabeled_df = create_corpus(
        spark, [*edge_cases, *[(i, make_example(i % 5 < 2)) for i in range(500)]]
    )
    unlabeled_df = with_conflicting_columns(unlabeled_df, "positive", "draw", "score")
    prior_args = [0.4] if operator is toxicity else []
    model = operator.fit(positive_df, unlabeled_df, *prior_args)
    PackageBlockingUnpickler(io.BytesIO(cloudpickle.dumps(model))).load()

    eval_rows = [
        *edge_cases,
        (4, make_example(True)),
        (5, make_example(False)),
        (6, make_example(operator is toxicity, 500_000)),
    ]
    docs_df = with_conflicting_columns(create_corpus(spark, eval_rows), "score")
    scored_df = operator.score(docs_df, model)
    _, null, empty, original, duplicate, positive, negative, long = [
        row.score for row in scored_df.collect()
    ]
    assert scored_df.columns == docs_df.columns
    assert (
        0 <= null == empty <= 1
        and original == duplicate
        and positive > 0.7
        and negative < 0.3
    )
    assert (long > 0.5) == (operator is toxicity)

    empty_df = create_corpus(spark, [])
    assert operator.score(empty_df, model).collect() == []
    for train_dfs in [(empty_df, unlabeled_df), (empty_df, empty_df)]:
        scores = operator.fit(*train_dfs, *prior_args).scores(
            pa.array(["", "any text"])
        )
        assert scores.to_pylist() == pytest.approx((prior_args or [0.5]) * 2)


@pytest.mark.parametrize(("query", "label", "folds", "fold", "threshold"), QUERIES)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_folder, documents, tmp_path, query, label, folds, fold, threshold
):
    def is_held_out(ids):
        return ids.map(lambda doc_id: crc32(str(doc_id).encode()) % folds == fold)

    result_df = query(spark, corpus_folder)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    scores = result_df.toPandas().sort_values("doc_id", ignore_index=True)
    assert len(scores) == len(documents) and scores.score.between(0, 1).all()
    assert (scores.held_out == is_held_out(scores.doc_id)).all()
    assert (scores.predicted == (scores.score >= threshold)).all()

    labels = pd.read_parquet(f"{corpus_folder}/labels.parquet")
    holdout = scores[scores.held_out].merge(labels)
    assert (holdout.predicted == holdout[label]).mean() > 0.95

    labels.loc[is_held_out(labels.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.DataFrame(documents).to_parquet(tmp_path / "documents.parquet")
    rerun_scores = query(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    np.testing.assert_allclose(rerun_scores.score, scores.score)
