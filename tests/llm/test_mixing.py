"""Test that raking meets the target marginals and that sampling follows the raked probabilities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpcast.llm import mixing, queries, rows
from pumpcast.llm.mixing import Marginal
from tests.llm.corpora import (
    create_corpus,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string, lang string, tokens long"
MARGINALS = [
    Marginal("source", {"0": 2}),
    Marginal("lang", {"0": 0.6, "1": 0.4}, other=0),
    Marginal("topic", exponent=0.5),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed toward one source, with language and topic correlated with the source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        "int(if(id % 10 < 6, 0, 1 + id % 2)) AS source",
        "int(pmod(hash(id), 10) < 2 + 2 * source) AS lang",
        "int(pmod(hash(id, 1), 10) < 1 + source + 3 * lang) AS topic",
        "10 + id % 7 * 5 AS tokens",
    )


def reference_raking(docs_df, fraction):
    tokens = np.zeros((3, 2, 2))
    for *cell, total in (
        docs_df.groupBy("source", "lang", "topic").sum("tokens").collect()
    ):
        tokens[tuple(cell)] = total
    marginal_weights = [
        np.array([2, 1, 1]),
        np.array([0.6, 0.4]),
        tokens.sum(axis=(0, 1)) ** 0.5,
    ]
    raked_tokens = tokens.copy()
    for axis, weights in [*enumerate(marginal_weights)] * 200:
        other_axes = tuple({0, 1, 2} - {axis})
        target = np.expand_dims(
            fraction * tokens.sum() * weights / weights.sum(), other_axes
        )
        raked_tokens *= target / raked_tokens.sum(axis=other_axes, keepdims=True)
    return raked_tokens / tokens


@pytest.mark.parametrize("cells_in_a_task", [100, 5])
def test_probabilities_match_reference_raking(docs, monkeypatch, cells_in_a_task):
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_A_TASK", cells_in_a_task)
    expected = reference_raking(docs, 0.3)
    cells = mixing.rake(docs, MARGINALS, "tokens", 0.3, tolerance=1e-5).collect()
    assert len(cells) == expected.size
    for cell, _, probability in cells:
        assert probability == pytest.approx(expected[tuple(map(int, cell))], rel=1e-4)


def test_sample_matches_target_shares_regardless_of_partitioning(docs):
    sample_df = mixing.sample_mixture(docs, MARGINALS, "tokens", 0.3)
    sample = sample_df.toPandas()
    assert not uses_python_udf(sample_df)
    assert sample.tokens.sum() == pytest.approx(
        0.3 * docs.agg(F.sum("tokens")).first()[0], rel=0.03
    )
    for column, target_shares in [("source", [0.5, 0.25, 0.25]), ("lang", [0.6, 0.4])]:
        actual_shares = sample.groupby(column).tokens.sum() / sample.tokens.sum()
        assert list(actual_shares) == pytest.approx(target_shares, abs=0.015)
    repartitioned_sample = mixing.sample_mixture(
        docs.repartition(5), MARGINALS, "tokens", 0.3
    ).toPandas()
    assert set(repartitioned_sample.doc_id) == set(sample.doc_id)


def test_infeasible_target_caps_probability_and_warns(docs):
    with pytest.warns(UserWarning, match="misses its targets"):
        cells_df = mixing.rake(
            docs, [Marginal("source", {"1": 9, "2": 0})], "tokens", 0.5
        )
    probabilities = {
        cell[0]: probability for cell, _, probability in cells_df.collect()
    }
    assert probabilities == {
        "0": pytest.approx(0.05 / 0.6, rel=0.01),
        "1": 1.0,
        "2": 0.0,
    }


def test_handles_edge_case_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
    edge_cases = [
        (1, None, None, None, None),
        (None, "", "a", None, -4),
        (2, "x " * 500_000, None, "en", 500_000),
    ]
    edge_cases += [(3, "twice", "a", "en", 1)] * 2
    docs_df = with_conflicting_columns(
        create_corpus(spark, edge_cases, SCHEMA),
        "cell",
        "chance",
        "probability",
        "count",
        "_slice",
    )
    marginals = [
        Marginal("source", {None: 1}, exponent=1),
        Marginal("lang", exponent=1),
    ]
    sample_df = mixing.sample_mixture(docs_df, marginals, "tokens", 1.0)
    assert sample_df.columns == docs_df.columns
    assert sorted(map(str, (row[:5] for row in sample_df.collect()))) == sorted(
        map(str, edge_cases)
    )
    assert (
        mixing.sample_mixture(
            create_corpus(spark, [], SCHEMA), marginals, "tokens", 0.5
        ).collect()
        == []
    )


def test_word_count_and_keyword_topic(spark):
    docs_df = create_corpus(
        spark, enumerate([None, "", " a\tcat\n", "a dog and a cat", "Dog"])
    )
    topic = mixing.keyword_topic({"dogs": ["dog", "pup"], "cats": ["cat"]})
    result_df = docs_df.select(mixing.word_count(), topic)
    expected = [
        (0, "general"),
        (0, "general"),
        (2, "cats"),
        (5, "dogs"),
        (1, "general"),
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_query_samples_about_half_of_the_tokens(spark, corpus_folder, documents):
    sample = queries.mixed_sources(spark, corpus_folder).toPandas()
    word_counts = {doc["doc_id"]: len(split_words(doc["text"])) for doc in documents}
    assert list(sample.n_tokens) == [word_counts[doc_id] for doc_id in sample.doc_id]
    assert sample.n_tokens.sum() == pytest.approx(
        sum(word_counts.values()) / 2, rel=0.15
    )
    assert sample.doc_id.is_unique and sample.source.nunique() == len(
        {doc["source"] for doc in documents}
    )
