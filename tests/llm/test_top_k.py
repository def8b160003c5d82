"""Tests that MaxScore top-k search returns the same results as brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from pumpcast.llm import queries, queries_sql, top_k
from tests.llm.corpora import (
    create_corpus,
    connect_duckdb_to_corpus,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_rows, corpus_rows, k, exclude_self):
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus_rows
            if not (exclude_self and vec_id == query_id)
        ]
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("size", [3, 1000, 1 << 26])
def test_pruning_keeps_all_rows_above_threshold(size):
    rng = np.random.default_rng(size)
    query_vectors = rng.integers(-size, size, (50, 12))
    postings = rng.integers(-size, size, (12, 300))
    postings *= rng.random(postings.shape) < 0.6
    scores = query_vectors @ postings
    thresholds = np.sort(scores, axis=1)[np.arange(50), rng.integers(0, 300, 50)]
    expected = [
        (query, row, scores[query, row])
        for query, row in np.argwhere(scores > thresholds[:, None])
    ]
    assert (
        sorted(zip(*top_k.find_above_threshold(query_vectors, postings, thresholds)))
        == expected
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_sharded_search_matches_brute_force_with_ties(spark, monkeypatch, skip_own):
    monkeypatch.setattr(top_k, "_RUN_ROWS", 16)
    rng = random.Random(1)
    rows = [
        (i - 99, [rng.randint(-3, 3) for _ in range(6)] if i % 3 else [2, 1, 0])
        for i in range(900)
    ]
    query_rows = [*rows[::25], (5000, [0] * 6), (5001, [-1] * 9)]
    input_dfs = create_corpus(spark, query_rows, SCHEMA), create_corpus(
        spark, rows, SCHEMA
    )
    result_df = top_k.search(
        *input_dfs, k=5, skip_own=skip_own, shard_rows=200, block_queries=10
    )
    assert collect_sorted_rows(result_df) == reference_top_k(
        query_rows, rows, 5, skip_own
    )


def test_search_handles_nulls_duplicates_and_empty_inputs(spark):
    valid_rows = [(1, [1, 2]), (1, [-5, 0]), (2, []), (3, [4] * 5000)]
    rows = [*valid_rows, (1, [1, 2]), (None, [9, 9]), (4, None), (5, [9, None])]
    vectors_df = with_conflicting_columns(
        create_corpus(spark, rows, SCHEMA), "id", "key", "shard"
    )
    empty_df = create_corpus(spark, [], SCHEMA)
    result_df = top_k.search(vectors_df, vectors_df, 10, skip_own=True)
    assert collect_sorted_rows(result_df) == reference_top_k(
        valid_rows, valid_rows, 10, True
    )
    assert (
        top_k.search(vectors_df, empty_df, 3).collect()
        == top_k.search(empty_df, vectors_df, 3).collect()
        == []
    )


def test_large_components_score_exactly_or_raise_on_overflow(spark):
    rows = [(1, [1 << 62, 3]), (2, [1, 1 << 60]), (3, [-1, (1 << 2) + 1]), (4, [0, -7])]
    result_df = top_k.search(
        *[create_corpus(spark, rows, SCHEMA)] * 2, k=3, skip_own=True
    )
    assert collect_sorted_rows(result_df) == reference_top_k(rows, rows, 3, True)
    with pytest.raises(PythonException, match="OverflowError"):
        top_k.search(*[create_corpus(spark, rows, SCHEMA)] * 2, k=3).collect()


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    input_df = create_corpus(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    quantized = [
        vector
        for (vector,) in input_df.select(
            top_k.quantize(col("embedding"), 1024)
        ).collect()
    ]
    assert quantized == [[512, -1], [], None, None, None, None]


def test_nearest_vectors_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(
        connect_duckdb_to_corpus(corpus_folder), queries_sql.NEAREST_VECTORS
    )
    assert_same_rows(queries.nearest_vectors(spark, corpus_folder), expected)
