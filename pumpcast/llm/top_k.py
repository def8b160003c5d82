"""Exact top-k search by integer inner product, using MaxScore.

Each dimension is treated as a term whose postings are the rows' components in that dimension. Rows
are partitioned into shards and queries into blocks; a task searches one shard for one block, one
batch of rows at a time. In each batch, a query's terms are sorted by their score upper bounds. The
lowest, whose bounds together can't exceed the current k-th best score, are non-essential. Only the
essential postings are traversed; the others are probed in descending order of bound while a row can
still enter the top k. Per-shard results are then merged. Nothing is broadcast, so the query set can be large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from pumpcast.files import materialize
from pumpcast.llm.arrays import unpack_list_array, offsets_to_row_indices

_RUN_ROWS = 512
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or a component is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(scale * x.cast("double")))
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, n_terms: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``n_terms`` columns."""
    values, offsets = unpack_list_array(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), n_terms), np.int64)
    rows = offsets_to_row_indices(offsets)
    matrix[rows, np.arange(len(values)) - offsets[rows]] = values.to_numpy()
    return matrix


def _score_postings(weights: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Sum the weighted postings, using faster floating-point arithmetic when it is exact."""
    if (np.abs(weights) @ np.abs(postings).max(axis=1)).max() < 1 << 53:
        return (weights.astype(float) @ postings.astype(float)).astype(np.int64)
    return weights @ postings


def find_above_threshold(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query, row and score of all pairs above the query's threshold. ``postings`` has a row per term."""
    if (
        np.abs(queries.astype(float)) @ np.abs(postings.astype(float)).max(axis=1)
    ).max() < 2.0**61:
        thresholds = thresholds.clip(-(1 << 62))
    else:
        # Bounds this large could overflow even when the scores don't, so fall back to Python integers.
        queries, postings, thresholds = (
            values.astype(object) for values in (queries, postings, thresholds)
        )
    bounds = np.maximum(
        queries * postings.max(axis=1), queries * postings.min(axis=1)
    ).clip(0)
    term_order = np.argsort(bounds, axis=1)
    cumulative_bounds = np.take_along_axis(bounds, term_order, axis=1).cumsum(axis=1)
    essential = np.empty(queries.shape, bool)
    np.put_along_axis(
        essential, term_order, cumulative_bounds > thresholds[:, None], axis=1
    )
    n_nonessential = (~essential).sum(axis=1)
    # With its ``n`` lowest-bound terms still unprobed, a row's score must exceed ``cutoffs[query, n]``.
    cutoffs = thresholds[:, None] - np.insert(cumulative_bounds, 0, 0, axis=1)

    partial_scores = _score_postings(queries * essential, postings)
    query, row = np.nonzero(
        partial_scores > cutoffs[np.arange(len(queries)), n_nonessential, None]
    )
    score = partial_scores[query, row]
    unprobed = n_nonessential[query]
    results = []
    while True:
        competitive = score > cutoffs[query, unprobed]
        done = np.flatnonzero(competitive & (unprobed == 0))
        pending = np.flatnonzero(competitive & (unprobed > 0))
        results.append((query[done], row[done], score[done]))
        if not len(pending):
            return tuple(map(np.concatenate, zip(*results)))
        query = query[pending]
        row = row[pending]
        unprobed = unprobed[pending] - 1
        term = term_order[query, unprobed]
        score = score[pending] + queries[query, term] * postings[term, row]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, n_terms: int, skip_own: bool
) -> pa.Table:
    """Return each query's top ``k`` rows in the shard. Rows are scanned by id, so ties go to the earlier row."""
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    row_ids = shard["id"].to_numpy()
    queries = _to_padded_matrix(block["vector"], n_terms)
    n_queries = len(block)
    best_scores = np.full(n_queries * k, _NO_SCORE)
    best_ids = np.zeros(n_queries * k, np.int64)
    query_indices = np.repeat(np.arange(n_queries), k)
    for start in range(0, len(shard) if n_queries else 0, _RUN_ROWS):
        postings = _to_padded_matrix(
            shard["vector"][start : start + _RUN_ROWS], n_terms
        ).T
        query, row, score = find_above_threshold(
            queries, postings, best_scores[k - 1 :: k]
        )
        if skip_own:
            score[row_ids[start + row] == query_ids[query]] = _NO_SCORE
        query = np.append(query_indices, query)
        score = np.append(best_scores, score.astype(np.int64))
        ids = np.append(best_ids, row_ids[start + row])
        order = np.lexsort((ids, ~score, query))
        best = order[
            np.searchsorted(query[order], query_indices)
            + np.tile(np.arange(k), n_queries)
        ]
        best_scores, best_ids = score[best], ids[best]
    columns = [
        query_ids[query_indices],
        block["key"].take(query_indices),
        best_ids,
        best_scores,
    ]
    return pa.table(columns, ["query_id", "key", "vec_id", "score"]).filter(
        best_scores > _NO_SCORE
    )


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, int]:
    """Return the distinct valid rows, their count and the maximum vector length."""
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    valid = vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()
    materialized = materialize(valid.withColumn("key", xxhash64("id", "vector")))
    count, n_terms = materialized.agg(F.count("*"), F.max(size("vector"))).first()
    return materialized, count, n_terms or 0


def search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = False,
    shard_rows: int = 65_536,
    block_queries: int = 2_048,
) -> DataFrame:
    """Return up to ``k`` best rows per query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Vectors are integer arrays, and shorter ones are zero-padded. Ties go to the smaller id.
    ``skip_own`` excludes rows with the same id as the query. Rows with a null id, vector or
    component are ignored. Duplicate rows count once, while different vectors sharing an id are
    separate rows and separate queries. Other columns are ignored, and either input being empty gives
    an empty result. A score that overflows 64 bits fails the job rather than wrapping around.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries, query_terms = _prepare_vectors(queries, id_col, vector_col)
    rows, n_rows, row_terms = _prepare_vectors(rows, id_col, vector_col)
    n_terms = max(query_terms, row_terms, 1)
    n_blocks = 1 + n_queries // block_queries
    n_shards = max(
        1 + n_rows // shard_rows,
        rows.sparkSession.sparkContext.defaultParallelism // n_blocks,
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replicate_expr = f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}"
        return df.selectExpr(
            "*", f"pmod(key, {n_buckets}) AS {bucket_col}", replicate_expr
        ).groupBy("block", "shard")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, n_terms, skip_own)

    shard_results = (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(bucket_and_replicate(rows, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search_shard, "query_id long, key long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "key").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
