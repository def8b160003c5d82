"""Helpers for building and checking small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations, count

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each vertex to the smallest vertex in its connected component."""
    components = {vertex: {vertex} for vertex in vertices}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(component) for vertex, component in components.items()}


def reference_near_duplicates(docs: list[tuple[int, str]], width: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` per document using all-pairs Jaccard similarity."""
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = {
        doc_id: {shingle_ids[shingle] for shingle in shingle_set(text, width)}
        for doc_id, text in docs
    }
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if (n_shared := len(a & b))
        and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component_ids.items()
    )


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one with a dotted name."""
    return df.withColumns({name: lit("the caller's") for name in [*names, "odd.name"]})


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def connect_duckdb_to_corpus(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection
