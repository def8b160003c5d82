"""Test that block-based exact deduplication groups texts if and only if they are identical."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import count, countDistinct

from pumpcast.llm import exact_dedup, queries, queries_sql, rows
from tests.llm.corpora import (
    create_corpus,
    connect_duckdb_to_corpus,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def expected_labels(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[text or ""].append(doc_id)
    labels = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        labels.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return labels


def test_distinct_texts_get_distinct_ids(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "a", "é", "\0"], k=rng.randrange(8)))
        for _ in range(3000)
    ]
    docs = list(
        enumerate([*texts, "abab", "ababab", "abababab", "ababababa", "A", "a ", None])
    )
    labels_df = exact_dedup.label_exact_duplicates(
        create_corpus(spark, docs), block_bytes=2
    )
    assert Counter(map(tuple, labels_df.collect())) == expected_labels(docs)
    assert not uses_python_udf(labels_df)


def test_handles_edge_case_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
    long_text = "x" * 1_000_000
    docs = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a"),
        (None, "b"),
        (None, "b"),
        (4, "c"),
        (4, "c"),
        (4, "d"),
    ]
    docs += [
        (5, long_text),
        (6, long_text),
        (6, long_text),
        (6, long_text + "y"),
        (None, long_text),
        (7, long_text[:-1] + "y"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus(spark, docs), "name", "value", "digest", "kept"
    )
    labels_df = exact_dedup.label_exact_duplicates(docs_df, block_bytes=300_000)
    assert Counter(map(tuple, labels_df.collect())) == expected_labels(docs)


def test_assigns_id_to_hot_block_without_skewed_grouping(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same', string(id)) AS text"
    )
    text_ids_df = exact_dedup.assign_text_ids(docs_df)
    hot_key_df = text_ids_df.filter("identity.name < 0")
    assert hot_key_df.agg(count("*"), countDistinct("identity")).first() == (2000, 1)
    assert text_ids_df.select("identity").distinct().count() == 4001


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (3, None), (None, ""), (None, "c")]
    deduped_df = exact_dedup.drop_exact_duplicates(
        with_conflicting_columns(create_corpus(spark, docs), "kept", "row_key")
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "row_key", "odd.name"]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(2, "a"), (2, "b"), (3, None), (None, "c")]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(create_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(
        connect_duckdb_to_corpus(corpus_folder), queries_sql.EXACT_DUPLICATES
    )
    assert_same_rows(queries.exact_duplicates(spark, corpus_folder), expected)
