"""Test factorization-based substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pumpcast.llm import queries, queries_sql, rows, substring_dedup, window_index
from pumpcast.llm.substring_dedup import SuffixAutomaton
from tests.llm.corpora import (
    create_corpus,
    connect_duckdb_to_corpus,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, run_sql


def sliding_windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def find_covered_positions(words, width, is_duplicate):
    starts = [
        i
        for i, window in enumerate(sliding_windows(words, width))
        if is_duplicate(window)
    ]
    return {i for start in starts for i in range(start, start + width)}


def reference_substring_dedup(docs, width):
    min_doc_ids = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        min_doc_ids |= dict.fromkeys(sliding_windows(split_words(text), width), doc_id)

    def deduplicate(doc_id, text):
        words = split_words(text)
        removed = find_covered_positions(
            words,
            width,
            lambda window: doc_id is not None and min_doc_ids[window] < doc_id,
        )
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        return doc_id, len(words), len(removed), " ".join(kept_words)

    return Counter(deduplicate(*doc) for doc in docs)


def collect_summary(deduped_df):
    return Counter(
        map(
            tuple,
            deduped_df.select("doc_id", "n_words", "n_removed", "kept_text").collect(),
        )
    )


@settings(max_examples=1000, deadline=None)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40), st.integers(1, 6))
def test_long_factors_cover_exactly_the_shared_windows(reference, words, width):
    spans = SuffixAutomaton(reference).long_factors(words, width)
    expected = find_covered_positions(
        words, width, set(sliding_windows(reference, width)).__contains__
    )
    assert {i for span in spans for i in range(*span)} == expected


def test_finds_window_spanning_greedy_match_boundary():
    automaton = SuffixAutomaton("xab_abcd")
    assert (automaton.match_end("xabcd", 0), automaton.match_end("xabcd", 3)) == (3, 5)
    assert list(automaton.long_factors("xabcd", 4)) == [(1, 5)]


@pytest.mark.parametrize("max_receivers", [3, 4096])
def test_finds_windows_across_blocks_tasks_and_shuffle_stages(
    spark, monkeypatch, max_receivers
):
    monkeypatch.setattr(window_index, "MAX_RECEIVERS", max_receivers)
    monkeypatch.setattr(window_index, "BYTES_IN_A_TASK", 2000)
    rng = random.Random(1)
    ids = rng.sample(range(-(2**61), 2**61), 400)
    docs = [
        (doc_id, " ".join(random_words(rng, rng.randrange(60), vocabulary=6)))
        for doc_id in ids
    ]
    deduped_df = substring_dedup.remove_duplicate_spans(
        create_corpus(spark, docs), window_words=6, block_words=4
    )
    assert collect_summary(deduped_df) == reference_substring_dedup(docs, 6)


def test_finds_all_repeats_when_reference_is_in_another_partition(spark):
    docs = [(1, "a b c"), (2, "a b c and then a b c")]
    partitioned_df = create_corpus(spark, docs[:1]).union(
        create_corpus(spark, docs[1:])
    )
    assert sorted(
        window_index.find_reference_pairs(partitioned_df, 3, 2).collect()
    ) == [(2, 0, 1, 0), (2, 2, 1, 0)]


def test_passage_shared_by_all_documents_does_not_skew_references(spark):
    docs_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "id AS doc_id", "concat('a b c ', id) AS text"
    )
    pairs = window_index.find_reference_pairs(docs_df, 3, 256).toPandas()
    assert (
        sorted(pairs.doc_id) == list(range(1, 6000))
        and (pairs.reference_id < pairs.doc_id).all()
    )
    assert pairs.reference_id.value_counts().max() < 600


def test_handles_edge_case_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
    long_text = " ".join(random_words(random.Random(2), 150_000))
    docs = [(1, None), (2, ""), (None, "a b c d e f"), (3, "a b c a b c"), (3, "a b c")]
    docs += [(4, "d e f\ta\nb  c A b c")]
    docs += [
        (5, "z a b c"),
        (5, "z a b c"),
        (5, "a b c\xa0d e f"),
        (6, long_text),
        (7, f"new {long_text} end"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus(spark, docs), "origin", "found", "cut", "spans"
    )
    deduped_df = substring_dedup.remove_duplicate_spans(docs_df, window_words=3)
    assert deduped_df.columns == [*docs_df.columns, "n_words", "n_removed", "kept_text"]
    assert collect_summary(deduped_df) == reference_substring_dedup(docs, 3)
    assert deduped_df.where("doc_id = 7").first().spans == [(1, 150_001)]


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_duplicate_spans(create_corpus(spark, [])).collect() == []
    )


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = run_sql(
        connect_duckdb_to_corpus(corpus_folder), queries_sql.REPEATED_PASSAGES
    )
    assert_same_rows(queries.repeated_passages(spark, corpus_folder), expected)
