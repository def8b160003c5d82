"""Test that the Chosen Path similarity join finds the same components as an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pumpcast.llm import components, near_dedup, queries, rows, shingles
from tests.llm.corpora import (
    create_corpus,
    reference_connected_components,
    reference_near_duplicates,
    random_words,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return words


def numbered(rng, texts):
    return list(
        zip(rng.sample(range(10 * len(texts)), len(texts)), map(" ".join, texts))
    )


def test_shingle_counts_and_intersections_are_exact(monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_AT_ONCE", 7)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aAbÉé  \t\x0b\xa0", k=rng.randrange(40)))
        for _ in range(150)
    ]
    sets = [shingle_set(text, 3) for text in texts]
    assert shingles.count_shared_shingles(pa.array(texts), 3).tolist() == [
        [len(a & b) for a in sets] for b in sets
    ]
    sizes = shingles.sketch_texts(pa.array(texts), 3, 2).field("n_shingles")
    assert sizes.to_pylist() == list(map(len, sets))


def test_tree_count_increases_with_target_recall():
    assert [
        near_dedup.compute_forest_shape(80, recall) for recall in (0.9, 0.99, 0.9999)
    ] == [(2, 1), (2, 2), (2, 4)]
    assert near_dedup.compute_forest_shape(100, 0.9999) == (2, 1)


def test_matches_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(2), []
    for n_shared in [80, 79] * 400:
        words = random_words(rng, 104)
        texts += [words, words[: n_shared + 4]]
    docs = numbered(rng, texts)
    labels_df = near_dedup.label_near_duplicates(create_corpus(spark, docs)).drop(
        "text_sha256"
    )
    assert collect_sorted_rows(labels_df) == reference_near_duplicates(docs, 5)
    assert labels_df.filter("NOT kept").count() == 400


def test_oversized_nodes_do_not_lose_matches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF_LOAD", 12)
    monkeypatch.setattr(near_dedup, "FEW_LEAVES", 1)
    rng = random.Random(3)
    tight_base, loose_base, passage, chain = (random_words(rng, 100) for _ in range(4))
    texts = [apply_random_edits(rng, tight_base, 1) for _ in range(250)]
    texts += [
        apply_random_edits(rng, loose_base, rng.choice([2, 3, 4])) for _ in range(250)
    ]
    shared_prefix_texts = [passage[:25] + random_words(rng, 50) for _ in range(150)]
    texts += shared_prefix_texts + [
        apply_random_edits(rng, words, 2) for words in shared_prefix_texts
    ]
    texts += [chain := apply_random_edits(rng, chain, 2) for _ in range(60)]
    docs = numbered(rng, texts)
    labels_df = near_dedup.label_near_duplicates(
        create_corpus(spark, docs), shingle_words=4
    )
    assert collect_sorted_rows(
        labels_df.drop("text_sha256")
    ) == reference_near_duplicates(docs, 4)


@pytest.mark.parametrize(
    "edits", [1, 3], ids=["all alike", "alike only to the original"]
)
def test_large_near_duplicate_cluster_has_linear_cost(spark, monkeypatch, edits):
    rng = random.Random(4)
    tile_sizes = []
    original_links = near_dedup._SimilarityJoin.links

    def links_spy(join, tiles):
        tile_sizes.extend(
            tile["count"] for tile in tiles.groupBy("tile").count().collect()
        )
        return original_links(join, tiles)

    monkeypatch.setattr(near_dedup._SimilarityJoin, "links", links_spy)
    base_words = random_words(rng, 150)
    docs = numbered(
        rng,
        [
            base_words,
            *[apply_random_edits(rng, base_words, edits) for _ in range(4000)],
        ],
    )
    assert (
        near_dedup.label_near_duplicates(create_corpus(spark, docs))
        .filter("kept")
        .count()
        == 1
    )
    assert (
        sum(tile_sizes) <= 8 * len(docs) and max(tile_sizes) < 2 * near_dedup.LEAF_LOAD
    )


def test_handles_edge_case_rows_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", -1)
    long_text = " ".join(random_words(random.Random(5), 200_000))
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (4, "A  b"),
        (None, "no id"),
        *[(5, "twice")] * 2,
    ]
    docs += [(5, "another text"), (7, long_text), (6, long_text + " more")]
    docs_df = with_conflicting_columns(
        create_corpus(spark, docs), "vertex", "node", "kept", "row_key", "set"
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    duplicates = Counter([(None, "a b"), (5, "twice"), (7, long_text)])
    assert (
        Counter(row[:2] for row in deduped_df.collect()) == Counter(docs) - duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.label_near_duplicates(create_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("links_in_a_task", [150, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, links_in_a_task
):
    monkeypatch.setattr(components, "LINKS_IN_A_TASK", links_in_a_task)
    rng = random.Random(6)
    ids = rng.sample(range(-999, 999), 700)
    edges = [*zip(ids[:40], ids[1:41]), *[(ids[50], leaf) for leaf in ids[50:400]]]
    edges += [tuple(rng.sample(ids[400:], 2)) for _ in range(130)]
    components_df = components.connected_components(
        create_corpus(spark, edges, components.LINKS)
    )
    expected = reference_connected_components(ids, edges)
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_query_matches_all_pairs_reference(spark, corpus_folder, documents):
    result_df = queries.near_duplicates(spark, corpus_folder)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted_rows(result_df) == reference_near_duplicates(
        [(doc["doc_id"], doc["text"]) for doc in documents], 4
    )
    assert not result_df.filter(~col("kept")).isEmpty()
