"""Test that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pumpcast.llm import queries
from tests.llm.corpora import (
    create_corpus,
    reference_near_duplicates,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

pytestmark = pytest.mark.filterwarnings("ignore:the mix misses")


def test_pipeline_applies_every_stage(spark, corpus_folder, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.toPandas())
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(f)) for name, f in corpus_pipeline.STAGES],
    )
    tokenized = corpus_pipeline.run(spark, corpus_folder).toPandas()
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs
    for before, after in zip(stage_inputs, stage_inputs[1:]):
        assert list(after.columns) == list(raw.columns)
        assert len(after.merge(before)) == len(after) < len(before)

    labels = pd.read_parquet(f"{corpus_folder}/labels.parquet")
    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.2
    assert set(exact_deduped.doc_id) == set(non_toxic.groupby("text").doc_id.max())
    expected = reference_near_duplicates(
        list(zip(exact_deduped.doc_id, exact_deduped.text)), 5
    )
    assert set(near_deduped.doc_id) == {
        doc_id for doc_id, *_, is_kept in expected if is_kept
    }

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    expected_ids = {
        doc.doc_id: tokenizer.encode(doc.text, add_special_tokens=False).ids
        for doc in mixed.itertuples()
    }
    assert dict(zip(tokenized.doc_id, map(list, tokenized.token_ids))) == expected_ids
    assert tokenized.decodes_back.all()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_folder, name, stage
):
    edge_cases = [
        (None,) * 5,
        (1, "", "en", None, 0),
        (2, "so long " * 200_000, None, "a", None),
    ]
    edge_cases += [(3, "said twice", "en", "a", 10)] * 2
    docs_df = with_conflicting_columns(
        create_corpus(spark, edge_cases, SCHEMA),
        "toxicity",
        "kept",
        "topic",
        "tokens",
        "token_ids",
    )
    result_df = stage(spark, docs_df, corpus_folder)
    rows = result_df.collect()
    if name == "bpe":
        assert [row.decodes_back for row in rows] == [True] * len(edge_cases)
    else:
        assert result_df.columns == docs_df.columns and set(rows) <= set(
            docs_df.collect()
        )
        assert len(rows) == {"toxicity": 5, "exact_dedup": 3, "near_dedup": 4}.get(
            name, len(rows)
        )
    assert stage(spark, create_corpus(spark, [], SCHEMA), corpus_folder).collect() == []
