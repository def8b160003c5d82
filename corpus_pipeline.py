"""Corpus pipeline: filter, deduplicate, sample and tokenize raw documents into a training mix.

Each stage reads the output of the previous one. All but the last return the retained documents
with their schema unchanged. Edge cases are handled as documented by the underlying operator.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pumpcast.files import create_scratch_dir, scratch_scope
from pumpcast.llm import bpe, exact_dedup, near_dedup, queries, toxicity
from pumpcast.llm.rows import unique_column_name, text_or_empty


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like any other."""
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    score_col = unique_column_name(docs, "toxicity")
    return (
        toxicity.score(docs, model, score_col=score_col)
        .filter(col(score_col) < queries.TOXIC_FROM)
        .drop(score_col)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id. Null is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by 80% five-word shingle overlap and keep one row per cluster, with the smallest id."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A null source or language is treated as its own category."""
    temp_cols = [
        unique_column_name(docs, name) for name in ("topic", "tokens", "probability")
    ]
    return queries.sample_training_mix(docs, *temp_cols).drop(*temp_cols)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to its text. Null text has no tokens."""
    vocabulary = bpe.Vocabulary.load(queries.TOKENIZER_FILE)
    return bpe.encode(docs, vocabulary, decoded_col="decoded").select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty("text")).alias("decodes_back"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        path = posixpath.join(scratch_dir, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
