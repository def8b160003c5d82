"""Predefined queries that run each operator on a full table with production settings.

The input directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). When an
operator outputs texts or token ids, its query returns their digests instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    flatten,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from pumpcast.files import materialize
from pumpcast.llm import (
    bpe,
    chat,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    top_k,
    toxicity,
)
from pumpcast.llm.rows import broadcast_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"

# The corpus has no topic column, so topics are approximated by keyword matching.
TOPICS = {
    "legal": ("License", "Copyright"),
    "technical": ("http", "password", "_key"),
    "correspondence": ("@",),
}
# Fraction of all tokens to sample for the training mix.
MIX_TOKEN_SHARE = 0.5
# Minimum scores for classifying a document as toxic and as high quality, respectively.
TOXIC_FROM, GOOD_FROM = 0.5, 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(TOKENIZER_FILE)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary, packed=True, decoded_col="decoded").selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def sample_training_mix(
    docs: DataFrame, topic_col: str, tokens_col: str, probability_col: str
) -> DataFrame:
    """Sample an equal number of tokens per source, slightly upweighting rare languages and topics."""
    enriched = docs.withColumns(
        {topic_col: mixing.keyword_topic(TOPICS), tokens_col: mixing.word_count()}
    )
    marginals = [
        mixing.Marginal(topic_col, exponent=0.95),
        mixing.Marginal("lang", exponent=0.8),
        mixing.Marginal("source"),
    ]
    return mixing.sample_mixture(
        enriched,
        marginals,
        tokens_col,
        MIX_TOKEN_SHARE,
        probability_col=probability_col,
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in the training mix with their cell, token count and sampling probability."""
    sampled = sample_training_mix(
        read_table(spark, sf_dir, "documents"), "topic", "n_tokens", "probability"
    )
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using models trained on an 80% split."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out(5, 0))
    models = language_id.fit(docs.filter("NOT held_out"))
    return language_id.detect_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th embedding, quantized to 1/1024."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding"), 1024).alias("vector")
    )
    return top_k.search(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, skip_own=True
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss targets parsed back from the windows."""
    text = col("text")
    new_turns = F.filter(
        chat.parse_turns(text), lambda _, position: position >= col("n_repeated")
    )
    parsed_window = struct(
        length(text).alias("chars"),
        transform(new_turns, lambda t: concat_ws("\n", t.role, t.text, lit(""))).alias(
            "turns"
        ),
        chat.loss_texts(text, col("loss_spans")).alias("targets"),
    )
    turns = flatten("windows.turns")
    targets = array_join(flatten("windows.targets"), "")
    return chat.format_conversations(conversations, parsed_window).select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        length(targets).cast("long").alias("loss_chars"),
        sha2(targets, 256).alias("loss_sha256"),
        expr(
            "aggregate(windows.chars, 0L, (total, chars) -> total + chars) AS formatted_chars"
        ),
    )


def _filter_positive_docs(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return the documents that have a row in ``labels`` where ``label_col`` is 1."""
    positive_ids = materialize(
        labels.filter(col(label_col) == 1).select("doc_id").distinct()
    )
    return docs.join(broadcast_if_small(positive_ids), "doc_id", "semi")


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on an 80% split. Negative labels are only used to estimate the class prior."""
    docs = docs.filter(~held_out(5, 0))
    labels = labels.filter(~held_out(5, 0))
    (prior,) = labels.agg(avg((col("toxic") == 1).cast("int"))).first()
    return toxicity.fit(
        _filter_positive_docs(docs, labels, "toxic"), docs, prior or 0.0
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training with the documents labelled toxic as positives."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return _select_predictions(toxicity.score(docs, model), held_out(5, 0), TOXIC_FROM)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the canonical id and size of its exact-duplicate group."""
    return exact_dedup.label_exact_duplicates(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with its cluster's smallest id, at 80% Jaccard similarity on 4-word shingles."""
    labels = near_dedup.label_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=4, percent=80
    )
    return labels.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on a 75% split with high-quality labels as positives."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = held_out(4, 2)
    train_docs = docs.filter(~is_held_out)
    model = quality.fit(
        _filter_positive_docs(
            train_docs, read_table(spark, sf_dir, "labels"), "quality"
        ),
        train_docs,
    )
    return _select_predictions(quality.score(docs, model), is_held_out, GOOD_FROM)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans of 13 or more words seen in an earlier document, and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_duplicate_spans(docs, window_words=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )
