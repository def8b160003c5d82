"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is coded in the longest
context in which it was observed, after an escape from every longer one (method C, with exclusion).
The counts are static, so a text's exact code length is a sum over its bytes, and the language with
the shortest code length is predicted.

A *gram* is a byte n-gram packed into one integer: the predicted byte in the lowest bits, the preceding
bytes above it, and a sentinel bit on top that marks the length. Dropping the lowest byte gives the context.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, when

from pumpcast.files import materialize
from pumpcast.llm.arrays import (
    SLICE_BYTES,
    unpack_binary_array,
    number_values,
    reduce_rows,
    iter_slices,
    make_sliced_udf,
)
from pumpcast.llm.rows import unique_column_name, valid_utf8_text

UNDETERMINED = "und"
# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_START_PADDING_BYTE = 0xFF
# A task flushes its partial counts once it has buffered more than this many.
_MAX_COUNTS_PER_TASK = 1 << 20


def _ngram_suffixes(grams, length: int):
    """Return the last ``length`` bytes of packed n-grams or contexts."""
    return grams & (1 << 8 * length) - 1 | 1 << 8 * length


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the highest-order n-gram at every byte, in chunks, with each text's offsets into the chunk."""
    data, offsets = unpack_binary_array(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), 2 * SLICE_BYTES):
        end = min(start + 2 * SLICE_BYTES, len(data))
        grams = np.zeros((end - start, 8), np.uint8)
        grams[:, order + 1] = 1
        for lag in range(order + 1):
            grams[:, lag] = padded[start + order - lag : end + order - lag]
            pad_positions = (offsets[:, None] + np.arange(lag)).ravel()
            grams[
                pad_positions[(start <= pad_positions) & (pad_positions < end)] - start,
                lag,
            ] = _START_PADDING_BYTE
        yield grams.view("<i8").ravel(), offsets.clip(start, end) - start


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language: code lengths in bits for observed n-grams and context escapes."""

    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
        """Build the tree from n-gram counts, which must include every suffix of each n-gram."""
        context_ids, contexts = pd.factorize(grams >> 8)
        num_distinct = np.bincount(context_ids)
        total = np.bincount(context_ids, counts) + num_distinct
        # An escape excludes the bytes seen in that context, so renormalize over the remaining bytes.
        remaining_mass = 256.0 - num_distinct
        index = pd.Index(grams)
        for length in range(1, order + 1):
            rows = np.flatnonzero(grams >> 8 * (length + 1) == 1)
            suffix_rows = index.get_indexer(_ngram_suffixes(grams[rows], length))
            excluded = np.bincount(
                context_ids[rows], counts[suffix_rows], len(contexts)
            )
            remaining_mass[context_ids[rows]] = (
                1 - excluded[context_ids[rows]] / total[context_ids[suffix_rows]]
            )
        gram_bits = np.log2(total[context_ids] / counts)
        escape_bits = np.log2(total / num_distinct * remaining_mass)
        return cls(index, gram_bits, pd.Index(contexts), escape_bits)

    def bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of the last byte of each highest-order n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(order + 1, 0, -1):
            suffixes = _ngram_suffixes(grams[pending], length)
            gram_ids = self.grams.get_indexer(suffixes)
            bits[pending[gram_ids >= 0]] += self.gram_bits[gram_ids[gram_ids >= 0]]
            pending = pending[gram_ids < 0]
            context_ids = self.contexts.get_indexer(suffixes[gram_ids < 0] >> 8)
            bits[pending[context_ids >= 0]] += self.escape_bits[
                context_ids[context_ids >= 0]
            ]
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, in alphabetical order, with contexts of up to ``order`` bytes."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_ngrams(texts, self.order):
            codes, unique_grams = number_values(grams)
            codes = codes.astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits = tree.bits(unique_grams.to_numpy(), self.order)
                lengths[:, lang_idx] += reduce_rows(np.add, bits.take(codes), offsets)
        return lengths

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language by minimum code length, with its posterior under a uniform prior."""
        lengths = self.code_lengths(texts)
        score = 1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
        language = pa.array(list(self.trees)).take(lengths.argmin(axis=1))
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"})


def count_ngrams(
    examples: DataFrame, order: int, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Count n-grams of 1 to ``order + 1`` bytes per language, returning ``lang``, ``gram`` and the count ``n``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for grams, _ in _iter_ngrams(texts, order):
                        gram, n = pc.value_counts(grams).flatten()
                        buffer.append(
                            pa.table(
                                {
                                    "lang": pa.repeat(language, len(n)),
                                    "gram": gram,
                                    "n": n,
                                }
                            )
                        )
                    if sum(map(len, buffer)) > _MAX_COUNTS_PER_TASK:
                        yield from _sum_counts(buffer).to_batches()
                        buffer = []
        if buffer:
            yield from _sum_counts(buffer).to_batches()

    labelled = examples.select(
        col(lang_col).cast("string"), valid_utf8_text(text_col)
    ).toDF("lang", "text")
    partial_counts = labelled.where("lang IS NOT NULL").mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sentinel_bits = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = explode(
        array(*[col("gram") % bit + bit for bit in sentinel_bits])
    ).alias("gram")
    return (
        max_order_counts.select("lang", suffixes, "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )


def fit(
    examples: DataFrame,
    order: int = 3,
    max_grams: int = 1_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Fit one model per language on the full text of every labelled row, including duplicates.

    The models are sent to every task, so each language keeps only its most frequent n-grams, up to an
    equal share of ``max_grams``. Languages with only null or empty texts are skipped.
    """
    if not 0 <= order <= 6:
        raise ValueError("contexts can have 0 to 6 bytes")
    counts = materialize(count_ngrams(examples, order, text_col, lang_col))
    languages = sorted(
        language for (language,) in counts.select("lang").distinct().take(max_grams + 1)
    )
    if len(languages) > max_grams:
        raise ValueError(f"{lang_col} has more values than the models may have grams")
    trees = {}
    for language in languages:
        # A suffix is at least as frequent as its n-gram and sorts first on ties, so it is never pruned first.
        ranked = counts.where(col("lang") == language).orderBy(desc("n"), "gram")
        top_grams = (
            ranked.select("gram", "n").limit(max_grams // len(languages)).toArrow()
        )
        trees[language] = ContextTree.of(
            top_grams["gram"].to_numpy(), top_grams["n"].to_numpy(), order
        )
    return LanguageModels(trees, order)


def detect_language(
    docs: DataFrame,
    models: LanguageModels,
    text_col: str = "text",
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the language predicted from each full text and a score from 0 to 1, replacing same-named columns.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if ``models`` has
    no languages. Ties are broken alphabetically. All rows are preserved, and no shuffle is required.
    """
    if not models.trees:
        return docs.withColumns({language_col: lit(UNDETERMINED), score_col: lit(0.0)})
    text = valid_utf8_text(text_col)
    prediction_col = unique_column_name(docs, "guess")
    predictions = docs.withColumn(
        prediction_col,
        make_sliced_udf(models.guess, "language string, score double")(text),
    )
    has_letter = text.rlike(r"\p{L}")
    return predictions.withColumns(
        {
            language_col: when(has_letter, col(prediction_col).language).otherwise(
                UNDETERMINED
            ),
            score_col: when(has_letter, col(prediction_col).score).otherwise(0.0),
        }
    ).drop(prediction_col)
