"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Documents are split into blocks of words that overlap by just under a window, and every block is a
reference for later documents. A block is factorized greedily against an indexed reference: each
factor is the longest match in the reference starting where the previous factor ended. Factors at
least one window long become duplicate spans. Greedy parsing can split a shared window across two
factors, so the start positions just before each factor boundary are checked as well.

A reference that shares no window with a block can't produce a long factor, so ``window_index`` first
selects candidate references. Spans come from exact word matches, so there are no false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pumpcast.files import materialize
from pumpcast.llm import rows
from pumpcast.llm.arrays import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    split_words,
    make_sliced_udf,
)
from pumpcast.llm.rows import unique_column_name, valid_utf8_text
from pumpcast.llm.window_index import find_reference_pairs

_FACTOR_SCHEMA = "origin struct<doc_id: long, text_hash: long>, start long, end long"


class SuffixAutomaton:
    """A suffix automaton whose transitions (``moves``) from state 0 match exactly the reference's substrings."""

    def __init__(self, words: Sequence[str]):
        self.moves = transitions = [{}]
        suffix_link, length, last = [-1], [0], 0

        def add_state(
            state_transitions: dict[str, int], state_link: int, state_length: int
        ) -> int:
            transitions.append(state_transitions)
            suffix_link.append(state_link)
            length.append(state_length)
            return len(transitions) - 1

        for word in words:
            state = last
            last = add_state({}, 0, length[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word], state = last, suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = transitions[state][word]
            if length[target] > length[state] + 1:
                clone = add_state(
                    dict(transitions[target]), suffix_link[target], length[state] + 1
                )
                suffix_link[last] = suffix_link[target] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word], state = clone, suffix_link[state]

    def match_end(self, words: Sequence[str], start: int) -> int:
        """Return the exclusive end of the longest substring from ``start`` that occurs in the reference."""
        transitions, state = self.moves, 0
        for position in range(start, len(words)):
            if not (state := transitions[state].get(words[position])):
                return position
        return len(words)

    def long_factors(
        self, words: Sequence[str], width: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that together cover every window of ``width`` words that occurs in the reference."""
        previous, boundary = -1, 0
        while boundary < len(words):
            end = self.match_end(words, boundary)
            if end - previous > width:
                # A matching window that starts in the previous factor can't extend past this one.
                for start in range(
                    max(previous, boundary - width) + 1, min(boundary, end - width) + 1
                ):
                    span_end = (
                        end if start == boundary else self.match_end(words, start)
                    )
                    if span_end - start >= width:
                        yield start, span_end
                    if span_end == end:
                        break
            previous = boundary
            boundary = end if end > boundary else boundary + 1


def _factorize_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the long factors of each ``passage`` against its ``reference``, as word offsets in the full text."""
    get_automaton = lru_cache(16)(
        lambda reference: SuffixAutomaton(reference.split(" "))
    )
    for batch in batches:
        factors = [
            (row, *span)
            for row, (passage, reference) in enumerate(
                zip(batch["passage"], batch["reference"])
            )
            for span in get_automaton(reference.as_py()).long_factors(
                passage.as_py().split(" "), width
            )
        ]
        row, start, end = np.array(factors, np.int64).reshape(-1, 3).T
        first_word = batch["first_word"].to_numpy()[row]
        columns = [batch["origin"].take(row), first_word + start, first_word + end]
        yield pa.record_batch(columns, ["origin", "start", "end"])


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and a text hash, which distinguishes texts that share an id."""
    text_hash = xxhash64(valid_utf8_text(text_col))
    return struct(
        col(id_col).cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def _broadcast_if_few_elements(materialized_df: DataFrame, list_col: str) -> DataFrame:
    (n_elements,) = materialized_df.agg(F.sum(size(list_col))).first()
    return (
        broadcast(materialized_df)
        if (n_elements or 0) <= 2 * rows.MAX_BROADCAST_ROWS
        else materialized_df
    )


def _extract_passages(
    texts: DataFrame, pairs: DataFrame, width: int, block_words: int
) -> DataFrame:
    """Extract the text of every block that appears on either side of a pair."""
    paired_blocks = pairs.select("doc_id", "block").union(
        pairs.select("reference_id", "reference_block")
    )
    blocks_by_doc = materialize(
        paired_blocks.groupBy("doc_id").agg(collect_set("block").alias("blocks"))
    )
    tokenized = texts.join(
        _broadcast_if_few_elements(blocks_by_doc, "blocks"), "doc_id"
    ).select(
        _row_key("doc_id", "text").alias("origin"),
        "blocks",
        regexp_extract_all("text", lit(r"\S+"), 0).alias("words"),
    )
    passage = f"array_join(slice(words, block * {block_words} + 1, {block_words + width - 1}), ' ')"
    explode_expr = (
        f"inline(transform(blocks, block -> struct(block, {passage} AS passage)))"
    )
    return tokenized.selectExpr("origin.doc_id", "origin", explode_expr)


def find_duplicate_spans(
    docs: DataFrame,
    window_words: int = 50,
    block_words: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``origin`` (``doc_id`` and ``text_hash``) and ``spans`` for each text that repeats earlier content.

    Spans are sorted and neither overlap nor adjoin. They use zero-based word offsets with an exclusive ``end``.
    """
    if window_words < 1 or block_words < 1:
        raise ValueError("windows and blocks need at least one word")
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        valid_utf8_text(text_col).alias("text"),
    )
    texts = texts.filter("doc_id IS NOT NULL")
    pairs = materialize(find_reference_pairs(texts, window_words, block_words))
    # Both joins below reuse this shuffle, which also deduplicates rows.
    passages = (
        _extract_passages(texts, pairs, window_words, block_words)
        .repartition("doc_id", "block")
        .distinct()
    )
    references = passages.drop("origin").toDF(
        "reference_id", "reference_block", "reference"
    )
    factors = (
        pairs.join(passages, ["doc_id", "block"])
        .join(references, ["reference_id", "reference_block"])
        .selectExpr(
            "origin", f"block * {block_words} AS first_word", "passage", "reference"
        )
        .mapInArrow(partial(_factorize_passages, width=window_words), _FACTOR_SCHEMA)
    )
    window_spec = Window.partitionBy("origin").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = factors.withColumn("gap", col("start") > previous_max_end)
    gaps = gaps.withColumn("span", count_if("gap").over(window_spec))
    merged = gaps.groupBy("origin", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return materialize(merged.groupBy("origin").agg(spans.alias("spans")))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, offsets = split_words(texts)
    spans, span_offsets = unpack_list_array(spans)
    start, end = (field.to_numpy() for field in spans.flatten())
    keep_mask = np.ones(len(words), bool)
    keep_mask[
        ranges(offsets[offsets_to_row_indices(span_offsets)] + start, end - start)
    ] = False
    kept_offsets = lengths_to_offsets(keep_mask)[offsets]
    kept_text = pc.binary_join(
        to_list_array(words.filter(keep_mask), kept_offsets), " "
    )
    fields = [np.diff(offsets), np.diff(offsets - kept_offsets), kept_text]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])


def remove_duplicate_spans(
    docs: DataFrame,
    window_words: int = 50,
    block_words: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans``, ``n_words``, ``n_removed`` and ``kept_text``, replacing columns of those names.

    Text is split into words on ASCII whitespace. A word is removed if it is part of ``window_words``
    consecutive words that also occur in a document with a smaller integer id; the rest are joined by
    single spaces. Windows are matched against the original input, and repeats within a document are kept.

    A null text has no words. Rows with the same id, including duplicate rows, are not deduplicated
    against each other, and rows with a null id are excluded from matching. All rows and their other
    columns are preserved, and empty input gives empty output. ``docs`` is scanned four times.
    """
    origin_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("origin", "found", "cut")
    )
    spans = find_duplicate_spans(
        docs, window_words, block_words, id_col, text_col
    ).toDF(origin_col, spans_col)
    keyed = docs.withColumn(origin_col, _row_key(id_col, text_col))
    with_spans = keyed.join(
        _broadcast_if_few_elements(spans, spans_col), origin_col, "left"
    )
    remove_spans_udf = make_sliced_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    cleaned = with_spans.withColumn(
        result_col, remove_spans_udf(valid_utf8_text(text_col), spans_col)
    )
    output_cols = {
        name: col(result_col)[name] for name in ("n_words", "n_removed", "kept_text")
    }
    return cleaned.withColumns(
        {"spans": coalesce(spans_col, array()), **output_cols}
    ).drop(origin_col, spans_col, result_col)
