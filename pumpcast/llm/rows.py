"""Helpers for null-safe text access, lookup joins and filtering a corpus by deduplication labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)

from pumpcast.files import materialize
from pumpcast.operators.joins import salted_join

# Narrow tables (keys and numbers) are broadcast up to this row count; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 200_000


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def valid_utf8_text(text_col: str) -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text_col))


def text_digest(text_col: str) -> Column:
    """Return the SHA-256 digest of the text as lowercase hex."""
    return sha2(text_or_empty(text_col), 256)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    while candidate.lower() in existing:
        candidate = f"_{candidate}"
    return candidate


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Runs a count; expects a narrow, materialized DataFrame."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow, materialized lookup table. Broadcast it if small, otherwise salt skewed keys."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(on), how)
    # Use positional aliases to avoid collisions with the columns added by salting.
    aliases = {
        name: f"c{i}" for i, name in enumerate([*on, *df.columns, *lookup_df.columns])
    }
    sides = [side.toDF(*map(aliases.get, side.columns)) for side in (df, lookup_df)]
    joined = salted_join(
        *sides, [*map(aliases.get, on)], [*map(aliases.get, salt_cols)], how
    )
    return joined.select(*aliases.values()).toDF(*aliases)


def filter_kept_rows(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` to the rows kept according to ``labels`` (``doc_id``, ``text_sha256``, ``kept``).

    Rows that share an id are distinguished by their text. At most one row is kept per id and text.
    """
    key_col = unique_column_name(docs, "row_key")
    by_key = labels.groupBy(struct("doc_id", "text_sha256").alias(key_col))
    keep_flags = by_key.agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    affected_keys = broadcast_if_small(materialize(keep_flags.filter("NOT all_stay")))
    row_key = struct(
        col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256")
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    kept_docs = keyed_docs.join(affected_keys, key_col, "anti")
    if not (duplicate_keys := affected_keys.filter("one_stays")).isEmpty():
        kept_docs = kept_docs.union(
            keyed_docs.join(duplicate_keys, key_col, "semi").dropDuplicates([key_col])
        )
    return kept_docs.drop(key_col)
