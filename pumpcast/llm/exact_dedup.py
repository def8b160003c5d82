"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks. The blocks are sorted, and each gets an id (``name``): the row
id of the first block with the same value. Adjacent ids are then paired and assigned new ids in the
same way, halving each text until a single id remains. Ids are based on byte comparison, so two texts
get the same final id if and only if they are equal. The text is shuffled once; later levels shuffle
only ids, half as many each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pumpcast.files import materialize
from pumpcast.llm.rows import filter_kept_rows, join_lookup, text_or_empty
from pumpcast.operators.joins import estimate_key_counts, salted_join

# Sample fraction and minimum sample count for treating a value as a hot key. The hot key list is
# broadcast, so its size is capped; a value excluded by the cap accounts for under 1/2,000 of the rows.
_SAMPLE_SHARE = 0.01
_CROWDED_IN_SAMPLE = 4
MAX_CROWDED_VALUES = 2_000


def _split_into_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Return one row per block, with its ``position`` among the text's ``width`` blocks (one if empty).

    ``origin`` identifies the source row. Its digest is only used to distinguish rows that share an id.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("bytes"),
    )
    with_metadata = texts.selectExpr(
        "*",
        "struct(doc_id, unhex(sha2(bytes, 256)) AS digest) AS origin",
        f"int(greatest(1, ceil(length(bytes) / {block_bytes}))) AS width",
    )
    blocks_expr = f"transform(sequence(0, width - 1), i -> substring(bytes, i * {block_bytes} + 1, {block_bytes}))"
    return with_metadata.selectExpr(
        "origin", "width", f"posexplode({blocks_expr}) AS (position, value)"
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids in each text that has more than one. A trailing unpaired id is paired with null."""
    pair_cols = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    parent_keys = [
        expr("(width + 1) div 2 AS width"),
        expr("position div 2 AS position"),
    ]
    return (
        block_ids.filter("width > 1")
        .groupBy("origin", *parent_keys)
        .agg(struct(*pair_cols).alias("value"))
    )


def _assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer id (``name``) shared by equal values, and add a row id (``place``).

    Hot keys get negative ids from a broadcast lookup, so their rows can be salted to avoid skew.
    """
    hot_keys = (
        df.sample(_SAMPLE_SHARE, seed=0)
        .groupBy("value")
        .count()
        .filter(col("count") >= _CROWDED_IN_SAMPLE)
        .orderBy(desc("count"), "value")
        .limit(MAX_CROWDED_VALUES)
        .select("value", (-1 - monotonically_increasing_id()).alias("listed_name"))
    )
    is_hot_key = col("listed_name").isNotNull()
    salted = df.join(broadcast(hot_keys), "value", "left").withColumns(
        {
            "value": when(~is_hot_key, col("value")),
            "salt": when(
                is_hot_key, xxhash64("origin", "position", spark_partition_id())
            ),
        }
    )
    with_row_ids = (
        salted.repartition("value", "salt")
        .sortWithinPartitions("value", "salt")
        .withColumn("place", monotonically_increasing_id())
    )
    value_id = coalesce(
        "listed_name", F.min("place").over(Window.partitionBy("value", "salt"))
    )
    return materialize(
        with_row_ids.select(
            "origin", "width", "position", "place", value_id.alias("name")
        )
    )


def assign_text_ids(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1024,
) -> DataFrame:
    """Return each row's ``origin``, ``place`` and an ``identity`` that matches if and only if the texts do.

    ``identity`` combines a text's final id with the level that assigned it, and is not stable across
    runs. ``place`` is a unique row id.
    """
    levels = [
        _assign_value_ids(_split_into_blocks(docs, id_col, text_col, block_bytes))
    ]
    (max_blocks,) = levels[0].agg(F.max("width")).first()
    for _ in range(((max_blocks or 1) - 1).bit_length()):
        levels.append(_assign_value_ids(_pair_adjacent_ids(levels[-1])))

    single_block, *higher_levels = [
        level_df.filter("width = 1").select(
            "origin",
            "place",
            struct(lit(level).alias("level"), "name").alias("identity"),
        )
        for level, level_df in enumerate(levels)
    ]
    if not higher_levels:
        return single_block
    # Pairing collapses rows with the same id and text; join on their first blocks to restore them.
    first_blocks = (
        levels[0].filter("width > 1 AND position = 0").select("origin", "place")
    )
    final_ids = reduce(DataFrame.union, higher_levels).drop("place")
    key_counts = estimate_key_counts(first_blocks, ["origin"])
    multi_block = salted_join(
        first_blocks, final_ids, ["origin"], ["place"], key_counts=key_counts
    )
    return materialize(single_block.unionByName(multi_block))


def label_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps the row
    with the largest id; null ids sort lowest. Identical rows all count toward the group size, but at
    most one is kept. Other columns are ignored, and empty input produces an empty result.
    """
    text_ids = assign_text_ids(docs, id_col, text_col, block_bytes)
    groups = text_ids.groupBy("identity").agg(
        count("*").alias("size"),
        F.max(struct("origin.doc_id", "place")).alias("keeper"),
    )
    return join_lookup(
        text_ids,
        materialize(groups.filter("size > 1")),
        ["identity"],
        ["place"],
        "left",
    ).selectExpr(
        "origin.doc_id",
        "coalesce(keeper.doc_id, origin.doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(keeper.place = place, true) AS kept",
        "lower(hex(origin.digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``label_exact_duplicates`` marks as kept, with all columns unchanged."""
    return filter_kept_rows(
        docs, label_exact_duplicates(docs, id_col, text_col), id_col, text_col
    )
