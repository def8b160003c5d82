"""Join utilities for handling data skew and filtering large tables by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)

from pumpcast.files import materialize
from pumpcast.session import get_shuffle_partitions

# Maximum number of skewed keys to broadcast. Any key beyond this limit accounts for
# under 1/10,000 of the rows, and is joined unsalted with the same result.
MAX_SALTED_KEYS = 10_000

# Maximum number of distinct values per column to inline in an IN filter.
MAX_LISTED_VALUES = 200

# Maximum number of key values (rows times columns) that fit in one task's hash table.
MAX_HASHED_VALUES = 1_000_000


def _with_join_hint(keys: DataFrame) -> DataFrame:
    """Add a broadcast or shuffle hash hint to the keys, to avoid sorting the other side of the join.

    A hash table cannot spill, so keys too large for the shuffle partitions fall back to a sort-merge join.
    """
    n_values = keys.count() * len(keys.columns)
    if n_values <= MAX_HASHED_VALUES:
        return broadcast(keys)
    if n_values <= MAX_HASHED_VALUES * get_shuffle_partitions(keys):
        return keys.hint("shuffle_hash")
    return keys


class KeySet:
    """A set of distinct join keys for filtering large tables with a semi join.

    The keys are materialized and counted first. Small sets are broadcast to avoid shuffling the
    table. Larger sets are partitioned across tasks, where Spark can still split a skewed key.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._keys = materialize(df.select(*columns).dropna().distinct())
        self._look_up = _with_join_hint(self._keys)
        samples = {
            name: self._keys.select(name).distinct().take(MAX_LISTED_VALUES + 1)
            for name in columns
        }
        self._listed = {
            name: [value for (value,) in sample]
            for name, sample in samples.items()
            if len(sample) <= MAX_LISTED_VALUES
        }
        self._partitions: dict[str, list] = {}

    def has(self, column: str) -> bool:
        return column in self._keys.columns

    def partitions(self, sql: str) -> list:
        """Return the distinct values of a partition expression evaluated on the keys."""
        if sql not in self._partitions:
            self._partitions[sql] = [
                value for (value,) in self._keys.selectExpr(sql).distinct().collect()
            ]
        return self._partitions[sql]

    def pick(self, table: DataFrame) -> DataFrame:
        """Filter the table to rows that match one of the keys.

        Low-cardinality key columns, such as the dates in a micro-batch, are also applied as
        IN filters so that a Parquet scan can skip whole row groups.
        """
        for name, values in self._listed.items():
            table = table.filter(col(name).isin(values))
        return table.join(self._look_up, self._keys.columns, "semi").select(
            table.columns
        )


def estimate_key_counts(
    df: DataFrame, on: Sequence[str], scale_factor: int = 1000
) -> DataFrame:
    """Estimate ``key_counts`` for ``salted_join`` from a sample, to keep the shuffle small."""
    return (
        df.sample(1 / scale_factor, seed=0)
        .groupBy(*on)
        .agg((count("*") * scale_factor).alias("count"))
    )


def collect_in_chunks(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], name: str, size: int
) -> DataFrame:
    """Collect each key's ``values`` into arrays of at most ``size`` rows, identified by ``<name>_no``.

    Joining arrays instead of rows defers the row explosion of a many-to-many join.
    """
    chunk_id = expr(f"monotonically_increasing_id() div {size}")
    sorted_df = df.select(*keys, *values).sortWithinPartitions(*keys, *values)
    chunked_df = sorted_df.withColumn(f"{name}_no", chunk_id)
    return chunked_df.groupBy(*keys, f"{name}_no").agg(
        collect_list(struct(*values)).alias(name)
    )


def _salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    rows_per_slice: int,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row a salt (``_slice``), and replicate each right row for every salt of its key."""
    on = list(on)
    counts_df = left.groupBy(*on).count() if key_counts is None else key_counts
    skewed_keys_df = broadcast(
        counts_df.filter(f"`count` > {rows_per_slice}")
        .orderBy(desc("count"), *on)
        .limit(MAX_SALTED_KEYS)
        .select(*on, expr(f"ceil(`count` / {rows_per_slice}) AS _slices"))
    )
    # Null join keys never match, so those rows can go to any partition.
    row_hash = xxhash64(*salt_cols)
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in on))
    left_salt = when(has_null_key, row_hash).otherwise(
        pmod(row_hash, expr("coalesce(_slices, 1)"))
    )
    right_salts = expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    return (
        left.join(skewed_keys_df, on, "left").withColumn("_slice", left_salt),
        right.join(skewed_keys_df, on, "left").withColumn("_slice", right_salts),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    *,
    rows_per_slice: int = 200_000,
    key_counts: DataFrame | None = None,
    measure_right: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the keys that are skewed on the left side.

    Left rows are assigned a salt bucket by hashing ``salt_cols``, and right rows are replicated to
    every bucket of their key. Keys with up to ``rows_per_slice`` rows are not salted.
    Pass ``key_counts`` (the ``on`` columns and ``count``) to skip counting the left side; estimates
    suffice, since they affect only partition balance. ``measure_right`` materializes the replicated
    side first, so Spark knows its size and can avoid shuffling the left side if the right is small.

    Adaptive query execution (AQE) also splits skewed joins, but not when one side comes directly
    from an aggregation on the join key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"copies of right rows would show in a {how} join")
    salted_df, replicated_df = _salt_skewed_keys(
        left, right, on, salt_cols, rows_per_slice, key_counts
    )
    if measure_right:
        replicated_df = materialize(replicated_df)
    return salted_df.join(replicated_df, [*on, "_slice"], how).drop("_slice", "_slices")


def fan_out_join(
    members_df: DataFrame,
    shared_df: DataFrame,
    on: Sequence[str],
    members_per_slice: int = 100,
    tasks: int | None = None,
) -> DataFrame:
    """Fan out each group's rows in ``shared_df`` to all of its members with an inner join.

    The output is hundreds of times larger than the inputs. AQE plans by input size, so it would neither
    split a large group nor keep enough partitions. Salting and an explicit repartition address both.
    """
    join_keys = [*on, "_slice"]
    sides = _salt_skewed_keys(
        members_df, shared_df, on, members_df.columns, members_per_slice
    )
    salted_df, replicated_df = (
        side.repartition(tasks or get_shuffle_partitions(side), *join_keys)
        for side in sides
    )
    return (
        salted_df.hint("shuffle_hash")
        .join(replicated_df, join_keys)
        .drop("_slice", "_slices")
    )
