"""Running totals and exact quantiles for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from pumpcast.files import materialize
from pumpcast.session import get_shuffle_partitions, compute_task_count


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add each group's cumulative sum (``<weight>_so_far``, including ties) and ``<weight>_total``.

    A window per group would pull the largest group into one task. Instead, rows are range
    partitioned, summed within each partition, and offset by the totals of preceding partitions.
    Range boundaries are sampled, so the partitions are materialized to keep both steps consistent.
    """
    partitioned = df.repartitionByRange(*keys, order_col).withColumn(
        "_range", spark_partition_id()
    )
    # Wrap the keys in a struct for a null-safe join, so null keys form their own group.
    partitioned = materialize(partitioned).withColumn("_group", struct(*keys))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_window = Window.partitionBy("_group", "_range").orderBy(order_col)
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .select(
            "_group",
            "_range",
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
                for name in weight_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weight_cols
            ],
        )
    )
    cumsums = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(range_window)
        for name in weight_cols
    }
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(cumsums)
        .drop("_group", "_range")
    )


def balanced_ranges(
    df: DataFrame, order_cols: Sequence[str], weight: Column, max_weight: int
) -> tuple[DataFrame, int]:
    """Assign each row a ``_task`` partition ID and return the DataFrame and the task count.

    Partitions are contiguous ranges of ``order_cols``, balanced by ``weight`` rather than row count,
    with up to about ``max_weight`` each.
    """
    weighted = df.withColumns(
        {"_all": lit(0), "_order": struct(*order_cols), "_weight": weight}
    )
    weighted = materialize(weighted)
    total_weight = weighted.agg(F.sum("_weight")).first()[0] or 0
    n_tasks = max(
        get_shuffle_partitions(df),
        compute_task_count(df.sparkSession, total_weight, max_weight),
    )
    task_id = expr(f"int((_weight_so_far - _weight / 2) / _weight_total * {n_tasks})")
    assigned = running_totals(weighted, ["_all"], "_order", ["_weight"]).select(
        *df.columns, task_id.alias("_task")
    )
    return materialize(assigned), n_tasks


def _interpolate_ranks(lower: str, upper: str, position: str) -> Column:
    return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def quantile_of_sorted(values_col: str, level: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = f"(size(`{values_col}`) - 1) * {level}D"
    lower, upper = (
        f"get(`{values_col}`, int({round_fn}({position})))"
        for round_fn in ("floor", "ceil")
    )
    return _interpolate_ranks(lower, upper, position)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for groups of any size, one column per level.

    Groups with only null values are omitted.
    """
    grouped = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col)
    ranked = running_totals(grouped.agg(count("*").alias("n")), keys, value_col, ["n"])
    quantiles = []
    for name, level in levels.items():
        position = f"(n_total - 1) * {level}D"
        lower, upper = (
            f"min(`{value_col}`) FILTER (WHERE n_so_far > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        quantiles.append(
            _interpolate_ranks(lower, upper, f"max({position})").alias(name)
        )
    return ranked.groupBy(*keys).agg(*quantiles)
