"""Data profiling and anomaly detection for raw readings. Group sizes may be arbitrarily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnull,
    sort_array,
    stddev_samp,
    struct,
    zeroifnull,
)

from pumpcast.config import FLOAT_TOLERANCE
from pumpcast.files import materialize
from pumpcast.operators.columns import melt
from pumpcast.operators.joins import salted_join
from pumpcast.operators.totals import exact_quantiles, quantile_of_sorted
from pumpcast.session import compute_task_count

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Maximum group size to sort in memory, at eight bytes per value.
MAX_SORTED_ROWS = 1_000_000


def _summary_aggregates(name: str) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        avg(isnull(name).cast("int")).alias("missing_share"),
        F.min(name).alias("min"),
        F.max(name).alias("max"),
        avg(name).alias("mean"),
        stddev_samp(name).alias("stddev"),
    ]


def _profile_small(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    n_rows: int,
) -> DataFrame:
    aggregates = [
        struct(
            *_summary_aggregates(name), sort_array(collect_list(name)).alias("sorted")
        ).alias(name)
        for name in columns
    ]
    # Partial aggregation doesn't reduce the size of collect_list, so shuffle the raw rows instead.
    num_partitions = compute_task_count(df.sparkSession, n_rows, MAX_SORTED_ROWS)
    partitioned_df = (
        df.repartition(num_partitions, *keys)
        if n_rows > MAX_SORTED_ROWS
        else df.repartition(*keys)
    )
    profiles_df = partitioned_df.groupBy(*keys).agg(*aggregates)
    return (
        melt(profiles_df, keys, columns, name_col, "profile")
        .select(*keys, name_col, "profile.*")
        .withColumns(
            {
                name: quantile_of_sorted("sorted", level)
                for name, level in QUARTILES.items()
            }
        )
        .drop("sorted")
    )


def _profile_large(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_col: str
) -> DataFrame:
    group_keys = [*keys, name_col]
    melted_df = melt(materialize(df), keys, columns, name_col, "value")
    stats_df = melted_df.groupBy(*group_keys).agg(*_summary_aggregates("value"))
    return stats_df.join(
        exact_quantiles(melted_df, group_keys, "value", QUARTILES), group_keys, "left"
    )


def profile_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str = "column_name",
    *,
    key_counts: DataFrame | None = None,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute count, null rate, min, max, mean, standard deviation and exact quartiles per group and column.

    Group sizes are counted first. Small groups are sorted in memory and large groups use distributed
    ranking, with identical results. ``key_counts`` (a subset of the keys, plus ``count``) can supply
    cheaper upper bounds on the group sizes. Keys must not be null.
    """
    counts_df = df.groupBy(*keys).count() if key_counts is None else key_counts
    total_rows, max_group_size = counts_df.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    df = df.select(*keys, *columns)
    if max_group_size <= max_sorted_rows:
        return _profile_small(df, keys, columns, name_col, total_rows)
    skewed_keys_df = materialize(
        counts_df.filter(col("count") > max_sorted_rows).drop("count")
    )
    small_df = _profile_small(
        df.join(skewed_keys_df, skewed_keys_df.columns, "anti"),
        keys,
        columns,
        name_col,
        total_rows,
    )
    large_df = _profile_large(
        df.join(skewed_keys_df, skewed_keys_df.columns, "semi"), keys, columns, name_col
    )
    return small_df.unionByName(large_df)


def flag_anomalies(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    in_baseline: Column,
    max_deviations: float = 3.0,
    name_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Return values more than ``max_deviations`` standard deviations from their group's baseline mean.

    The baseline consists of the group's rows matching ``in_baseline``, and needs at least two values.
    Each anomaly retains the other columns of its row. If the baseline is constant, any different
    value is an anomaly with a null ``z_score``.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    aggregates = [count("*").alias("count")]
    value_structs = []
    for i, name in enumerate(columns):
        aggregates.append(
            expr(f"avg(`{name}`) FILTER (WHERE _in_baseline) AS _mean_{i}")
        )
        aggregates.append(
            expr(f"stddev(`{name}`) FILTER (WHERE _in_baseline) AS _stddev_{i}")
        )
        value_structs.append(
            f"""struct('{name}' AS `{name_col}`, `{name}` AS `{value_col}`,
                       _mean_{i} AS baseline_mean, _stddev_{i} AS baseline_stddev)"""
        )
    tagged_df = df.withColumn("_in_baseline", in_baseline)
    baselines_df = materialize(tagged_df.groupBy(*keys).agg(*aggregates))
    deviation = f"(`{value_col}` - baseline_mean)"
    return (
        salted_join(
            df,
            baselines_df.drop("count"),
            keys,
            df.columns,
            key_counts=baselines_df,
            measure_right=True,
        )
        .select(*passthrough_cols, expr(f"inline(array({', '.join(value_structs)}))"))
        .filter(
            f"abs{deviation} - {max_deviations}D * baseline_stddev > {FLOAT_TOLERANCE}"
        )
        .selectExpr(
            "*",
            f"if(baseline_stddev < {FLOAT_TOLERANCE}, NULL, {deviation} / baseline_stddev) AS z_score",
        )
    )
