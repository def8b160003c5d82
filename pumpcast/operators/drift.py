"""Metrics for distribution drift between a baseline and the current period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, get, lit

from pumpcast.config import FLOAT_TOLERANCE, SERIES
from pumpcast.operators.totals import running_totals

# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty.
MIN_SHARE = 1e-4


def population_stability_index(
    daily_df: DataFrame,
    columns: Sequence[str],
    in_baseline: Column,
    bins: int = 10,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Compute the population stability index (PSI) per daily series and column, using equal-width bins.

    The bins span the baseline's range, and out-of-range current values are clamped to the edge bins.
    ``psi`` is null for a constant baseline. Columns are omitted unless both periods have values.
    """
    series_window = Window.partitionBy(*keys)
    bounds, bin_structs = {}, []
    for i, name in enumerate(columns):
        for bound in ("min", "max"):
            baseline_bound = expr(f"{bound}(if(_in_baseline, `{name}`, NULL))")
            bounds[f"_{bound}_{i}"] = baseline_bound.over(series_window)
        span = f"(_max_{i} - _min_{i})"
        bin_index = f"least(greatest({bins} * (`{name}` - _min_{i}) / {span} + {FLOAT_TOLERANCE}, 0), {bins - 1})"
        bin_structs.append(
            f"""struct({i} AS column_no, `{name}` IS NOT NULL AS has_value,
                       if({span} >= {FLOAT_TOLERANCE}, int({bin_index}), NULL) AS bin)"""
        )
    histogram_df = (
        daily_df.withColumn("_in_baseline", in_baseline)
        .withColumns(bounds)
        .select(*keys, "_in_baseline", expr(f"inline(array({', '.join(bin_structs)}))"))
        .filter("has_value")
        .groupBy(*keys, "column_no", "bin")
        .agg(
            expr("count_if(_in_baseline) AS old"),
            expr("count_if(NOT _in_baseline) AS new"),
        )
    )
    column_window = Window.partitionBy(*keys, "column_no")
    p = f"greatest(old / n_baseline, {MIN_SHARE}D)"
    q = f"greatest(new / n_current, {MIN_SHARE}D)"
    return (
        histogram_df.withColumns(
            {
                "n_baseline": F.sum("old").over(column_window),
                "n_current": F.sum("new").over(column_window),
            }
        )
        .filter("n_baseline > 0 AND n_current > 0")
        .withColumn("column_name", get(lit(list(columns)), "column_no"))
        .groupBy(*keys, "column_name", "n_baseline", "n_current")
        .agg(
            expr(
                f"sum(({p} - {q}) * ln({p} / {q})) FILTER (WHERE bin IS NOT NULL) AS psi"
            )
        )
    )


def kolmogorov_smirnov(
    df: DataFrame, keys: Sequence[str], value_col: str, in_baseline: Column
) -> DataFrame:
    """Compute the exact two-sample KS statistic and the mean shift for groups of any size.

    Groups are omitted unless both periods have values.
    """
    value_counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col)
    value_counts = value_counts.agg(
        count_if(in_baseline).alias("old"), count_if(~in_baseline).alias("new")
    )
    return (
        running_totals(value_counts, keys, value_col, ["old", "new"])
        .filter("old_total > 0 AND new_total > 0")
        .groupBy(*keys)
        .agg(
            F.sum("old").alias("n_baseline"),
            F.sum("new").alias("n_current"),
            expr(
                "max(abs(old_so_far / old_total - new_so_far / new_total)) AS ks_distance"
            ),
            expr(
                f"sum(`{value_col}` * (new / new_total - old / old_total)) AS mean_shift"
            ),
        )
    )
