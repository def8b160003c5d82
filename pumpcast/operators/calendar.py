"""Resample irregular observations into gap-free daily time series.

``resample_daily`` uses partial aggregation before the shuffle, so it handles any number of raw
rows per series. The other operators expect its output, which has at most one row per series
and day, so they can safely use a window partitioned by series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from pumpcast.config import DAY, SERIES
from pumpcast.functions.numbers import finite


def date_ordered_window(
    keys: Sequence[str] = SERIES, date_col: str = DAY
) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*keys).orderBy(date_col)


def resample_daily(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
) -> DataFrame:
    """Aggregate to one row per series and observed day, taking each measure's maximum finite value."""
    grouped = df.withColumn(date_col, to_date(date_col)).groupBy(*keys, date_col)
    return grouped.agg(*[F.max(finite(name)).alias(name) for name in measures])


def preaggregate_daily(
    df: DataFrame,
    measures: Sequence[str],
    num_partitions: int,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
) -> DataFrame:
    """Apply ``resample_daily`` per input partition, ahead of a final resample.

    A file split can contain tens of millions of distinct series-days, so rows are repartitioned into
    ``num_partitions`` before aggregation. Including the split ID spreads a skewed series across tasks.
    """
    tagged_df = df.select(*keys, date_col, *measures).withColumn(
        "_split", spark_partition_id()
    )
    split_keys = [*keys, "_split"]
    return resample_daily(
        tagged_df.repartition(num_partitions, *split_keys),
        measures,
        split_keys,
        date_col,
    ).drop("_split")


def explode_variants(
    daily_df: DataFrame,
    variants: Sequence[Column],
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
) -> DataFrame:
    """Replicate each series per variant. A variant is a struct of daily values, or null to omit the day.

    Rows are sorted by date before the explode, so downstream windows receive presorted input.
    """
    day_struct = struct(date_col, array(*variants).alias("_variants"))
    return (
        daily_df.select(*keys, day_struct.alias("_day"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("_day")).alias("_days"))
        .selectExpr("*", f"explode(sequence(0, {len(variants) - 1})) AS _no")
        .select(*keys, "_no", inline("_days"))
        .select(*keys, date_col, expr("_variants[_no] AS _variant"))
        .filter("_variant IS NOT NULL")
        .select(*keys, date_col, "_variant.*")
    )


def _day_before_next_row(window: WindowSpec, date_col: str) -> Column:
    return date_sub(lead(date_col).over(window), 1)


def fill_calendar(
    daily_df: DataFrame, keys: Sequence[str] = SERIES, date_col: str = DAY
) -> DataFrame:
    """Add a row with null measures for every missing date between each series' first and last.

    Each row is exploded over the gap that follows it, which avoids a join with a calendar table.
    """
    gap_end = coalesce(
        _day_before_next_row(date_ordered_window(keys, date_col), date_col), date_col
    )
    exploded_df = daily_df.withColumn("_until", gap_end).withColumn(
        "_day", explode(sequence(date_col, "_until"))
    )
    is_observed = col("_day") == col(date_col)
    measures = [name for name in daily_df.columns if name not in (*keys, date_col)]
    return exploded_df.select(
        *keys,
        col("_day").alias(date_col),
        *[when(is_observed, col(name)).alias(name) for name in measures],
    )


def interpolate_linear(
    daily_df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
    *,
    start: Column | date | None = None,
    end: Column | date | None = None,
    extend: bool = False,
) -> DataFrame:
    """Fill missing dates and null measures by linear interpolation.

    Trailing nulls are forward-filled; leading nulls stay null. ``<measure>_imputed`` flags the
    filled values. The input may have date gaps. The output runs from a series' first row to its
    last, or to ``end`` if ``extend`` is set.

    Only dates from ``start`` to ``end`` are generated, though rows outside that range still serve
    as interpolation endpoints. A mistyped year therefore adds no cost outside the requested range.
    """
    if extend and end is None:
        raise ValueError("extending the calendar needs an end")
    window = date_ordered_window(keys, date_col)
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap_end = coalesce(
        _day_before_next_row(window, date_col), lit(end) if extend else date_col
    )
    segment_cols = {
        "_from": col(date_col) if start is None else greatest(date_col, lit(start)),
        "_until": gap_end if end is None else least(gap_end, lit(end)),
    }
    value_exprs, flag_exprs = [], []
    for i, name in enumerate(measures):
        observed_date = f"if(`{name}` IS NULL, NULL, `{date_col}`)"
        # An unbounded following frame would be rescanned for every row; lead runs in linear time.
        segment_cols |= {
            f"_v0_{i}": expr(f"last(`{name}`) IGNORE NULLS").over(expanding_window),
            f"_t0_{i}": expr(f"last({observed_date}) IGNORE NULLS").over(
                expanding_window
            ),
            f"_v1_{i}": expr(f"lead(`{name}`) IGNORE NULLS").over(window),
            f"_t1_{i}": expr(f"lead({observed_date}) IGNORE NULLS").over(window),
        }
        slope = f"(_v1_{i} - _v0_{i}) / datediff(_t1_{i}, _t0_{i})"
        interpolated = f"_v0_{i} + {slope} * datediff(_day, _t0_{i})"
        value_exprs.append(
            f"if(_day = _t0_{i} OR _t1_{i} IS NULL, _v0_{i}, {interpolated}) AS `{name}`"
        )
        flag_exprs.append(f"coalesce(_day > _t0_{i}, false) AS `{name}_imputed`")
    return (
        daily_df.select(
            *keys, *[value.alias(name) for name, value in segment_cols.items()]
        )
        .filter("_from <= _until")
        .selectExpr("*", "explode(sequence(_from, _until)) AS _day")
        .selectExpr(
            *[f"`{key}`" for key in keys],
            f"_day AS `{date_col}`",
            *value_exprs,
            *flag_exprs,
        )
    )
